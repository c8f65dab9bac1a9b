import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_text,
    random_words,
)
from tickertone.llm import jaccard_join, joins
from tickertone.llm.parity_sketches import Sketches, hamming_distances
from tickertone.llm.shingles import build_shingle_sets
from tickertone.operators import skew


def reference_shingle_set(text, size=3):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, percent, size=3):
    """Map each id to its shingle count and component id by comparing all pairs."""
    shingle_sets = {
        doc_id: reference_shingle_set(text, size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and right_id not in groups[left_id]
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def collect_groups(result):
    return {doc_id: row[1:3] for doc_id, row in by_id(result.groups).items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng.randint(0, 1), rng.random()
        )
    return " ".join(words)


def test_sketch_distance_is_bounded_by_symmetric_difference():
    rng, base = random.Random(0), random_text(200, 0)
    texts = [
        base,
        *(apply_random_edits(base, num_edits, rng) for num_edits in range(30)),
    ]
    sketches = Sketches(*build_shingle_sets(pa.array(texts), 3), 90)
    ((rows, folded),) = sketches.folded()
    keys = sketches.block_keys()[1].reshape(len(texts), -1)
    differences = np.array(
        [
            len(reference_shingle_set(base) ^ reference_shingle_set(texts[row]))
            for row in rows
        ]
    )
    distances = hamming_distances(folded[0], folded)
    assert (
        distances <= differences
    ).all() and distances.sum() > 0.75 * differences.sum()
    assert ((keys != keys[0]).sum(axis=1) <= differences).all()


def test_matches_pairs_at_exact_threshold_across_size_bands(spark):
    texts = {}
    for size in (10, 20, 70, 130, 140, 260, 520, 1030):
        for case, num_shingles in enumerate((size * 9 // 10, size * 9 // 10 - 1)):
            words = [f"{size}-{case}-{number}" for number in range(size + 2)]
            texts[10 * size + 2 * case] = " ".join(words)
            texts[10 * size + 2 * case + 1] = " ".join(
                words[: num_shingles + 2]
            ).upper()
    result = jaccard_join.jaccard_join(create_documents_df(spark, texts.items()), 90, 3)
    assert collect_groups(result) == brute_force_jaccard_join(texts, 90)
    expected = [(i, i + 1, i * 9 // 100, i // 10) for i in texts if i % 10 == 0]
    assert sorted(result.links.collect()) == expected


@pytest.mark.parametrize("percent, size", [(90, 3), (60, 5)])
def test_chains_and_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, percent, size
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 12_000)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(percent)
    base = random_text(120, 0)
    texts = [apply_random_edits(base, rng.randint(1, 9), rng) for _ in range(250)]
    for seed in range(1, 13):
        texts.append(random_text(20 * seed, seed))
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.randint(0, 3), rng))
    rng.shuffle(texts)
    result = jaccard_join.jaccard_join(
        create_documents_df(spark, texts).repartition(5), percent, size
    )
    assert collect_groups(result) == brute_force_jaccard_join(
        dict(enumerate(texts)), percent, size
    )
    for left_id, right_id, intersection_size, union_size in result.links.collect():
        a = reference_shingle_set(texts[left_id], size)
        b = reference_shingle_set(texts[right_id], size)
        assert (intersection_size, union_size) == (len(a & b), len(a | b))


def test_verification_is_linear_for_near_duplicates_and_skips_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 30_000)
    original_verify = jaccard_join._verify
    assignments = []

    def spy_verify(assignments_df, *args):
        assignments.extend(
            assignments_df.select("doc_id", "meeting").distinct().collect()
        )
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    rng = random.Random(0)
    base = random_text(300, 0)
    footer = random_text(200, 1)
    near_duplicates = [
        f"{apply_random_edits(base, 3, rng)} {number}" for number in range(999)
    ] + [base]
    boilerplate_texts = [
        f"{random_text(150, seed)} {footer}" for seed in range(2, 1002)
    ]
    actual = collect_groups(
        jaccard_join.jaccard_join(
            create_documents_df(spark, near_duplicates + boilerplate_texts), 90, 3
        )
    )
    assert [actual[doc_id][1] for doc_id in range(2000)] == [0] * 1000 + [
        *range(1000, 2000)
    ]
    assert len(assignments) < 1050 and max(doc_id for doc_id, _ in assignments) < 1000


def test_handles_edge_case_rows(spark):
    long_text = random_text(300_000, 1)
    duplicate_text = random_text(80, 2)
    other_text = random_text(70, 3)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                "A b",
                "a\nB",
                "É",
                "é",
                long_text,
                f"{long_text} more",
            ]
        )
    )
    texts |= {-5: duplicate_text, 2**63 - 1: f"{duplicate_text} more", 100: other_text}
    rows = [
        *texts.items(),
        (-5, duplicate_text),
        (-5, other_text),
        (None, duplicate_text),
    ]
    docs = create_documents_df(
        spark, rows, ["n_shingles", "digest", "bucket", "component_id"]
    )
    assert collect_groups(
        jaccard_join.jaccard_join(docs, 90, 3)
    ) == brute_force_jaccard_join(texts, 90)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_no_matches(spark, texts):
    result = jaccard_join.jaccard_join(create_documents_df(spark, texts))
    assert collect_groups(result) == {
        doc_id: (0, doc_id) for doc_id in range(len(texts))
    }
    assert result.links.collect() == []
