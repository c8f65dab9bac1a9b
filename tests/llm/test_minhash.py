import itertools
import random
import re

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
from tests.support import table
from tickertone.llm import joins, minhash
from tickertone.llm.components import connected_components
from tickertone.llm.shingles import compute_min_max_signatures, build_shingle_sets
from tickertone.operators import skew


def reference_shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows, percent):
    shingle_sets = {doc_id: reference_shingle_set(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets.items(), 2):
        intersection_size = len(a & b)
        if intersection_size and 100 * intersection_size >= percent * (
            len(a) + len(b) - intersection_size
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in shingle_sets
    )


def groups(docs, percent):
    return sorted(minhash.near_duplicate_groups(docs, percent).drop("n_rows").collect())


def build_edge_case_corpus():
    """Build a corpus of borderline near-duplicates, a similarity chain and shared boilerplate."""
    rng = random.Random(5)
    base = random_words(200, 1)
    chain_words = random_words(400, 2)
    texts = [" ".join(base)] * 20
    for copy_index in range(150):
        edited = list(base)
        for position in rng.sample(range(200), rng.randint(1, 6)):
            edited[position] = f"edit{copy_index % 40}"
        texts += [" ".join(edited), " ".join([*edited, "more"])]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    texts += [
        f"{random_text(80, 3)} {random_text(20, 100 + seed)}" for seed in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = build_edge_case_corpus()
    assert groups(create_documents_df(spark, rows), 80) == brute_force_groups(rows, 80)


def test_groups_match_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 6000)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = build_edge_case_corpus()
    assert groups(create_documents_df(spark, rows), 85) == brute_force_groups(rows, 85)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    at_threshold = random_words(104, 7)
    below_threshold = random_words(104, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B c\n",
        "c b a",
        "É x",
        "é x",
        "a b c " * 3,
    ]
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]),
    )
    texts += [random_text(700_000, 9), random_text(690_000, 9)]
    rows = list(enumerate(texts, -3))
    docs = create_documents_df(
        spark, [*rows, rows[5], (None, "x")], ["digest", "kept", "component_id"]
    )
    assert groups(docs, 85) == brute_force_groups(rows, 85)


def test_empty_input_yields_no_groups(spark):
    assert groups(create_documents_df(spark, []), 80) == []


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, random_text(99, 1)),
        (2, random_text(100, 1)),
        (5, "twice"),
        (5, "twice"),
        (6, None),
        (7, None),
    ]
    docs = create_documents_df(spark, [*rows, (None, "no id")], ["kept", "a.b"])
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        2,
        5,
        6,
        7,
    ]


def test_min_and_max_signatures_both_estimate_jaccard_similarity():
    words = random_words(1004, 4)
    shingle_sets, offsets = build_shingle_sets(
        pa.array([" ".join(words[:854]), " ".join(words[150:])]), 5
    )
    left_signature, right_signature = compute_min_max_signatures(
        shingle_sets, offsets[:-1], 4000
    ).T
    assert (left_signature == right_signature).reshape(2, -1).mean(
        axis=1
    ) == pytest.approx([0.7, 0.7], abs=0.025)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    roots = dict(
        connected_components(table(spark, "node long, other long", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )


def test_keeps_id_with_both_duplicate_and_unique_text(spark):
    rows = [(1, random_text(30, 1)), (2, random_text(30, 1)), (2, random_text(30, 2))]
    docs = create_documents_df(spark, rows + rows[2:])
    assert by_id(minhash.near_duplicate_groups(docs))[2].kept
    assert sorted(minhash.drop_near_duplicates(docs).collect()) == sorted(rows)


def test_prunes_candidate_pairs_that_share_only_boilerplate(spark, monkeypatch):
    texts = [
        f"{random_text(200, 0)} {random_text(70, 1 + pair)}" for pair in range(200)
    ]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts)]))
    assignments_per_call = []
    original_confirm = minhash._confirm

    def spy_confirm(assignments_df, shingles_df, percent):
        assignments_per_call.append(
            set(assignments_df.select("meeting", "doc_id").collect())
        )
        return original_confirm(assignments_df, shingles_df, percent)

    monkeypatch.setattr(minhash, "TILE_SHINGLES", 6000)
    monkeypatch.setattr(minhash, "_confirm", spy_confirm)
    assert groups(
        create_documents_df(spark, rows + rows[:50] * 3), 80
    ) == brute_force_groups(rows, 80)
    num_tiles, num_tile_pairs = (
        len({group_id for group_id, _ in assignments})
        for assignments in assignments_per_call
    )
    assert num_tile_pairs < num_tiles**2 / 10 and len(assignments_per_call[1]) <= len(
        rows
    )


def test_sets_at_exact_threshold_overlap_in_rarest_shingles(spark):
    shingle_sets = [
        (1, range(100)),
        (1, range(100)),
        (1, range(500, 900)),
        (2, range(85)),
    ]
    shingle_sets += [(3, range(200, 300)), (4, range(200, 284))]
    rows = [
        (doc_id, np.array(shingles, np.int64).tobytes())
        for doc_id, shingles in shingle_sets
    ]
    shingles_df = table(spark, "doc_id long, shingles binary", rows)
    actual = minhash._rarest_shingles(shingles_df, shingles_df, 85).collect()
    rarest_by_id = {
        i: {row.bucket for row in actual if row.doc_id == i} for i in (1, 2, 3, 4)
    }
    assert rarest_by_id[1] & rarest_by_id[2] == {84} and not rarest_by_id[3]
