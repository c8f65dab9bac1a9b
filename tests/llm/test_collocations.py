import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import table
from tickertone.llm import collocations, phrase_counts
from tickertone.llm.lineage import settled

DOCS_SCHEMA = "text string, lang string"


def reference_phrase_counts(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, " ".join(words[start:end])) for end in ends)
    return counts


def reference_collocations(rows, top, support, max_words):
    counts = reference_phrase_counts(rows, max_words)
    entries_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= support
    }
    for (lang, phrase), count in candidates.items():
        containing_keys = (
            key
            for key in candidates
            if key[0] == lang and f" {phrase} " in f" {key[1]} "
        )
        if any(2 * counts[key] >= count for key in containing_keys if key[1] != phrase):
            continue
        words, splits = phrase.split(" "), []
        for k in range(1, len(words)):
            left_count = counts[lang, " ".join(words[:k])]
            right_count = counts[lang, " ".join(words[k:])]
            splits.append(
                (
                    10**6 * count * count // (left_count * right_count),
                    k,
                    left_count,
                    right_count,
                )
            )
        score, k, left_count, right_count = min(splits)
        row = (phrase, count, left_count, right_count, counts[lang, ""], score, k)
        entries_by_lang.setdefault(lang, []).append(
            (-score, -count, phrase.encode(), row)
        )
    return sorted(
        (lang, rank, *entry[-1])
        for lang, entries in entries_by_lang.items()
        for rank, entry in enumerate(sorted(entries)[:top], 1)
    )


def generate_phrase_corpus(count):
    """Generate synthetic texts that mix a few fixed phrases with common and rare words."""
    rng = random.Random(0)
    vocabulary = [
        "the",
        "New York",
        "É é",
        "ad hoc net work",
        "a a a",
        ".",
        "x,",
        "\t",
        "\r\n",
        "🙂 ￮",
    ]
    vocabulary += [f"w{number}" for number in range(40)]
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
    texts = (
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 90)))
        for _ in range(count)
    )
    return [(text, rng.choice(["en", "en", "fr", None, "und", ""])) for text in texts]


def test_scores_and_subphrase_pruning_match_hand_computed_values(spark):
    texts = (
        ["New  York\tcity."] * 2 + ["new york! york, new"] * 2 + ["hot dog; hot"] * 3
    )
    docs = table(spark, DOCS_SCHEMA, [(text, "en") for text in texts])
    assert sorted(collocations.mine_collocations(docs, support=2).collect()) == [
        ("en", 1, "hot dog", 3, 6, 3, 23, 500_000, 1),
        ("en", 2, "new york city", 2, 6, 2, 23, 333_333, 1),
    ]


@pytest.mark.parametrize("shards, partitions", [(1, 1), (3, 7), (12, 2)])
def test_counts_do_not_depend_on_shards_cells_or_partitions(
    spark, monkeypatch, shards, partitions
):
    monkeypatch.setattr(phrase_counts, "CELL_BYTES", 3000)
    rows = generate_phrase_corpus(300)
    docs = table(spark, DOCS_SCHEMA, rows).repartition(partitions)
    actual = phrase_counts.frequent_phrases(docs, 10, 3, shards).collect()
    assert sorted(actual) == sorted(
        (*k, n) for k, n in reference_phrase_counts(rows, 3).items() if n >= 10
    )


def test_local_supports_scale_with_shard_size_without_false_negatives():
    assert phrase_counts.local_supports({0: 500, 1: 490, 2: 10}, 10) == {
        0: 5,
        1: 5,
        2: 1,
    }
    rng = random.Random(0)
    for support in range(1, 60):
        sizes = {shard: rng.randint(1, 10**15) for shard in range(rng.randint(1, 9))}
        assert (
            sum(n - 1 for n in phrase_counts.local_supports(sizes, support).values())
            < support
        )


def test_both_phases_reuse_one_shuffle_without_broadcast(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        phrase_counts, "settled", lambda df: captured_dfs.append(df) or settled(df)
    )
    phrase_counts.frequent_phrases(
        table(spark, DOCS_SCHEMA, generate_phrase_corpus(40))
    )
    plan = (
        captured_dfs[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        plan.count("MapInArrow") == 1
        and "ReusedExchange" in plan
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("top, support, max_words", [(2000, 10, 3), (7, 4, 5)])
def test_collocations_match_brute_force(spark, top, support, max_words):
    rows = generate_phrase_corpus(200)
    result_df = collocations.mine_collocations(
        table(spark, DOCS_SCHEMA, rows), top, support, max_words
    )
    assert sorted(result_df.collect()) == reference_collocations(
        rows, top, support, max_words
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**15
    left_count = 9 * 10**15 + 1
    right_count = 4 * 10**15
    rows = [("en", "x y", count), ("en", "x", left_count), ("en", "y", right_count)]
    counts_df = table(spark, "lang string, phrase string, count long", rows)
    scored_df = collocations.score_phrases(counts_df)
    assert (
        scored_df.first().score
        == 10**6 * count * count // (left_count * right_count)
        == 249_999
    )


def test_handles_edge_case_rows(spark):
    rows = [(text, None) for text in EDGE_CASE_TEXTS] * 10 + [
        ("very long " * 500_000, "a\nb")
    ]
    conflicting_columns = {
        name: F.lit(None).cast("int") for name in ("doc_id", "shard", "phrase", "count")
    }
    result_df = collocations.mine_collocations(
        table(spark, DOCS_SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert (
        sorted(result_df.collect()) == reference_collocations(rows, 2000, 10, 3) != []
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (" . ", "en")]])
def test_input_without_words_yields_no_collocations(spark, rows):
    assert (
        collocations.mine_collocations(table(spark, DOCS_SCHEMA, rows)).collect() == []
    )
