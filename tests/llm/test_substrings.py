import random
import re
import string
from functools import partial
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, create_documents_df, random_text
from tickertone.llm import jobs, substrings
from tickertone.llm.batches import lengths_to_offsets, slices
from tickertone.llm.chunking import GEAR, MAX_CHUNK_BYTES, chunk_edges, gear_hashes
from tickertone.llm.substrings import remove_repeated_passages


def split_into_chunks(*texts):
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    boundaries = chunk_edges(data, lengths_to_offsets([*map(len, encoded)]))
    return [chunk.tobytes() for chunk in np.split(data, boundaries)[1:-1]]


def test_gear_hashes_match_recurrence():
    data = np.frombuffer(random_text(50, 1).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = random_text(3000, 2)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 300 and len(set(map(len, before))) > 20
    assert len(set(before) - set(after)) <= 3


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        random_text(200, 3),
        random_text(200, 4),
    ]
    batch_chunks = split_into_chunks(*texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert b"".join(batch_chunks).decode() == "".join(texts)
    assert max(map(len, batch_chunks)) <= MAX_CHUNK_BYTES


def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    texts, expected = [], []
    for copy in range(3):
        for seed in range(120):
            n_words = (49, 50, 51, 900)[seed % 4]
            prefix = f"{random_text(seed + copy, f'{copy} {seed} before')} é{copy} "
            passage = random_text(n_words, seed)
            suffix = f"\n{copy} {random_text(30, f'{copy} {seed} after')}"
            texts.append(prefix + passage + suffix)
            deduplicated = (
                prefix + suffix,
                [(len(prefix), len(prefix + passage))],
                n_words,
            )
            expected.append(
                deduplicated if copy and n_words >= 50 else (texts[-1], [], 0)
            )
    actual = by_id(
        remove_repeated_passages(create_documents_df(spark, texts).repartition(5))
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == expected


def test_heavily_duplicated_passage_is_kept_once(spark):
    texts = [f"start{i} {random_text(70, 1)} {i}end" for i in range(600)]
    actual = by_id(
        remove_repeated_passages(create_documents_df(spark, texts).repartition(7))
    )
    expected = [texts[0], *(f"start{i}  {i}end" for i in range(1, 600))]
    assert [actual[doc_id].text for doc_id in range(600)] == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_intervening_partial_duplicate_does_not_mask_full_duplicate(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(substrings, "slices", partial(slices, max_bytes=10_000))
    texts = []
    for seed in range(40):
        footer = random_text(45, seed)
        passage = f"a b c d {seed}: {footer} :{seed} w x y z"
        texts += [
            f"first {passage} one",
            f"between {footer} them",
            f"second {passage} two",
        ]
    actual = by_id(
        remove_repeated_passages(
            create_documents_df(spark, texts).repartition(partitions)
        )
    )
    assert [actual[doc_id].removed_words for doc_id in range(120)] == [0, 0, 55] * 40
    assert {actual[doc_id].text for doc_id in range(2, 120, 3)} == {"second  two"}


def test_removes_duplicate_passage_too_short_to_contain_a_chunk(spark):
    rng = random.Random(0)
    passages = [" ".join(rng.choices(string.ascii_letters, k=50)) for _ in range(40)]
    texts = [f"start{i} {passage} {i}end" for i, passage in enumerate(passages * 2)]
    actual = by_id(remove_repeated_passages(create_documents_df(spark, texts)))
    assert [actual[doc_id].removed_words for doc_id in range(80)] == [0] * 40 + [
        50
    ] * 40


def test_collapses_repeated_word_to_single_occurrence(spark):
    words = ["a", "né", "stuck", "incomprehensibilities"]
    actual = by_id(
        remove_repeated_passages(
            create_documents_df(spark, [f"{word} " * 80 for word in words])
        )
    )
    assert [actual[doc_id].text.strip() for doc_id in range(4)] == words


def brute_force_duplicate_spans(texts, n_words):
    """Yield, for each text in order, the character spans covered by previously seen n-grams."""
    seen = set()
    for text in texts:
        word_spans, removed = [
            match.span() for match in re.finditer(r"[^ \t-\r]+", text or "")
        ], set()
        for start in range(len(word_spans) - n_words + 1):
            window = text[word_spans[start][0] : word_spans[start + n_words - 1][1]]
            if window in seen:
                removed.update(range(start, start + n_words))
            seen.add(window)
        runs = (
            [*run]
            for is_removed, run in groupby(range(len(word_spans)), removed.__contains__)
            if is_removed
        )
        yield [(word_spans[run[0]][0], word_spans[run[-1]][1]) for run in runs]


def test_keeps_adjacent_short_duplicates(spark):
    texts = [
        f"{random_text(30, 1)} x",
        f"y {random_text(30, 2)}",
        f"{random_text(30, 1)} {random_text(30, 2)}",
    ]
    assert (
        by_id(remove_repeated_passages(create_documents_df(spark, texts)))[2].text
        == texts[2]
    )


@pytest.mark.parametrize(
    "partitions, slice_bytes, n_words", [(1, 10**7, 50), (13, 5000, 50), (3, 900, 20)]
)
def test_removed_spans_match_brute_force(
    spark, monkeypatch, partitions, slice_bytes, n_words
):
    monkeypatch.setattr(substrings, "slices", partial(slices, max_bytes=slice_bytes))
    rng = random.Random(0)
    texts = [random_text(300, 0)]
    for _ in range(400):
        source = rng.choice(texts)
        start = rng.randrange(1000)
        repeated_phrase = (
            f"{random_text(rng.randint(1, 4), rng.randrange(5))} " * rng.randrange(60)
        )
        parts = [
            source[start : start + rng.randrange(250, 700)],
            repeated_phrase,
            "\0" * rng.randrange(600),
        ]
        parts += [random_text(rng.randrange(80), rng.random()), rng.choice(texts)[:400]]
        texts.append(rng.choice(["", " ", "\n"]).join(rng.sample(parts, 4)))
    result = remove_repeated_passages(
        create_documents_df(spark, texts).repartition(partitions), n_words
    )
    actual = [row.removed_spans for row in result.orderBy("doc_id").collect()]
    assert actual == list(brute_force_duplicate_spans(texts, n_words))


def test_handles_edge_case_rows(spark):
    long_text = random_text(700_000, 2)
    passage = random_text(60, 3)
    duplicate_text = random_text(80, 4)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (100, long_text),
        (101, f"new {long_text}"),
    ]
    rows += [(102, f"{passage} 0 {passage}")]
    rows += [
        (103, duplicate_text),
        (103, duplicate_text),
        (None, duplicate_text),
        (104, duplicate_text),
    ]
    docs = create_documents_df(spark, rows, ["excerpts", "cut", "row", "removed_words"])
    result = remove_repeated_passages(docs)

    changed = {101: ("new ", 700_000), 102: (f"{passage} 0 ", 60), 104: ("", 80)}
    expected = [
        (doc_id, *changed.get(doc_id, (text, 0)), "junk") for doc_id, text in rows
    ]
    actual = result.select("doc_id", "text", "removed_words", "cut").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert result.columns == [*docs.columns, "removed_spans"]


def test_handles_empty_input_and_empty_text(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    assert remove_repeated_passages(create_documents_df(spark, [""])).collect() == [
        (0, "", [], 0)
    ]


def test_job_reuses_document_shuffle_and_output_matches_removed_spans(spark, data_dir):
    result = jobs.cut_repeated_passages(spark, data_dir)
    actual = by_id(result)
    docs = (
        jobs.read_corpus_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    )
    for doc, spans in zip(
        docs, brute_force_duplicate_spans((doc.text for doc in docs), 50)
    ):
        text = doc.text
        assert actual[doc.doc_id].removed_spans == spans
        for start, end in reversed(actual[doc.doc_id].removed_spans):
            assert len(text[start:end].split()) >= 50
            text = text[:start] + text[end:]
        assert actual[doc.doc_id].text == text
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()
