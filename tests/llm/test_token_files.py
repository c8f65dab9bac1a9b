import heapq
import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tickertone.llm import jobs, tokenization
from tickertone.llm.batches import lengths_to_offsets
from tickertone.llm.huffman import HuffmanCode, code_lengths
from tickertone.llm.token_files import read_token_files, write_token_files
from tickertone.llm.tokenization import ID, TextEncoder, tokenizer_path

FRAGMENTS = [
    *" \n\t'.,!<|0asTİé数\u0301\xa0\u3000\x85\x1f",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[jobs.STORE_TOKENIZER, jobs.PACKING_TOKENIZER])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def assert_same_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_encoding(*encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 2000)
    for seed in range(4):
        assert_same_encoding(*encoders, [*EDGE_CASE_TEXTS, random_text(900, seed)])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.STORE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_encoding(
        TextEncoder(tokenizer.to_str().encode()), tokenizer, EDGE_CASE_TEXTS
    )


@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_length_limited_code_is_optimal(counts, limit):
    lengths = code_lengths(np.array(counts), limit)
    codes = itertools.product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(code, counts) for code in codes if sum(0.5**bits for bits in code) <= 1
    )
    assert (lengths @ counts, (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= limit


def test_large_length_limit_matches_unconstrained_huffman_size():
    counts = np.random.default_rng(1).integers(1, 1000, 300)
    heap, expected_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert code_lengths(counts, 25) @ counts == expected_bits


def test_code_words_are_canonical():
    code = HuffmanCode(np.array([9, 4, 7, 2]), np.array([1, 3, 2, 3]), block_ids=2)
    data, offsets, checkpoints = code.encode(np.array([9, 7, 2, 4]), np.array([0, 4]))
    assert data[: offsets[-1]].tolist() == [0b0_10_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("limit", [6, 25])
def test_blocks_decode_independently(limit):
    lengths = code_lengths(2 ** np.arange(40), limit)
    code = HuffmanCode(np.arange(40), lengths, block_ids=16)
    n_ids = np.array([100, 0, 1, 16, 33])
    ids = np.random.default_rng(2).integers(40, size=n_ids.sum())
    data, offsets, checkpoints = code.encode(ids, lengths_to_offsets(n_ids))
    assert lengths.max() == limit
    assert code.decode(data, offsets, checkpoints, n_ids).tolist() == ids.tolist()
    data[: checkpoints[3] // 8] = 0
    fourth_block = code.decode_blocks(data, checkpoints[3:4], np.array([16]))
    assert fourth_block.tolist() == ids[48:64].tolist()


def expected_store(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.STORE_TOKENIZER))
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), np.array(ids, ID).tobytes()
        start += len(ids)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(150_000, 1)]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *enumerate(texts),
        (2**62 + 1, "far"),
    ]
    docs = create_documents_df(spark, rows[::-1], ["ids", "start", "file"]).repartition(
        3
    )
    write_token_files(docs, str(tmp_path), tokenizer_path(jobs.STORE_TOKENIZER), 0)

    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert stored == list(expected_store(rows))
    assert read_token_files(spark, str(tmp_path), "doc_id = 5").collect() == [stored[8]]
    files = sorted((tmp_path / "documents").glob("part-*"))
    starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) > 1 and starts == sorted(starts)
    assert sum(file.stat().st_size for file in files) < 1.2 * starts[-1]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), tokenizer_path(jobs.STORE_TOKENIZER), 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    tokenizer_file = tokenizer_path(jobs.STORE_TOKENIZER)
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_file, 0
    )
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == list(
        expected_store(rows)
    )


def test_job_reports_every_document(spark, data_dir):
    docs = jobs.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_store(sorted(docs.collect()))
    ]
    assert sorted(jobs.store_token_ids(spark, data_dir).collect()) == expected
