"""Read and write a Huffman-coded token store, sorted by ascending `doc_id`.

A store is a directory with two tables. Parquet serves only as a container format, so that Spark's
commit protocol handles task retries and any Hadoop file system is supported.

- `code`: the code length of each token id in use (defining a canonical code) and the block size.
- `documents`: each document's global token offset (`start`), `n_tokens`, encoded `bits` and the
  bit offset of each block of ids (`checkpoints`). Files are range-partitioned by `doc_id`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.windows import CUMULATIVE_FRAME, SeriesWindow
from tickertone.llm.batches import from_binary, lengths_to_offsets, slices, to_binary
from tickertone.llm.huffman import HuffmanCode, code_lengths
from tickertone.llm.tokenization import map_token_ids
from tickertone.session import scratch_folder, task_count
from tickertone.sources.filesystem import join
from tickertone.sources.tables import create_small_dataframe

_BUNDLE_SCHEMA = "doc_ids array<long>, n_tokens array<long>, ids binary, counts binary"
_CODEBOOK_SCHEMA = "id long, bits long, block_ids long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, bits binary, checkpoints array<long>"
_DECODE_SLICE_BYTES = 1 << 20
# Payloads are already compressed, and a single row can be several megabytes.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]


def _build_bundle(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Pack a slice of documents and its token frequencies into one compressed row."""
    counts = np.bincount(ids)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "n_tokens": [np.diff(offsets)],
            "ids": [zstandard.compress(ids.astype(np.min_scalar_type(len(counts))), 1)],
            "counts": [zstandard.compress(counts, 1)],
        }
    )


def _sum_token_counts(batches: Batches) -> Batches:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for compressed in batch["counts"]:
            counts = np.frombuffer(
                zstandard.decompress(compressed.as_buffer()), np.int64
            )
            total = np.pad(total, (0, max(len(counts) - len(total), 0)))
            total[: len(counts)] += counts
    yield pa.record_batch({"key": np.flatnonzero(total), "n": total[total > 0]})


def _assign_file_numbers(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy())


def _sum_file_sizes(batches: Batches, bounds: np.ndarray) -> Batches:
    total = np.zeros(len(bounds) + 1, np.int64)
    for batch in batches:
        file_numbers = _assign_file_numbers(batch["doc_ids"].flatten(), bounds)
        np.add.at(total, file_numbers, batch["n_tokens"].flatten().to_numpy())
    yield pa.record_batch({"key": np.flatnonzero(total), "n": total[total > 0]})


def _collect_totals(
    bundles_df: DataFrame, count_partition
) -> tuple[np.ndarray, np.ndarray]:
    """Sum per-partition counts by key (token id or file number); return sorted keys and totals."""
    totals_df = (
        bundles_df.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .sum("n")
    )
    return tuple(np.array(sorted(totals_df.collect()), np.int64).reshape(-1, 2).T)


def _plan_files(bundles_df: DataFrame, n_files: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `doc_id` bounds that balance documents across files, and each file's token offset."""
    doc_ids_df = bundles_df.select(F.explode("doc_ids").alias("doc_id"))
    probabilities = [file_number / n_files for file_number in range(1, n_files)]
    bounds = np.array(doc_ids_df.approxQuantile("doc_id", probabilities, 0.1 / n_files))
    sizes_df = bundles_df.select("doc_ids", "n_tokens")
    nonempty_files, n_tokens = _collect_totals(
        sizes_df, partial(_sum_file_sizes, bounds=bounds)
    )
    return (
        bounds,
        lengths_to_offsets(n_tokens)[
            np.searchsorted(nonempty_files, np.arange(n_files))
        ],
    )


def _encode(
    batches: Batches, table: Broadcast, bounds: np.ndarray, starts: np.ndarray
) -> Batches:
    codec = HuffmanCode(*table.value)
    for batch in batches:
        for doc_ids, n_tokens, compressed in zip(*batch.columns, strict=True):
            offsets = lengths_to_offsets(n_tokens.values.to_numpy())
            raw = zstandard.decompress(compressed.as_buffer())
            ids = np.frombuffer(raw, f"u{len(raw) // offsets[-1]}")
            data, byte_offsets, checkpoints = codec.encode(ids, offsets)
            block_offsets = lengths_to_offsets(codec.block_counts(np.diff(offsets)))
            file_numbers = _assign_file_numbers(doc_ids.values, bounds)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "n_tokens": n_tokens.values,
                    "bits": to_binary(data, byte_offsets),
                    "checkpoints": pa.ListArray.from_arrays(block_offsets, checkpoints),
                    "file": file_numbers.astype(np.int32),
                    "file_start": starts[file_numbers],
                }
            )


def _decode(batches: Batches, table: Broadcast) -> Batches:
    codec = HuffmanCode(*table.value)
    for batch in slices(batches, "bits", _DECODE_SLICE_BYTES):
        n_tokens = batch["n_tokens"].to_numpy()
        checkpoints = batch["checkpoints"].flatten().to_numpy()
        ids = codec.decode(*from_binary(batch["bits"]), checkpoints, n_tokens)
        metadata = batch.select(["doc_id", "start", "n_tokens"])
        yield metadata.append_column(
            "ids", to_binary(ids, lengths_to_offsets(n_tokens))
        )


def write_token_files(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write a new token store to `store_dir`.

    `store_dir` must not already contain a store. The Huffman code is built from global token counts,
    with codewords limited to `max_bits`. Texts are tokenized once into a staging table and encoded
    before sorting, so the only large shuffle moves compressed data.

    Null or empty text is stored as just `eos_id`. Duplicate rows are kept, rows with a null
    `doc_id` sort first, and extra columns are ignored. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    n_files = task_count(docs_df.sparkSession)
    with scratch_folder(spark) as staging_dir:
        tokenized_df = map_token_ids(
            docs_df, tokenizer_file, eos_id, _build_bundle, _BUNDLE_SCHEMA
        )
        tokenized_df.write.options(**_PARQUET_OPTIONS).parquet(staging_dir)
        bundles_df = spark.read.schema(_BUNDLE_SCHEMA).parquet(staging_dir)

        ids, counts = _collect_totals(bundles_df.select("counts"), _sum_token_counts)
        lengths = code_lengths(counts, max_bits)
        rows = [
            (*entry, block_ids)
            for entry in zip(ids.tolist(), lengths.tolist(), strict=True)
        ]
        codebook_df = create_small_dataframe(
            spark, rows, StructType.fromDDL(_CODEBOOK_SCHEMA)
        )
        codebook_df.coalesce(1).write.parquet(join(store_dir, "code"))

        broadcast_codebook = spark.sparkContext.broadcast((ids, lengths, block_ids))
        bounds, starts = _plan_files(bundles_df, n_files)
        encoded_df = bundles_df.drop("counts").mapInArrow(
            partial(_encode, table=broadcast_codebook, bounds=bounds, starts=starts),
            f"{_ENCODED_SCHEMA}, file int, file_start long",
        )
        running_total = SeriesWindow(["file"], "doc_id").over(
            "sum(n_tokens)", CUMULATIVE_FRAME
        )
        (
            encoded_df.repartitionById(n_files, "file")
            .withColumn("start", F.expr(f"file_start + {running_total} - n_tokens"))
            .drop("file", "file_start")
            .write.options(**_PARQUET_OPTIONS)
            .parquet(join(store_dir, "documents"))
        )


def read_token_files(
    spark: SparkSession, store_dir: str, predicate: str = "true"
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and decoded `ids`.

    `predicate` is a SQL filter on the first three columns and is pushed down to the scan.
    """
    codebook = (
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(join(store_dir, "code")).toArrow()
    )
    ids, lengths, block_sizes = (column.to_numpy() for column in codebook.columns)
    broadcast_codebook = spark.sparkContext.broadcast(
        (ids, lengths, int(block_sizes.max(initial=1)))
    )
    encoded_df = spark.read.schema(f"{_ENCODED_SCHEMA}, start long").parquet(
        join(store_dir, "documents")
    )
    return encoded_df.filter(predicate).mapInArrow(
        partial(_decode, table=broadcast_codebook),
        "doc_id long, start long, n_tokens long, ids binary",
    )
