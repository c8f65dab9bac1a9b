"""Shared vector search utilities: bounded-size shards, query blocks and distributed top-k search.

Shards are grouped into partitions (the `lane` column), about one per task. Each task holds a
bounded batch of queries in memory and scans its shards one at a time, keeping a running top-k per
query. A query is therefore copied at most once per partition, regardless of the number of shards.

Vector tables have `vec_id` and `embedding`; other columns are ignored. Rows with a null id, a null
vector or a null or non-finite component are excluded. Duplicate rows count once. Vectors are only
compared with vectors of the same dimension. If either table is empty, the result is empty.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm.batches import enumerate_rows, release_memory, run_starts
from tickertone.llm.lineage import settled
from tickertone.session import task_count

QUERY_BLOCK_ROWS = 256
# Approximate number of vector components and result slots per query batch: 64 MB as doubles.
WAVE_NUMBERS = 8 << 20
# Minimum number of vectors that justifies a separate task.
FEWEST_TASK_ROWS = 1024
PAYLOAD_SCHEMA = "width long, shard long, payload binary"
Arrays = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]


class ShardPartitioning(NamedTuple):
    """A layout of `count` partitions, each covering `span` consecutive shard ids."""

    count: int
    span: int

    @classmethod
    def over(cls, spark: SparkSession, shards: int) -> Self:
        """Create a layout for the given shard count, capped at the session's partition count."""
        shards_per_partition = -(-shards // task_count(spark))
        return cls(-(-shards // shards_per_partition), shards_per_partition)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Derive the partition id `lane` from each row's `shard` and repartition by it."""
        partition_id = F.expr(f"int(shard div {self.span})")
        return rows.withColumn("lane", partition_id).repartitionById(self.count, "lane")


class SearchMetric(NamedTuple):
    """The SQL type of scores, and a sort key function for arrays and columns (lower is better)."""

    kind: str
    cost: Callable


class QueryBlock:
    """A block of queries with their running top-k results.

    `kth` holds each query's k-th best score, or NaN until it has `k` candidates.
    """

    def __init__(self, arrays: Arrays, k: int, measure: SearchMetric):
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"]
        self.arrays = arrays
        self.k, self.kth, self._cost = k, np.full(len(self.ids), np.nan), measure.cost
        self._best = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, measure.kind),
        ]

    def offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k of the queries at `query_idx`, skipping self-matches."""
        not_self = self.ids[query_idx] != vec_ids
        query_idx, vec_ids, scores = candidates = [
            np.concatenate((current, new[not_self]))
            for current, new in zip(
                self._best, (query_idx, vec_ids, scores), strict=True
            )
        ]
        order = np.lexsort((vec_ids, self._cost(scores), query_idx))
        _, rank = enumerate_rows(np.bincount(query_idx))
        kth_idx = order[rank == self.k - 1]
        self.kth[query_idx[kth_idx]] = scores[kth_idx]
        self._best = [column[order[rank < self.k]] for column in candidates]

    def found(self) -> pa.RecordBatch:
        """Return the current top-k results as `query_id`, `vec_id` and `score`."""
        query_idx, vec_ids, scores = self._best
        return pa.record_batch(
            {"query_id": self.ids[query_idx], "vec_id": vec_ids, "score": scores}
        )


Search = Callable[[int, Arrays, QueryBlock], None]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite embedding, casting components to double."""
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).filter(f"vec_id IS NOT NULL AND {all_finite}")


def as_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert a list column to a matrix. Every row must have `dim` components."""
    return embeddings.flatten().to_numpy().reshape(len(embeddings), dim)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    if values.dtype == np.float64:
        with np.errstate(over="ignore"):
            for dtype in (np.float16, np.float32):
                if np.array_equal(downcast := values.astype(dtype), values):
                    return downcast
    return values


def pack_arrays(arrays: Arrays) -> bytes:
    """Serialize named arrays, downcasting doubles to the smallest lossless float type."""
    buffer = io.BytesIO()
    np.savez(
        buffer, **{name: _downcast_lossless(values) for name, values in arrays.items()}
    )
    return buffer.getvalue()


def unpack_arrays(payload: bytes) -> Arrays:
    """Deserialize a `pack_arrays` payload, casting floats back to double."""
    return {
        name: values.astype(np.float64) if values.dtype.kind == "f" else values
        for name, values in np.load(io.BytesIO(payload)).items()
    }


def pack_shards(
    partitioned_df: DataFrame, build: Callable[..., Arrays] = dict
) -> DataFrame:
    """Serialize `build(ids=, vectors=)` as one `payload` row per `lane`, dimension and `shard`."""

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("tie_break", "ascending")])
        rows = rows.take(run_starts(rows["vec_id"].to_numpy()))
        _, dim, shard_id = (part.as_py() for part in key)
        matrix = as_matrix(rows["embedding"].combine_chunks(), dim)
        payload = pack_arrays(build(ids=rows["vec_id"].to_numpy(), vectors=matrix))
        return pa.table({"width": [dim], "shard": [shard_id], "payload": [payload]})

    keyed_df = partitioned_df.selectExpr(
        *("lane", "bigint(size(embedding)) AS width", "shard"),
        *("vec_id", "embedding", "xxhash64(embedding) AS tie_break"),
    )
    return keyed_df.groupBy("lane", "width", "shard").applyInArrow(
        pack_shard, PAYLOAD_SCHEMA
    )


def build_query_batches(queries: DataFrame, k: int) -> list[DataFrame]:
    """Split queries into bounded-size batches of query blocks.

    Each block has a single `width`, with `ids` and `vectors` serialized in its `payload`.
    """
    n_rows, n_values = queries.selectExpr(
        "count(*)", f"sum(size(embedding) + {3 * k})"
    ).first()
    n_batches = (n_values or 0) // WAVE_NUMBERS + 1
    n_blocks = n_batches * (n_rows // (n_batches * QUERY_BLOCK_ROWS) + 1)
    sharded_df = queries.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    )
    blocks = pack_shards(
        ShardPartitioning.over(queries.sparkSession, n_blocks).deal(sharded_df)
    )
    if n_batches > 1:
        blocks = settled(blocks)
    return [
        blocks.filter(f"shard % {n_batches} = {i}").drop("shard")
        for i in range(n_batches)
    ]


def _search_partition(
    batches: Batches, search: Search, k: int, measure: SearchMetric
) -> Batches:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, group in groupby(rows, itemgetter("lane", "width")):
        blocks = []
        for row in group:
            if not row["is_shard"]:
                blocks.append(QueryBlock(unpack_arrays(row["payload"]), k, measure))
            elif blocks:
                shard = unpack_arrays(row["payload"])
                for block in blocks:
                    search(row["shard"], shard, block)
        yield from (block.found() for block in blocks)
    release_memory()


def search_shards(
    shards: DataFrame,
    lanes: ShardPartitioning,
    query_batches: list[DataFrame],
    search: Search,
    k: int,
    measure: SearchMetric,
) -> DataFrame:
    """Return each query's top-k results as `query_id`, `rank`, `vec_id` and `score`.

    Ties go to the smaller id. Each query block is routed to a partition by its `shard` value.
    `search(shard_id, shard, block)` is then called for every shard of the same dimension in that
    partition, in ascending id order. Each batch releases its shuffle files before the next starts.
    """
    rank_window = Window.partitionBy("query_id").orderBy(
        measure.cost(F.col("score")), "vec_id"
    )
    shards_df = settled(shards) if len(query_batches) > 1 else shards

    def search_batch(blocks: DataFrame) -> DataFrame:
        union_df = shards_df.withColumn("is_shard", F.lit(True)).unionByName(
            blocks.withColumn("is_shard", F.lit(False))
        )
        sorted_df = lanes.deal(union_df).sortWithinPartitions(
            "lane", "width", "is_shard", "shard"
        )
        candidates_df = sorted_df.mapInArrow(
            partial(_search_partition, search=search, k=k, measure=measure),
            f"query_id long, vec_id long, score {measure.kind}",
        )
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates_df.select("query_id", rank, "vec_id", "score").filter(
            f"rank <= {k}"
        )

    *earlier, last = query_batches
    return reduce(
        DataFrame.union,
        [*(settled(search_batch(batch)) for batch in earlier), search_batch(last)],
    )
