"""Exact top-k maximum inner product search over quantised vectors.

Each shard stores its vectors by descending norm, plus a copy rotated onto their singular vectors so
that the leading components dominate the inner product. Two Cauchy-Schwarz bounds prune the search:
a query terminates early when the remaining norms are too small to affect its top k, and a pair is
pruned when its partial sum plus the product of the residual norms is below the threshold. The
remaining pairs are scored exactly as integers.

Each partition (lane) is a random subset of the table, split into shards by descending norm. A query
keeps its k-th best score across shards, so low-norm vectors in later shards are skipped.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.vectors import (
    FEWEST_TASK_ROWS,
    Arrays,
    ShardPartitioning,
    SearchMetric,
    QueryBlock,
    pack_shards,
    build_query_batches,
    search_shards,
    filter_valid_vectors,
)
from tickertone.session import task_count

# Unlike negation, this reverses the sort order without overflow.
PRODUCT = SearchMetric("long", lambda scores: -1 - scores)
_STEP_ROWS = 256
# Fractions of the rotated components after which the bound is checked.
_STAGES = (0.25, 0.5, 0.75, 0.9)
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Scale and floor valid vectors as doubles, since SQL's `floor` saturates at the long range."""
    scaled = f"x * {scale}"
    floored = (
        f"transform(embedding, x -> rint({scaled}) - int(rint({scaled}) > {scaled}))"
    )
    return filter_valid_vectors(vectors).withColumn("embedding", F.expr(floored))


def sort_and_rotate(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Sort a shard by descending norm and rotate it onto its right singular vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    rotation, _, _ = np.linalg.svd(vectors.T @ vectors)
    return {
        "ids": ids[order],
        "vectors": vectors[order],
        "lengths": norms[order],
        "rotation": rotation,
        "rotated": vectors[order] @ rotation,
    }


def find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of rotated query-vector pairs whose product may reach the query threshold."""
    query_idx = np.arange(len(queries))
    vector_idx = np.arange(len(vectors))
    partial_sums = np.zeros((len(query_idx), len(vector_idx)))
    is_candidate = np.ones((len(query_idx), len(vector_idx)), bool)
    start = 0
    for fraction in _STAGES:
        end = int(fraction * queries.shape[1])
        partial_sums += queries[query_idx, start:end] @ vectors[vector_idx, start:end].T
        query_residuals = np.linalg.norm(queries[query_idx, end:], axis=1)
        vector_residuals = np.linalg.norm(vectors[vector_idx, end:], axis=1)
        is_candidate &= (
            partial_sums + np.outer(query_residuals, vector_residuals)
            >= thresholds[query_idx, None]
        )
        query_mask = is_candidate.any(axis=1)
        vector_mask = is_candidate.any(axis=0)
        active = np.ix_(query_mask, vector_mask)
        query_idx = query_idx[query_mask]
        vector_idx = vector_idx[vector_mask]
        start = end
        partial_sums = partial_sums[active]
        is_candidate = is_candidate[active]
    query_positions, vector_positions = np.nonzero(is_candidate)
    return query_idx[query_positions], vector_idx[vector_positions]


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products of integer-valued vectors, clamped to the long range.

    Doubles are only exact below 2^53, so large products fall back to Python integers.
    """
    terms = left * right
    needs_bigint = np.abs(terms).sum(axis=1) >= 2.0**52
    scores = np.where(needs_bigint, 0, terms.sum(axis=1)).astype(np.int64)
    for pair in np.flatnonzero(needs_bigint):
        score = sum(
            int(a) * int(b) for a, b in zip(left[pair], right[pair], strict=True)
        )
        scores[pair] = max(_LONG.min, min(score, _LONG.max))
    return scores


def search_shard(_: int, shard: Arrays, block: QueryBlock) -> None:
    """Score the shard's vectors that pass pruning and update the query block's top-k results."""
    query_norms = np.linalg.norm(block.vectors, axis=1)
    rotated_queries = None
    for start in range(0, len(shard["ids"]), _STEP_ROWS):
        upper_bounds = query_norms * shard["lengths"][start]
        thresholds = (
            np.where(block.kth > _LONG.min, block.kth, -np.inf)
            - _ROUNDING_TOLERANCE * upper_bounds
        )
        active = np.flatnonzero(upper_bounds >= thresholds)
        if not len(active):
            break
        if rotated_queries is None:
            rotated_queries = block.vectors @ shard["rotation"]
        batch = shard["rotated"][start : start + _STEP_ROWS]
        query_idx, vector_idx = find_candidate_pairs(
            rotated_queries[active], batch, thresholds[active]
        )
        query_idx = active[query_idx]
        vector_idx = start + vector_idx
        scores = _exact_products(block.vectors[query_idx], shard["vectors"][vector_idx])
        block.offer(query_idx, shard["ids"][vector_idx], scores)


def shard_by_norm(
    vectors: DataFrame, shard_rows: int
) -> tuple[DataFrame, ShardPartitioning]:
    """Return shards of at most `shard_rows` vectors, along with their partitioning.

    Vectors are sorted by descending norm within each partition. Rows are hash-partitioned by id,
    so duplicate vectors are distributed evenly.
    """
    num_rows = vectors.count()
    num_partitions = min(
        task_count(vectors.sparkSession),
        num_rows // min(shard_rows, FEWEST_TASK_ROWS) + 1,
    )
    lanes = ShardPartitioning(num_partitions, num_rows // shard_rows + 1)
    first_shard = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)) * lanes.span
    row_index_template = (
        "row_number() OVER (PARTITION BY lane, size(embedding){} ORDER BY {}) - 1"
    )
    squared_norm = "aggregate(embedding, 0D, (total, x) -> total + x * x)"
    sharded = (
        lanes.deal(vectors.withColumn("shard", first_shard))
        .withColumn(
            "repeat",
            F.expr(row_index_template.format(", vec_id", "xxhash64(embedding)")),
        )
        .filter("repeat = 0")
        .withColumn(
            "place",
            F.expr(row_index_template.format("", f"{squared_norm} DESC, vec_id")),
        )
        .withColumn("shard", F.expr(f"shard + place div {shard_rows}"))
    )
    return pack_shards(sharded, sort_and_rotate), lanes


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query.

    The output columns are `query_id`, `rank`, `vec_id` and `score`.

    Each component `x` is quantised to `floor(scale * x)`. Scores are exact, but clamped to the long
    range. Ties go to the smaller `vec_id`. Self-matches are excluded, and a query returns fewer
    than `k` rows if there are too few candidates. Zero vectors are included; see the `vectors`
    module for which rows are filtered out. The result is empty if either input is empty.
    """
    shards, lanes = shard_by_norm(_quantise(vectors, scale), shard_rows)
    first_shards = F.expr(
        f"explode(sequence(0L, {lanes.count * lanes.span - 1}, {lanes.span}))"
    )
    query_batches = build_query_batches(_quantise(queries, scale), k)
    requests = [blocks.withColumn("shard", first_shards) for blocks in query_batches]
    return search_shards(shards, lanes, requests, search_shard, k, PRODUCT)
