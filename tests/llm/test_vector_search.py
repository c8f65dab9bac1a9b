import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import table
from tickertone.llm import forest, inner_products, jobs
from tickertone.llm.routing import Trunk
from tickertone.llm.vectors import (
    ShardPartitioning,
    QueryBlock,
    pack_arrays,
    unpack_arrays,
)
from tickertone.session import task_count

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    *enumerate([None, [1.0, None], [NAN, 1.0], [-INF, 1.0]], 900),
    (None, [1.0, 1.0]),
]


def vectors(spark, rows):
    df = table(spark, "vec_id long, embedding array<double>", rows)
    return df.selectExpr("*", "'junk' AS score", "'junk' AS shard", "'junk' AS rank")


def brute_force_search(rows, queries, measure, sign):
    results = []
    for query_id, query in queries:
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        top_k = sorted((sign * measure(query, vector), i) for i, vector in candidates)[
            :10
        ]
        results += [
            (query_id, rank, i, sign * score)
            for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


def product(left, right):
    dot_product = sum(
        math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
    )
    return max(-(2**63), min(dot_product, 2**63 - 1))


def test_recall_on_random_vectors_with_default_settings(spark, monkeypatch):
    # Use full shards, as in a large table: they are the worst case for the search budget.
    monkeypatch.setattr(forest, "FEWEST_TASK_ROWS", 16_384)
    points = np.random.default_rng(0).standard_normal((32_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    df = vectors(spark, list(enumerate(points.tolist())))
    queries = df.filter("vec_id % 200 = 0")
    actual = forest.nearest_neighbours(forest.build_forest(df), queries).collect()

    expected = {
        (q, i)
        for q in range(0, 32_000, 200)
        for i in np.argsort(-points @ points[q])[1:11]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    distances = [math.dist(points[row.query_id], points[row.vec_id]) for row in actual]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-14)


def test_clustered_queries_probe_few_shards_and_duplicates_do_not_skew_shards(spark):
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((60, 16))
    points = centroids[rng.integers(60, size=12_000)] + 0.1 * rng.standard_normal(
        (12_000, 16)
    )
    points[::3] = points[0]
    rows = [*enumerate(points.tolist()), (20_000, [1.0]), (20_001, [2.0])]
    df = vectors(spark, rows)
    index = forest.build_forest(df, trees=4, shard_rows=150, sample_rows=6000)
    actual = forest.nearest_neighbours(index, df.filter("vec_id % 100 = 0")).collect()

    expected = {
        (query, i)
        for query, _, i, _ in brute_force_search(rows, rows[::100], math.dist, 1)
    }
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(actual) == len(expected) and (20_000, 20_001) in pairs
    assert len(expected & pairs) >= 0.98 * len(expected)
    probes = index.trunk.shards_to_ask(points[1::3])
    shards_per_query = sum(
        len(shards) * query_mask.mean() for shards, query_mask in probes
    )
    assert shards_per_query < index.trunk.offsets[-1] / 4
    shard_sizes = [
        len(unpack_arrays(row.payload)["ids"]) for row in index.table.collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 300


def test_hierarchical_routing_prunes_shards_when_sample_yields_too_few_cells(spark):
    points = np.random.default_rng(8).uniform(1, 2, (40_000, 2))
    df = vectors(spark, [*enumerate(points.tolist()), (50_000, [1.0]), (50_001, [2.0])])
    index = forest.build_forest(df, trees=2, shard_rows=1000, sample_rows=128)
    actual = forest.nearest_neighbours(index, df.filter("vec_id % 400 = 0")).collect()

    def find_exact_neighbours(query):
        return np.argsort(np.linalg.norm(points - points[query], axis=1))[1:11]

    expected = {
        (query, i)
        for query in range(0, 40_000, 400)
        for i in find_exact_neighbours(query)
    }
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(expected & pairs) >= 0.98 * len(expected) and (50_000, 50_001) in pairs
    assert (
        sum(len(unpack_arrays(row.payload)["ids"]) for row in index.table.collect())
        == 40_002
    )

    def shards_per_query(router):
        probes = router.shards_to_ask(points[::400])
        return sum(len(shards) * query_mask.mean() for shards, query_mask in probes)

    assert len(index.trunk.branches) == len(index.trunk.medians) == 2
    assert (
        shards_per_query(index.trunk)
        < shards_per_query(index.trunk._replace(branches=())) / 3
    )


def test_packed_arrays_are_compressed_losslessly():
    integral = np.arange(2000.0)
    arrays = {
        "whole": integral,
        "large": integral * 1024,
        "thirds": integral / 3,
        "ids": np.arange(9),
    }
    restored = unpack_arrays(pack_arrays(arrays))
    for name, values in arrays.items():
        assert restored[name].dtype == values.dtype and (restored[name] == values).all()
    assert len(pack_arrays({"whole": integral})) < integral.nbytes / 3


def test_each_tree_indexes_all_rows_and_search_respects_budget():
    points = np.random.default_rng(1).standard_normal((3001, 8))
    index = forest.grow_forest(np.arange(3001), points, trees=4, leaf_rows=16, seed=0)
    assert (np.sort(index["rows"]) == np.arange(3001)).all()
    assert np.diff(index["edges"]).max() <= 16
    candidates = forest.leaf_candidates(index, points[7], budget=200)
    assert 7 in candidates and len(candidates) < 216


def test_nearest_neighbours_handles_duplicates_and_edge_case_rows(spark):
    rows = [(i, [3.0, 4.0]) for i in range(200)] + [
        (300, [3.0, 5.0]),
        (301, [6.0, 8.0]),
    ]
    rows += [(400, [1.0] * 5000), (401, [2.0] * 5000), (500, [7.0])]
    df = vectors(
        spark, [*rows, rows[3], *INVALID_VECTORS, (904, [0.0, -0.0]), (905, [])]
    )
    result = forest.nearest_neighbours(forest.build_forest(df, shard_rows=70), df)
    assert sorted(result.collect()) == brute_force_search(rows, rows, math.dist, 1)


@pytest.mark.parametrize("shard_rows", [400, 16_384])
def test_top_inner_products_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((1500, 12)) * rng.lognormal(0, 1, (1500, 1))
    points[::3] = points[0]
    rows = list(enumerate((points * 0.7 ** np.arange(12)).round(2).tolist()))
    df = vectors(spark, rows)
    result = inner_products.top_inner_products(
        df, df.filter("vec_id % 50 = 0"), shard_rows=shard_rows
    )
    assert sorted(result.collect()) == brute_force_search(rows, rows[::50], product, -1)


def test_top_inner_products_handles_edge_case_rows(spark):
    rows = [
        (0, [0.0, 0.0]),
        (1, [-1e-9, 0.5]),
        (2, [2e6 + 0.001, 3.0]),
        (3, [3e6 + 0.001, -1.0]),
    ]
    rows += [
        (4, [1e30, 1.0]),
        (5, [-1e30, 1.0]),
        (6, []),
        (7, []),
        (8, [1.0, 2.0, 3.0]),
    ]
    df = vectors(spark, [*rows, rows[1], *INVALID_VECTORS])
    result = inner_products.top_inner_products(df, df)
    assert sorted(result.collect()) == brute_force_search(rows, rows, product, -1)


def test_partial_sums_prune_most_pairs_without_false_negatives():
    points = np.floor(1024 * np.random.default_rng(3).standard_normal((2000, 32)))
    shard = inner_products.sort_and_rotate(np.arange(2000), points)
    scores = shard["vectors"][:20] @ shard["vectors"].T
    thresholds = np.sort(scores)[:, -10] - 0.5
    rotated = shard["rotated"]
    pairs = set(
        zip(*inner_products.find_candidate_pairs(rotated[:20], rotated, thresholds))
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= pairs
    assert len(pairs) < 0.1 * scores.size


def test_partitions_are_balanced_despite_duplicates_and_sorted_by_descending_norm(
    spark,
):
    points = np.random.default_rng(5).integers(-99, 99, (3000, 4)).astype(float)
    points[::3] = points[0]
    df = vectors(spark, list(enumerate(points.tolist()))).select("vec_id", "embedding")
    shards, partitioning = inner_products.shard_by_norm(df, shard_rows=20)
    partition_norms = [[] for _ in range(partitioning.count)]
    for row in sorted(shards.collect()):
        partition_norms[row.shard // partitioning.span] += unpack_arrays(row.payload)[
            "lengths"
        ].tolist()
    assert partitioning.count == task_count(spark) and sum(
        map(len, partition_norms)
    ) == len(points)
    assert max(map(len, partition_norms)) < 2 * len(points) / partitioning.count
    assert all(norms == sorted(norms, reverse=True) for norms in partition_norms)


def test_running_score_threshold_prunes_low_norm_shards():
    points = np.floor(1024 * np.random.default_rng(6).standard_normal((600, 8)))
    block = QueryBlock(
        {"ids": np.arange(5), "vectors": points[:5]}, 10, inner_products.PRODUCT
    )
    inner_products.search_shard(
        0, inner_products.sort_and_rotate(np.arange(600), points), block
    )
    initial_results = block.found()
    shard_without_vectors = {"ids": np.arange(600, 900), "lengths": np.full(300, 50.0)}
    inner_products.search_shard(1, shard_without_vectors, block)
    assert len(initial_results) == 50 and block.found() == initial_results


@pytest.mark.parametrize("shards", [3, 5000])
def test_query_is_replicated_once_per_task_regardless_of_shard_count(spark, shards):
    router = Trunk(np.zeros((1, 2)), np.zeros(1), np.array([0, shards]), visits=1)
    block = pack_arrays({"ids": np.arange(9), "vectors": np.ones((9, 2))})
    blocks = [pa.record_batch({"payload": [block]})]
    partitioning = ShardPartitioning.over(spark, shards)
    requests = forest.lane_requests(blocks, router, partitioning)
    payloads = [unpack_arrays(request["payload"][0].as_py()) for request in requests]
    assert len(payloads) <= task_count(spark)
    assert np.concatenate([payload["shards"] for payload in payloads]).tolist() == list(
        range(shards)
    )
    assert (
        sum(np.unpackbits(payload["asking"]).sum() for payload in payloads)
        == 9 * shards
    )


def test_multiple_query_batches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickertone.llm.vectors.WAVE_NUMBERS", 2000)
    monkeypatch.setattr("tickertone.llm.vectors.QUERY_BLOCK_ROWS", 16)
    rows = list(
        enumerate(np.random.default_rng(7).standard_normal((100, 3)).round(1).tolist())
    )
    df = vectors(spark, rows)
    result = inner_products.top_inner_products(df, df, shard_rows=5)
    assert sorted(result.collect()) == brute_force_search(rows, rows, product, -1)


def test_search_without_candidates_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(0, [1.0])])
    for df, queries in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert (
            forest.nearest_neighbours(forest.build_forest(df), queries).collect() == []
        )
        assert inner_products.top_inner_products(df, queries).collect() == []


def test_nearest_neighbour_job_reaches_90_percent_recall(spark, data_dir):
    embeddings = jobs.read_corpus_table(spark, data_dir, "embeddings")
    rows = embeddings.select("vec_id", "embedding").dropna().collect()
    expected = brute_force_search(
        rows, [row for row in rows if row.vec_id % 100 == 0], math.dist, 1
    )
    actual = set(
        jobs.nearest_embeddings(spark, data_dir).select("query_id", "vec_id").collect()
    )
    assert sum((query, i) in actual for query, _, i, _ in expected) >= 0.9 * len(
        expected
    )
