"""Approximate nearest neighbours from forests of random-projection trees.

Every vector is indexed. A trunk (see `routing`) puts it into a shard of its neighbourhood, and a
query asks only the shards where its neighbours are likely to be. Each shard has its own forest and
search budget, so recall does not fall as the table grows, and a task's memory is that of one shard.
"""

import heapq
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.routing import Trunk, fit_trunk
from tickertone.llm.vectors import (
    FEWEST_TASK_ROWS,
    PAYLOAD_SCHEMA,
    Arrays,
    Batches,
    ShardPartitioning,
    SearchMetric,
    QueryBlock,
    as_matrix,
    pack_arrays,
    pack_shards,
    build_query_batches,
    search_shards,
    unpack_arrays,
    filter_valid_vectors,
)

DISTANCE = SearchMetric("double", lambda scores: scores)
# A cell is split only if it has more sample rows than this, or its size could not be estimated.
_CELL_SAMPLE_ROWS = 64
# A cell with this many shards gets a branch.
_MIN_SHARDS_TO_BRANCH = 4
# All branches go to every task. Their splits have at most about this many components: 64 MB.
_BRANCH_VALUE_BUDGET = 32 << 20


class ForestIndex(NamedTuple):
    """A `table` with the forest of each vector length and shard, and the `trunk` above them."""

    table: DataFrame
    trunk: Trunk


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors).filter("exists(embedding, x -> x != 0)")


def _random_direction(points: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A random unit vector, tilted towards where a few of the points spread most."""
    sample = points[random.integers(len(points), size=64)]
    sample = sample - sample.mean(axis=0)
    direction = random.standard_normal(points.shape[1])
    for _ in range(2):
        tilted = sample.T @ (sample @ direction)
        if 0 < np.linalg.norm(tilted) < np.inf:
            direction = tilted
        direction /= np.linalg.norm(direction)
    # Half precision splits as well, and takes a quarter of the space in a stored shard.
    return direction.astype(np.float16)


def grow_forest(
    ids: np.ndarray, vectors: np.ndarray, *, trees: int, leaf_rows: int, seed: int
) -> Arrays:
    """Balanced trees over one shard. Node `n` has the children `2n` and `2n + 1`; the root is 1.

    The trees hold each distinct vector once, so copies cannot use up a search; `row_of` gives each
    id's row. A node splits its rows at the median of a random projection. `rows[tree]` lists them
    leaf by leaf, and `edges` says where each leaf begins.
    """
    vectors, row_of = np.unique(vectors, axis=0, return_inverse=True)
    random = np.random.default_rng(seed)
    leaves = 1 << (max(len(vectors) - 1, 0) // leaf_rows).bit_length()
    edges = np.arange(leaves + 1) * len(vectors) // leaves
    rows = np.tile(np.arange(len(vectors), dtype=np.int32), (trees, 1))
    directions = np.zeros((trees, leaves, vectors.shape[1]))
    medians = np.zeros((trees, leaves))
    for tree in range(trees):
        for node in range(1, leaves):
            span = leaves >> (node.bit_length() - 1)
            first, middle, last = edges[
                node * span - leaves + np.array([0, span // 2, span])
            ]
            members = rows[tree, first:last]
            points = vectors[members]
            directions[tree, node] = _random_direction(points, random)
            heights = points @ directions[tree, node]
            order = np.argsort(heights, kind="stable")
            medians[tree, node] = heights[
                order[middle - first - 1 : middle - first + 1]
            ].mean()
            members[:] = members[order]
    return {
        "ids": ids,
        "row_of": row_of,
        "vectors": vectors,
        "rows": rows,
        "edges": edges,
        "directions": directions,
        "medians": medians,
    }


def leaf_candidates(forest: Arrays, query: np.ndarray, budget: int) -> np.ndarray:
    """The places of the ids in the most promising leaves, which hold about `budget` entries.

    All trees share one priority queue. A branch's cost is the sum of the squared distances from
    the query to the splits that it must cross to get there.
    """
    directions = forest["directions"]
    medians = forest["medians"]
    edges = forest["edges"]
    trees, leaves = medians.shape
    queue = [(0.0, tree, 1) for tree in range(trees)]
    seen = np.zeros(len(forest["vectors"]), bool)
    while queue and budget > 0:
        cost, tree, node = heapq.heappop(queue)
        while node < leaves:
            margin = float(directions[tree, node].dot(query) - medians[tree, node])
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        members = forest["rows"][tree, edges[node - leaves] : edges[node - leaves + 1]]
        seen[members] = True
        budget -= len(members)
    return np.flatnonzero(seen[forest["row_of"]])


def _search(number: int, forest: Arrays, block: QueryBlock, *, budget: int) -> None:
    asking = block.arrays["asking"][block.arrays["shards"] == number]
    found = []
    for row in np.flatnonzero(np.unpackbits(asking)):
        query = block.vectors[row]
        places = leaf_candidates(forest, query, budget)
        places = places[forest["ids"][places] != block.ids[row]]
        distances = np.linalg.norm(
            forest["vectors"][forest["row_of"][places]] - query, axis=1
        )
        # Candidates are in id order, so a stable sort gives ties to the smaller id.
        best = np.argsort(distances, kind="stable")[: block.k]
        found.append(
            (np.full(len(best), row), forest["ids"][places[best]], distances[best])
        )
    if found:
        block.offer(*map(np.concatenate, zip(*found, strict=True)))


def _fit_level(
    sample: np.ndarray, cells: float, shards: float, recall: float, seed: int
) -> Trunk:
    """A trunk or branch with `cells`, rounded up to a power of two, if the sample allows it."""
    leaf_rows = max(_CELL_SAMPLE_ROWS, int(len(sample) / cells))
    tree = grow_forest(
        np.arange(len(sample)), sample, trees=1, leaf_rows=leaf_rows, seed=seed
    )
    return fit_trunk(tree["directions"][0], tree["medians"][0], sample, shards, recall)


def _build_trunk(
    vectors: DataFrame, shard_rows: int, sample_rows: int, recall: float, seed: int
) -> Trunk:
    """The trunk for all `vectors`, from a sample of those that have the most common length."""
    rows, width = vectors.selectExpr(
        "count(*)", "coalesce(mode(size(embedding), true), 1)"
    ).first()
    # Drawing about twice the sample first keeps each task from sending a whole sample of its own.
    draws = max(1, rows // (2 * sample_rows))
    drawn = vectors.filter(
        f"size(embedding) = {width} AND pmod(xxhash64(vec_id), {draws}) = 0"
    )
    chosen = (
        drawn.orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_rows).toArrow()
    )
    sample = as_matrix(chosen["embedding"].combine_chunks(), width)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, rows / shard_rows, min(cores, rows // FEWEST_TASK_ROWS))
    return _fit_level(sample, shards, shards, recall, seed)


def _with_shards(vectors: DataFrame, trunk: Trunk) -> DataFrame:
    @F.arrow_udf("long")
    def shard_of(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        widths = embeddings.value_lengths().to_numpy()
        shards = np.empty(len(ids), np.int64)
        for width in np.unique(widths):
            rows = widths == width
            matrix = as_matrix(embeddings.filter(rows), width)
            shards[rows] = trunk.shards_of(ids.to_numpy()[rows], matrix)
        return pa.array(shards)

    return vectors.withColumn("shard", shard_of("vec_id", "embedding"))


def _build_branches(
    indexed: DataFrame, trunk: Trunk, recall: float, seed: int
) -> dict[int, Trunk]:
    """A branch for each cell of many shards, fitted in a task on the first of them.

    A hash fills a cell's shards, so each is a fair sample of the cell.
    """
    width = trunk.directions.shape[1]
    shards = np.diff(trunk.offsets)
    cell_at = {
        int(trunk.offsets[c]): int(c)
        for c in np.flatnonzero(shards >= _MIN_SHARDS_TO_BRANCH)
    }
    if not cell_at:
        return {}
    most_cells = _BRANCH_VALUE_BUDGET / (2 * width * len(cell_at))

    def fit(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
        (own,) = shards[trunk.cells_of(vectors[:1])]
        branch = _fit_level(vectors, min(own, most_cells), own, recall, seed)
        return {name: np.asarray(values) for name, values in branch._asdict().items()}

    def restored(fitted: Arrays) -> Trunk:
        directions = fitted["directions"].astype(np.float16)
        return Trunk(
            directions, fitted["medians"], fitted["offsets"], int(fitted["visits"])
        )

    placed = _with_shards(indexed.filter(f"size(embedding) = {width}"), trunk)
    lanes = ShardPartitioning.over(indexed.sparkSession, int(trunk.offsets[-1]))
    packed = pack_shards(lanes.deal(placed.filter(F.col("shard").isin(*cell_at))), fit)
    return {
        cell_at[row.shard]: restored(unpack_arrays(row.payload))
        for row in packed.collect()
    }


def build_forest(
    vectors: DataFrame,
    *,
    trees: int = 32,
    leaf_rows: int = 32,
    shard_rows: int = 16_384,
    sample_rows: int = 32_768,
    routing_recall: float = 0.995,
    seed: int = 0,
) -> ForestIndex:
    """Index all usable vectors (see `vectors`) except zero ones. The result can be stored.

    The trunk is fitted on at most `sample_rows` vectors, and each of its branches on one shard. At
    either level a query will visit as many cells as hold the share `routing_recall` of the true
    neighbours in that sample: few if the vectors form clusters, nearly all if they have no
    structure. Pass 1 for queries unlike the indexed vectors.
    Shards have about `shard_rows` vectors, or fewer where that would leave cores idle.
    """
    if leaf_rows < 2:
        raise ValueError("A leaf must be allowed at least two rows")
    vectors = _filter_nonzero_vectors(vectors)
    trunk = _build_trunk(vectors, shard_rows, sample_rows, routing_recall, seed)
    trunk = trunk.with_branches(_build_branches(vectors, trunk, routing_recall, seed))
    grow = partial(grow_forest, trees=trees, leaf_rows=leaf_rows, seed=seed)
    lanes = ShardPartitioning.over(vectors.sparkSession, int(trunk.offsets[-1]))
    return ForestIndex(
        pack_shards(lanes.deal(_with_shards(vectors, trunk)), grow), trunk
    )


def lane_requests(blocks: Batches, trunk: Trunk, lanes: ShardPartitioning) -> Batches:
    """For each lane, the part of each block that asks any of its shards, with a bit for each."""
    for batch in blocks:
        for payload in batch["payload"]:
            block = unpack_arrays(payload.as_py())
            width, cells = block["vectors"].shape[1], trunk.shards_to_ask(
                block["vectors"]
            )
            asked = ((shard, asking) for shards, asking in cells for shard in shards)
            for _, in_lane in groupby(asked, lambda pair: pair[0] // lanes.span):
                shards, asking = map(np.array, zip(*in_lane, strict=True))
                going = asking.any(axis=0)
                part = {name: values[going] for name, values in block.items()}
                part |= {
                    "shards": shards,
                    "asking": np.packbits(asking[:, going], axis=1),
                }
                request = {
                    "width": [width],
                    "shard": shards[:1],
                    "payload": [pack_arrays(part)],
                }
                yield pa.record_batch(request)


def nearest_neighbours(
    index: ForestIndex, queries: DataFrame, k: int = 10, *, budget: int = 8192
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` nearest vectors found for each query.

    The forest proposes `budget` leaf entries per shard asked, which are reranked by their exact
    Euclidean distance, the `score`. Ties go to the smaller `vec_id`. A query never finds its own
    id and gets fewer rows if there are fewer candidates; an unusable or zero query gets none.
    An empty table on either side gives no rows.
    """
    lanes = ShardPartitioning.over(queries.sparkSession, int(index.trunk.offsets[-1]))
    route = partial(lane_requests, trunk=index.trunk, lanes=lanes)
    requests = [
        blocks.mapInArrow(route, PAYLOAD_SCHEMA)
        for blocks in build_query_batches(_filter_nonzero_vectors(queries), k)
    ]
    return search_shards(
        index.table, lanes, requests, partial(_search, budget=budget), k, DISTANCE
    )
