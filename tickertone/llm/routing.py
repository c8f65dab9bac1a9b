"""Route vectors and queries to shards using a top-level tree (the trunk) above the forests.

A random-projection tree built on a sample partitions the vector space into cells. Each cell is
allocated shards in proportion to its share of the sample. Within a cell, vectors are
hash-partitioned by ID, so large numbers of duplicate vectors do not cause skew.

One sample supports a few hundred cells. For tables with more shards than that, a cell gets a
branch: a nested routing tree built on a sample of that cell, which allocates its shards likewise.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np

from tickertone.llm.batches import lengths_to_offsets, mix64

# Number of sample queries, and neighbours per query, used to estimate how many cells to probe.
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 512, 10


class Trunk(NamedTuple):
    """A routing tree: its splits, per-cell shard `offsets`, and cells probed per query (`visits`).

    Vectors whose dimension differs from the tree's are distributed and searched across all shards.
    """

    directions: np.ndarray
    medians: np.ndarray
    offsets: np.ndarray
    visits: int
    branches: tuple[tuple[int, "Trunk"], ...] = ()

    def with_branches(self, branches: Mapping[int, "Trunk"]) -> Self:
        """Return a copy with `branches` attached to their cells and the shards renumbered."""
        shard_counts = np.diff(self.offsets)
        for cell, branch in branches.items():
            shard_counts[cell] = branch.offsets[-1]
        return self._replace(
            offsets=lengths_to_offsets(shard_counts), branches=tuple(branches.items())
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each vector."""
        node = np.ones(len(vectors), np.int64)
        for _ in range(len(self.medians).bit_length() - 1):
            node = 2 * node + (
                (self.directions[node] * vectors).sum(axis=1) > self.medians[node]
            )
        return node - len(self.medians)

    def cell_ranks(self, queries: np.ndarray) -> np.ndarray:
        """Rank cells per query by the sum of squared distances to splits crossed to reach them."""
        margins = queries @ self.directions.T - self.medians
        costs = np.zeros((len(queries), 1))
        while (num_nodes := costs.shape[1]) < len(self.medians):
            distances = np.maximum(
                margins[:, num_nodes : 2 * num_nodes, None] * [1, -1], 0
            )
            costs = (costs[:, :, None] + distances**2).reshape(
                len(queries), 2 * num_nodes
            )
        costs[np.arange(len(queries)), self.cells_of(queries)] = -1
        return np.argsort(np.argsort(costs, axis=1, kind="stable"), axis=1)

    def shards_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the shard that stores each vector."""
        id_hashes = (mix64(ids.astype(np.uint64)) >> 1).astype(np.int64)
        if vectors.shape[1] != self.directions.shape[1]:
            return id_hashes % self.offsets[-1]
        cells = self.cells_of(vectors)
        local_shards = id_hashes % np.diff(self.offsets)[cells]
        for cell, branch in self.branches:
            cell_mask = cells == cell
            local_shards[cell_mask] = branch.shards_of(
                ids[cell_mask], vectors[cell_mask]
            )
        return self.offsets[cells] + local_shards

    def shards_to_ask(self, queries: np.ndarray) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each probed cell's shard range and a mask of the queries that probe it."""
        if queries.shape[1] != self.directions.shape[1]:
            probed = np.ones((len(queries), len(self.medians)), bool)
        else:
            probed = self.cell_ranks(queries) < self.visits
        branches = dict(self.branches)
        for cell in np.flatnonzero(probed.any(axis=0)).tolist():
            shards = range(self.offsets[cell], self.offsets[cell + 1])
            query_mask = probed[:, cell]
            if cell not in branches:
                yield shards, query_mask
                continue
            for local_shards, branch_mask in branches[cell].shards_to_ask(
                queries[query_mask]
            ):
                combined_mask = query_mask.copy()
                combined_mask[query_mask] = branch_mask
                yield shards[local_shards.start : local_shards.stop], combined_mask


def _estimate_num_probes(trunk: Trunk, points: np.ndarray, recall: float) -> int:
    """Estimate how many top-ranked cells to probe to reach the target `recall` on distinct points.

    The estimate is conservative because neighbours are closer in the full table than in a sample.
    """
    cells = trunk.cells_of(points)
    squared_norms = (points**2).sum(axis=1)
    query_indices = np.arange(0, len(points), -(-len(points) // _TRIAL_QUERIES))
    neighbour_ranks = []
    for query_idx, ranks in zip(
        query_indices, trunk.cell_ranks(points[query_indices]), strict=True
    ):
        distances = squared_norms - 2 * (points @ points[query_idx])
        distances[query_idx] = np.inf
        nearest = np.argpartition(distances, _TRIAL_NEIGHBOURS)[:_TRIAL_NEIGHBOURS]
        neighbour_ranks.append(ranks[cells[nearest]])
    return int(np.quantile(neighbour_ranks, recall, method="higher")) + 1


def fit_trunk(
    directions: np.ndarray,
    medians: np.ndarray,
    sample: np.ndarray,
    shards: float,
    recall: float,
) -> Trunk:
    """Allocate about `shards` shards to cells by their share of `sample`, and set the probe count.

    With a `recall` of 1, every query probes every cell.
    """
    trunk = Trunk(directions, medians, np.arange(len(medians) + 1), len(medians))
    fractions = np.bincount(trunk.cells_of(sample), minlength=len(medians)) / max(
        len(sample), 1
    )
    trunk = trunk._replace(
        offsets=lengths_to_offsets(np.maximum(np.rint(fractions * shards), 1))
    )
    if len(medians) == 1 or recall >= 1:
        return trunk
    return trunk._replace(
        visits=_estimate_num_probes(trunk, np.unique(sample, axis=0), recall)
    )
