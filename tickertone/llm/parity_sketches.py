"""Executor-side parity sketches of shingle sets.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets flip the same
bits, so the Hamming distance between two sketches is at most the sets' symmetric difference.

A sketch is 2**64 bits wide, so unrelated blocks rarely collide regardless of corpus size. It is
never fully materialized. The join needs only one key per block, and distances are computed after
XOR-folding each block to a byte, which can only reduce them.

Sets are stored as ragged rows of sorted 64-bit shingle hashes.
"""

from collections.abc import Iterator

import numpy as np

from tickertone.llm.batches import enumerate_rows, lengths_to_offsets, mix64

# It is enough to have one more block than two matching sets can differ in. Doubling that lets a
# set skip the most frequent half of its blocks, such as those containing only boilerplate.
_SPARE_FACTOR = 2


def max_symmetric_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum symmetric difference between a set of each size and any matching set."""
    return sizes * (100 - percent) // percent


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers the range [2**(b - 1), 2**b)."""
    return np.frexp(sizes)[1].astype(np.int64)


def band_counts(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the number of bands each set is sketched in, from its own band upward.

    A pair is compared in the larger set's band. A set that can only match exact duplicates needs
    no sketch.
    """
    num_bands = size_band(sizes * 100 // percent) - size_band(sizes) + 1
    return np.where(max_symmetric_difference(sizes, percent) > 0, num_bands, 0)


class Sketches:
    """Sketches of a batch of sets in all their bands. Sketch i is for `owner[i]` in `band[i]`."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, percent: int):
        sizes = np.diff(offsets)
        self.owner, band_offset = enumerate_rows(band_counts(sizes, percent))
        self.band = size_band(sizes)[self.owner] + band_offset
        self.blocks = _SPARE_FACTOR * (
            max_symmetric_difference(1 << self.band, percent) + 1
        )
        self.offsets = lengths_to_offsets(self.blocks)
        sketch_idx, shingle_idx = enumerate_rows(sizes[self.owner])
        self._bits = shingles[offsets[self.owner][sketch_idx] + shingle_idx]
        block_idx = (self._bits >> 32).astype(np.int64) * self.blocks[sketch_idx] >> 32
        self._block = self.offsets[sketch_idx] + block_idx

    def _per_block(self, bit_masks: np.ndarray) -> np.ndarray:
        parities = np.zeros(self.offsets[-1], bit_masks.dtype)
        np.bitwise_xor.at(parities, self._block, bit_masks)
        return parities

    def block_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's sketch index and join key, a hash of content, position and band."""
        sketch_idx, block_idx = enumerate_rows(self.blocks)
        position_hash = mix64(
            (block_idx << 8 | self.band[sketch_idx]).astype(np.uint64)
        )
        return sketch_idx, (self._per_block(mix64(self._bits)) ^ position_hash).astype(
            np.int64
        )

    def folded(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each band's set indices and their folded sketches, one row of bytes per set."""
        parities = self._per_block(np.uint8(1) << (self._bits & 7).astype(np.uint8))
        for band in np.unique(self.band):
            sketch_idx = np.flatnonzero(self.band == band)
            block_idx = self.offsets[sketch_idx, None] + np.arange(
                self.blocks[sketch_idx[0]]
            )
            yield self.owner[sketch_idx], parities[block_idx]


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between a folded sketch and each row of `others`."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def find_verified_links(
    shingles: np.ndarray, offsets: np.ndarray, groups: np.ndarray, percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the fewest `(row, other_row, overlap)` edges that connect `groups` with matching sets.

    Only pairs from different groups with close enough sketches are compared exactly, nearest first.
    Sets in the largest group are never used as probes, as all other sets already probe them.
    """
    sizes, groups = np.diff(offsets), groups.copy()
    sets = np.split(shingles, offsets[1:-1])
    for rows, sketches in Sketches(shingles, offsets, percent).folded():
        _, group_idx, group_sizes = np.unique(
            groups[rows], return_inverse=True, return_counts=True
        )
        order = np.lexsort((group_idx, group_sizes[group_idx]))
        padding = ((0, 0), (0, -sketches.shape[1] % 8))
        rows = rows[order]
        sketches = np.pad(sketches[order], padding).view(np.uint64)
        for position, probe in enumerate(
            rows[: len(rows) - group_sizes.max()].tolist()
        ):
            candidate_idx = position + np.flatnonzero(
                groups[rows[position:]] != groups[probe]
            )
            candidates = rows[candidate_idx]
            distances = hamming_distances(sketches[position], sketches[candidate_idx])
            min_difference = np.maximum(
                distances, abs(sizes[candidates] - sizes[probe])
            )
            may_match = (100 + percent) * min_difference <= (100 - percent) * (
                sizes[candidates] + sizes[probe]
            )
            candidates = candidates[may_match][
                np.argsort(distances[may_match], kind="stable")
            ]
            while len(candidates := candidates[groups[candidates] != groups[probe]]):
                candidate = int(candidates[0])
                candidates = candidates[1:]
                overlap = len(
                    np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
                )
                if 100 * overlap >= percent * (
                    sizes[probe] + sizes[candidate] - overlap
                ):
                    groups[groups == groups[candidate]] = groups[probe]
                    yield probe, candidate, overlap
