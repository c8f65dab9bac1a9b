"""Task-local word shingling, min-max hash signatures, LSH banding and exact Jaccard comparison.

Each shingle set is stored as a sorted row of 64-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import (
    enumerate_rows,
    hash_rows,
    lengths_to_offsets,
    mix64,
    split_words,
)

BAND_ROWS = 6
# False negative rate: the probability that two documents exactly at the threshold share no band.
MISS_RATE = 1e-6


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes as a ragged array, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields a single shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_rows(words.dictionary)[words.indices.to_numpy()]
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    row_indices, positions = enumerate_rows(counts)
    first_word = (
        word_offsets[row_indices] + (shingle_size - 1) * row_indices + positions
    )
    shingles = np.zeros(len(row_indices), np.uint64)
    for step in range(shingle_size):
        shingles = mix64(shingles ^ padded[first_word + step])

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def band_count(percent: int) -> int:
    """Return the even band count that keeps false negatives below `MISS_RATE` at `percent` similarity."""
    collision_prob = min((percent / 100) ** BAND_ROWS, 1 - MISS_RATE)
    return 2 * math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob) / 2)


def compute_min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature column per non-empty set: the minima of all permutations, then the maxima.

    Two sets share a minimum (or a maximum) with probability equal to their Jaccard similarity, so
    each hash evaluation yields two signature values.
    """
    odd_factors = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    for index, factor in enumerate(odd_factors):
        np.multiply(values, factor, out=permuted)
        signatures[0, index] = np.minimum.reduceat(permuted, starts)
        signatures[1, index] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts))


def compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, bands: int
) -> np.ndarray:
    """Return a row of LSH bucket keys per non-empty set. No band uses both min and max of a permutation."""
    signatures = compute_min_max_signatures(shingles, starts, bands * BAND_ROWS // 2)
    keys = mix64(np.arange(bands, dtype=np.uint64))[:, None]
    for row in range(BAND_ROWS):
        keys = mix64(keys ^ signatures[row::BAND_ROWS])
    return keys.T.astype(np.int64)


def find_spanning_edges(
    shingles: np.ndarray, offsets: np.ndarray, groups: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between `groups` with sets of at least `percent` Jaccard similarity.

    Sets with too few shared shingles are pruned first. A graph traversal from each group then
    compares only against unvisited sets, so a cluster of near-duplicates takes a single pass.
    """
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    shared_ids = shingle_ids[is_shared]
    unvisited = 100 * np.bincount(set_ids, minlength=len(sizes)) >= percent * sizes
    for root in np.unique(groups[unvisited]).tolist():
        matched_groups, frontier = [root], []
        while True:
            if (
                matched_groups
                and (discovered := unvisited & np.isin(groups, matched_groups)).any()
            ):
                frontier += np.flatnonzero(discovered).tolist()
                unvisited &= ~discovered
                set_ids, shared_ids = (
                    set_ids[unvisited[set_ids]],
                    shared_ids[unvisited[set_ids]],
                )
            if not frontier or not len(set_ids):
                break
            current = frontier.pop()
            in_current = np.zeros(len(doc_freqs), bool)
            in_current[shingle_ids[offsets[current] : offsets[current + 1]]] = True
            overlap = np.bincount(set_ids[in_current[shared_ids]], minlength=len(sizes))
            is_similar = 100 * overlap >= percent * (sizes + sizes[current] - overlap)
            matched_groups = np.unique(groups[is_similar]).tolist()
            yield from ((group, root) for group in matched_groups)
