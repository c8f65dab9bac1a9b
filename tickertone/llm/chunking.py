"""Content-defined chunking with a gear rolling hash.

A chunk ends where the hash is a local minimum within `RADIUS` bytes on either side. Boundaries
depend only on nearby bytes, so an insertion does not affect distant ones. Unlike a bitmask test,
this cannot leave a long span without a boundary by chance.
"""

import numpy as np

from tickertone.llm.batches import enumerate_rows, mix64

WINDOW = 32
# Chunks average twice the radius, so a 50-word passage contains several complete chunks.
RADIUS = 20
MAX_CHUNK_BYTES = 256
# An anchored chunk's boundaries depend on this many bytes before it and `RADIUS` bytes after it.
CONTEXT = WINDOW + 2 * RADIUS
GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit `hash = 2 * hash + GEAR[byte]` at each byte, using recursive doubling."""
    hashes, span = GEAR[data], 1
    while span < WINDOW:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def _local_minima(
    hashes: np.ndarray, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the local minima that end chunks, and whether each is the first in its run of ties."""
    rolling_min, span = hashes, 1
    while span < RADIUS:
        step = min(span, RADIUS - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    middle = hashes[RADIUS:-RADIUS]
    left_min = rolling_min[: -RADIUS - 1]
    right_min = rolling_min[RADIUS + 1 :]
    minima = np.flatnonzero((middle <= left_min) & (middle <= right_min)) + RADIUS
    minima = minima[text_mask[minima]]
    # Short repeating patterns produce closely spaced ties. Keep every n-th to get identical chunks.
    gaps = np.diff(minima, prepend=-1)
    indices = np.arange(len(minima))
    tie_rank = indices - np.maximum.accumulate(np.where(gaps > RADIUS, indices, 0))
    selected = tie_rank % (RADIUS // gaps + 1) == 0
    return minima[selected], tie_rank[selected] == 0


def anchored_edges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `chunk_edges` offsets and a mask of anchored chunks.

    An anchored chunk has the same boundaries wherever its context recurs. Other chunks are
    positioned relative to an earlier boundary, in repeating text or a long span with no minimum.
    """
    padding = WINDOW + RADIUS
    padded = np.insert(data, np.repeat(offsets, padding), 0)
    text_mask = np.insert(np.ones(len(data), bool), np.repeat(offsets, padding), False)
    minima, is_first = _local_minima(gear_hashes(padded), text_mask)
    ends = (
        minima
        + 1
        - padding * np.searchsorted(offsets + padding * np.arange(len(offsets)), minima)
    )
    boundaries = np.sort(np.concatenate((ends, offsets)))
    chunk_idx, part_idx = enumerate_rows(-(-np.diff(boundaries) // MAX_CHUNK_BYTES))
    starts = boundaries[chunk_idx] + part_idx * MAX_CHUNK_BYTES
    return np.append(starts, len(data)), np.isin(starts, ends[is_first], kind="table")


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk offsets for a ragged array of texts. Each text is chunked independently."""
    return anchored_edges(data, offsets)[0]
