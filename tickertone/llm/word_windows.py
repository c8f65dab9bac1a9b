"""Task-local helpers for word boundaries and sliding word windows over ragged text arrays."""

import numpy as np

from tickertone.llm.batches import hash_rows, mix64, to_binary

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_HASH_BASE = 0x9E3779B97F4A7C15


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one `[start, end)` row per run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any `[start, end)` range."""
    n_starts, n_ends = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:size] > 0


def find_word_ranges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the `[start, end)` byte range of each word, splitting texts on ASCII whitespace."""
    # Insert a separator after each text so its last word does not merge with the next text's first.
    padded_ranges = find_true_runs(np.insert(~_IS_SPACE[data], offsets[1:], False))
    word_counts = np.diff(
        np.searchsorted(padded_ranges[:, 0], offsets + np.arange(len(offsets)))
    )
    return padded_ranges - np.repeat(np.arange(len(word_counts)), word_counts)[:, None]


def _rolling_hash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the `length` values beginning at each start index."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64))
        for exponent in (1, -1)
    )
    sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return ((sums[starts + length] - sums[starts]) * inverse_powers[starts]).astype(
        np.int64
    )


def window_digests(
    data: np.ndarray, words: np.ndarray, window_starts: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return both halves of each window's digest. `window_starts` holds indices into `words`.

    Only the words in those windows and the whitespace between them are hashed.
    """
    covered_idx = np.flatnonzero(
        coverage_mask(window_starts, window_starts + n_words, len(words))
    )
    all_parts = to_binary(data, np.append(words.ravel(), len(data)))
    parts = all_parts.take(
        np.add.outer(2 * covered_idx, [0, 1]).ravel()
    ).dictionary_encode()
    hashes = hash_rows(parts.dictionary)[parts.indices.to_numpy()]
    starts = 2 * np.searchsorted(covered_idx, window_starts)
    length = 2 * n_words - 1
    return _rolling_hash(hashes, starts, length), _rolling_hash(
        mix64(hashes), starts, length
    )
