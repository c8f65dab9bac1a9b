"""Extract the distinct words from texts using vectorized hashing and sorting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import from_binary, hash_rows, mix64, to_binary

# Words are hashed in 7-byte chunks, leaving one byte of each 64-bit value for the chunk length.
_CHUNK_BYTES, _MOST_CHUNKS = 7, 3


class HashedWords(NamedTuple):
    """Distinct words (`spellings`), their `hashes`, and a ragged array of word ids (`numbers`)."""

    spellings: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash key, in ascending key order, and the inverse indices.

    Sorting the keys with their indices packed into the low bits is faster than `argsort`.
    A merge sort then corrects the order of the few keys that differ only in those bits.
    """
    mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~mask
    order |= np.arange(len(keys))
    order.sort()
    order &= mask
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse


def _pack_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack the prefix of each byte range in `data` and the prefix length into one uint64."""
    lengths = np.minimum(ends - starts, _CHUNK_BYTES).view(np.uint64)
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    return uint64_view[starts] << 64 - 8 * lengths | lengths


def hashed_words(texts: pa.Array) -> HashedWords:
    """Split each text on ASCII whitespace and hash the words. Null texts have no words."""
    # Padding separates the texts and makes an 8-byte read safe at any offset within a word.
    padding = pa.scalar(" " * 8, texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        padding, texts.fill_null(""), padding, separator
    )
    data, text_offsets = from_binary(padded)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    bounds = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(data))
    starts = bounds[:-1:2].copy()
    ends = bounds[1::2]
    words_and_gaps = to_binary(data, bounds)

    hashes = mix64(_pack_prefixes(data, starts, ends))
    pending = np.flatnonzero(ends - starts > _CHUNK_BYTES)
    for offset in range(_CHUNK_BYTES, _MOST_CHUNKS * _CHUNK_BYTES, _CHUNK_BYTES):
        chunk_starts = starts[pending] + offset
        word_ends = ends[pending]
        hashes[pending] = mix64(
            hashes[pending] ^ _pack_prefixes(data, chunk_starts, word_ends)
        )
        pending = pending[word_ends - chunk_starts > _CHUNK_BYTES]
    hashes[pending] = hash_rows(words_and_gaps.take(2 * pending))

    hashes = hashes.view(np.int64)
    unique_idx, word_ids = distinct(hashes)
    words = words_and_gaps.take(2 * unique_idx).view(pa.string())
    return HashedWords(
        words, hashes[unique_idx], word_ids, np.searchsorted(starts, text_offsets)
    )
