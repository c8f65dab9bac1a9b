"""Canonical, length-limited Huffman codes for token ids, in independently decodable blocks."""

import numpy as np

from tickertone.llm.batches import enumerate_rows, lengths_to_offsets, run_starts

# A code must fit in a byte-aligned 32-bit read, starting at any bit of the first byte.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using the package-merge algorithm."""
    num_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or num_symbols > 1 << max_bits:
        raise ValueError(
            f"Cannot code {num_symbols} ids with at most {max_bits} bits each"
        )
    if num_symbols < 2:
        return np.ones(num_symbols, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    leaves = counts[frequency_order]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate((leaves, packages))
        order = np.argsort(items, kind="stable")
        levels.append(order < num_symbols)
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(num_symbols, np.int64)
    num_selected = 2 * num_symbols - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = is_leaf[:num_selected].sum()
        lengths[frequency_order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, with codewords ordered by length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.block_ids = block_ids
        self._width = int(lengths.max(initial=1))
        # A codeword fills every decoding table entry whose index has it as a prefix.
        entry_counts = 1 << (self._width - lengths)
        self._table_id = np.resize(
            np.repeat(ids, entry_counts), 1 << self._width
        ).astype("<u4")
        self._table_bits = np.resize(
            np.repeat(lengths, entry_counts), 1 << self._width
        ).astype(np.uint8)
        self._bits = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._bits[ids] = lengths
        self._left_aligned = np.zeros(len(self._bits), np.uint64)
        self._left_aligned[ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def block_counts(self, row_lengths: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each row."""
        return -(-row_lengths // self.block_ids)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode ragged ids into bytes, row offsets and each block's bit offset within its row."""
        row_lengths = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self._bits[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        row, block = enumerate_rows(self.block_counts(row_lengths))
        checkpoints = (
            unpadded_offsets[offsets[row] + block * self.block_ids]
            - unpadded_offsets[offsets[row]]
        )

        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], row_lengths
        )
        # Sum codes starting in the same 32-bit word in 64 bits; the low half goes to the next word.
        word_starts = run_starts(bit_offsets >> 5)
        sums = np.add.reduceat(
            self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[bit_offsets[word_starts] >> 5] = sums >> 32
        words[(bit_offsets[word_starts] >> 5) + 1] |= sums.astype(np.uint32)
        return words.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        row_lengths: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode` into a flat array of ids in row order."""
        row, block = enumerate_rows(self.block_counts(row_lengths))
        sizes = np.minimum(row_lengths[row] - block * self.block_ids, self.block_ids)
        return self.decode_blocks(data, 8 * byte_offsets[row] + checkpoints, sizes)

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode `sizes[i]` ids starting at `bit_offsets[i]`, vectorising lookups across blocks."""
        num_steps = int(sizes.max(initial=0))
        padded = np.concatenate((data, np.zeros(4 * num_steps + 4, np.uint8)))
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.uint32)
        ids = np.empty((num_steps, len(bit_offsets)), "<u4")
        for step in range(num_steps):
            table_idx = (
                words[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            ) >> (32 - self._width)
            ids[step] = self._table_id[table_idx]
            bit_offsets = bit_offsets + self._table_bits[table_idx]
        return ids.T[np.arange(num_steps) < sizes[:, None]]
