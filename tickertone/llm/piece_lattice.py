"""Viterbi decoding over a SentencePiece lattice in the max-plus semiring.

A path's weight is the sum of its piece scores, which is sufficient for a unigram model. For a BPE
model, a transition also has weight -inf unless encoding the text of its two pieces yields the same
pair. Exactly one path then has finite weight: the BPE encoding (Berglund and van der Merwe, 2023).

Normalised texts are represented as ragged arrays of code points.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickertone.llm.batches import (
    byte_pairs,
    enumerate_rows,
    from_binary,
    lengths_to_offsets,
    run_starts,
    to_list,
)
from tickertone.llm.tokenization import ID, UnitEncoder

SPACE_MARK = "▁"
# Protobuf fields appended to a model to disable the dummy prefix and whitespace cleanup.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_UNKNOWN_PENALTY = 10.0
_NONCHARACTER = 0x10FFFF
_CHAR_BITS, _TABLE_BITS = 21, 22
_CHARS_PER_BATCH = 1 << 18


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of code points and row offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), ID), lengths_to_offsets(
        [*map(len, texts)]
    )


def _hash_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map each pair of integers to a hash table slot using multiplicative hashing."""
    first = first.astype(np.uint32, copy=False)
    second = second.astype(np.uint32, copy=False)
    return (first * np.uint32(0x85EBCA6B) + second) * np.uint32(0x9E3779B1) >> (
        32 - _TABLE_BITS
    )


def _to_utf8_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode normalised texts as ragged UTF-8 with plain spaces, up to 4x smaller than UTF-32."""
    return from_binary(pa.array([text.replace(SPACE_MARK, " ") for text in texts]))


def _get_piece_text(processor: SentencePieceProcessor, piece: int) -> str:
    """Return a piece's text, or an empty string for control, byte and other special pieces."""
    special_checks = (
        processor.is_control,
        processor.is_byte,
        processor.is_unknown,
        processor.is_unused,
    )
    return (
        ""
        if any(check(piece) for check in special_checks)
        else processor.id_to_piece(piece)
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True


class PieceLattice:
    """Lattice-based encoder built from a serialised unigram or BPE model."""

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self.unknown = processor.unk_id()
        self._texts = [
            _get_piece_text(processor, piece) for piece in range(processor.vocab_size())
        ]
        self.lengths = np.array([max(len(text), 1) for text in self._texts])
        self.longest = int(self.lengths.max())
        self.scores = np.array(
            [processor.get_score(piece) for piece in range(len(self._texts))]
        )
        self.scores[self.unknown] = self.scores.min() - _UNKNOWN_PENALTY
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )

        # Build the vocabulary trie. Node 0 is the root, and edge n leads to node n + 1.
        edges, node_to_piece = {}, {}
        for piece, text in enumerate(self._texts):
            node = 0
            for char in text:
                node = edges.setdefault(node << _CHAR_BITS | ord(char), len(edges) + 1)
            node_to_piece[node] = piece
        self._branches = pd.Index(list(edges), np.int64)
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(edges) + 1)]
        )

        # Record the bigrams that occur within a piece, as hashed character pairs and as byte pairs.
        chars, offsets = code_points(self._texts)
        inner_idx = np.setdiff1d(np.arange(len(chars)), offsets)
        self._may_join = np.zeros(1 << _TABLE_BITS, bool)
        self._may_join[_hash_slots(chars[inner_idx - 1], chars[inner_idx])] = True
        data, offsets = _to_utf8_bytes(self._texts)
        is_char_start = (np.arange(1 << 16) >> 14) != 0b10
        inner_pairs = np.delete(
            byte_pairs(data), offsets[(offsets > 0) & (offsets < len(data))] - 1
        )
        self._is_barrier = is_char_start & ~np.isin(np.arange(1 << 16), inner_pairs)

        self._merger = None
        if not _is_unigram(processor):
            self._merger = SentencePieceProcessor(
                model_proto=model_proto + _IDENTITY_NORMALIZER_SPEC
            )
            self._known_steps = np.full(1 << _TABLE_BITS, -1)
        self._units = UnitEncoder(self._encode_units)

    def barriers(self, chars: np.ndarray) -> np.ndarray:
        """Return split points that no piece can span. Paths on either side are independent."""
        return np.flatnonzero(~self._may_join[_hash_slots(chars[:-1], chars[1:])]) + 1

    def pieces(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice: `[i, n]` is the piece of length `n + 1` starting at `i`, or -1."""
        lattice = np.full((len(chars), self.longest), -1, np.int32)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(chars))
        start = np.arange(len(chars))
        node = np.zeros(len(chars), np.int64)
        for depth in range(self.longest):
            node = (
                self._branches.get_indexer(node << _CHAR_BITS | chars[start + depth])
                + 1
            )
            start, node = start[node > 0], node[node > 0]
            lattice[start, depth] = self._piece_at[node]
            can_extend = remaining[start] > depth + 1
            start, node = start[can_extend], node[can_extend]
        lattice[lattice[:, 0] < 0, 0] = self.unknown
        return lattice

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each transition has finite weight. `unknown` marks the start of a text."""
        if self._merger is None:
            return np.ones(len(left), bool)
        keys = left.astype(np.int64) * len(self._texts) + right
        slots = _hash_slots(left, right)
        cached = self._known_steps[slots]
        if (misses := cached >> 1 != keys).any():
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            pairs = [
                [
                    piece
                    for piece in divmod(key, len(self._texts))
                    if piece != self.unknown
                ]
                for key in new_keys.tolist()
            ]
            texts = ["".join(self._texts[piece] for piece in pair) for pair in pairs]
            encoded = self._merger.encode(texts, num_threads=1)
            is_valid = np.array(
                [ids == pair for ids, pair in zip(encoded, pairs, strict=True)]
            )
            cached[misses] = self._known_steps[slots[misses]] = (
                new_keys << 1 | is_valid
            )[inverse]
        return cached & 1 == 1

    def forward(self, chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the best path's weight, first piece and last piece for each prefix of each text."""
        weights = np.full(len(chars), -np.inf)
        first_ids, last_ids = np.full((2, len(chars)), self.unknown, np.int32)
        batch_starts = run_starts(offsets[:-1] // _CHARS_PER_BATCH)
        for start, end in pairwise([*batch_starts, len(offsets) - 1]):
            batch = slice(offsets[start], offsets[end])
            batch_offsets = offsets[start : end + 1] - offsets[start]
            lattice = self.pieces(chars[batch], batch_offsets)
            self._sweep(
                lattice,
                batch_offsets,
                weights[batch],
                first_ids[batch],
                last_ids[batch],
            )
        return weights, first_ids, last_ids

    def _sweep(self, lattice, offsets, weights, first_ids, last_ids) -> None:
        """Apply the Viterbi recurrence in place, one position at a time across all texts."""
        position = offsets[:-1]
        ends = offsets[1:]
        is_first = True
        while (active := position < ends).any():
            position, ends = position[active], ends[active]
            candidates = lattice[position].ravel()
            matches = np.flatnonzero(candidates >= 0)
            text_idx, end_offset = np.divmod(matches, self.longest)
            start = position[text_idx]
            piece = candidates[matches]
            previous = (
                np.full_like(piece, self.unknown) if is_first else last_ids[start - 1]
            )
            total = self.scores[piece] + (0 if is_first else weights[start - 1])
            is_better = total > weights[start + end_offset]
            update_idx = np.flatnonzero(is_better & self.may_follow(previous, piece))
            start, piece, end = (
                start[update_idx],
                piece[update_idx],
                (start + end_offset)[update_idx],
            )
            weights[end], last_ids[end] = total[update_idx], piece
            first_ids[end] = piece if is_first else first_ids[start - 1]
            position, is_first = position + 1, False

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece IDs on the best path through each normalised text as a ragged array."""
        data, offsets = _to_utf8_bytes(texts)
        split_points = np.flatnonzero(self._is_barrier[byte_pairs(data)]) + 1
        return self._units.encode(data, offsets, split_points)

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        escaped = pc.replace_substring(units.view(pa.large_string()), " ", SPACE_MARK)
        chars, offsets = code_points(to_list(escaped))
        _, _, last_ids = self.forward(chars, offsets)
        n_ids = np.zeros(len(chars), np.int64)
        position, starts = offsets[1:] - 1, offsets[:-1]
        while (active := position >= starts).any():
            position = position[active]
            starts = starts[active]
            n_ids[position] = 1
            position = position - self.lengths[last_ids[position]]

        # Use byte fallback for unknown characters if the model has byte pieces.
        is_fallback = (
            (n_ids > 0)
            & (last_ids == self.unknown)
            & (self._byte_ids[0] != self.unknown)
        )
        n_ids[is_fallback] = np.digitize(chars[is_fallback], (0, 0x80, 0x800, 0x10000))
        position, _ = enumerate_rows(n_ids)
        ids = last_ids[position].astype(ID)
        utf8 = chars[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[is_fallback[position]] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, lengths_to_offsets(n_ids)[offsets]

    def _shortened(self, text: str, start: int, end: int) -> tuple[str, int, int]:
        """Collapse the text between a chunk's outermost barriers; it adds a constant to all paths."""
        barriers = self.barriers(code_points([text])[0])
        inner = barriers[
            (barriers > start + self.longest) & (barriers < end - self.longest)
        ]
        if len(inner) < 2:
            return text, start, end
        collapsed = text[: inner[0]] + chr(_NONCHARACTER) + text[inner[-1] :]
        return collapsed, start, end - len(text) + len(collapsed)

    def _states(self, lattice: np.ndarray, boundary: int) -> tuple[np.ndarray, ...]:
        """Return the start, end and ID of each piece covering the character at a chunk boundary."""
        if boundary in (0, len(lattice)):
            return np.array([boundary]), np.array([boundary]), np.array([self.unknown])
        lookback, end_offset = np.nonzero(
            np.triu(lattice[boundary::-1][: self.longest] >= 0)
        )
        return (
            boundary - lookback,
            boundary - lookback + end_offset + 1,
            lattice[boundary - lookback, end_offset],
        )

    def transfer_matrices(self, chunks: list[tuple[str, int, int]]) -> list[tuple]:
        """Return each chunk's entry state start positions in `text` and its transfer matrix.

        A chunk `(text, start, end)` represents `text[start:end]`, where `text` extends `longest`
        characters beyond the chunk or to the end of the document. Up to an additive constant,
        element `[s, t]` is the weight of the best path from piece `s` covering `start` (inclusive)
        to piece `t` covering `end` (exclusive).
        """
        chunks = [self._shortened(*chunk) for chunk in chunks]
        chars, offsets = code_points([text for text, _, _ in chunks])
        lattices = np.split(self.pieces(chars, offsets), offsets[1:-1])
        states, suffixes = [], []
        for (text, start, end), lattice in zip(chunks, lattices, strict=True):
            entry_states = self._states(lattice, start)
            suffix_starts, suffix_idx = np.unique(entry_states[1], return_inverse=True)
            states.append(
                (*entry_states, len(suffixes) + suffix_idx, *self._states(lattice, end))
            )
            suffixes += [text[suffix_start:end] for suffix_start in suffix_starts]
        chars, offsets = code_points([*suffixes, chr(_NONCHARACTER)])
        weights, first_ids, last_ids = self.forward(chars, offsets)

        matrices = []
        for starts, ends, entry_ids, suffix_idx, exit_starts, _, exit_ids in states:
            s, t = np.indices((len(entry_ids), len(exit_ids))).reshape(2, -1)
            gap = exit_starts[t] - ends[s]
            end_idx = offsets[suffix_idx[s]] + gap - 1
            adjacent = gap == 0
            is_valid = self.may_follow(
                entry_ids[s], np.where(adjacent, exit_ids[t], first_ids[end_idx])
            )
            is_valid &= self.may_follow(
                np.where(adjacent, entry_ids[s], last_ids[end_idx]), exit_ids[t]
            )
            total = self.scores[entry_ids[s]] + np.where(adjacent, 0, weights[end_idx])
            matrices.append(
                (starts, np.where(is_valid, total, -np.inf).reshape(len(starts), -1))
            )
        return matrices


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring."""
    return (left[:, :, None] + right).max(axis=1)


def best_entry_states(matrices: list[np.ndarray]) -> list[int]:
    """Find each chunk's entry state on the best path by binary tree reduction and backtracking."""
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        unpaired = level[len(level) // 2 * 2 :]
        levels.append([*map(max_plus, level[::2], level[1::2]), *unpaired])
    states = [0]
    for level in reversed(levels[:-1]):
        child_states = []
        for node, (entry_state, exit_state) in enumerate(pairwise([*states, 0])):
            child_states.append(entry_state)
            if 2 * node + 1 < len(level):
                weights = (
                    level[2 * node][entry_state] + level[2 * node + 1][:, exit_state]
                )
                child_states.append(int(weights.argmax()))
        states = child_states
    return states
