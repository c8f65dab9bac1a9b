"""Executor-side logic for the n-gram model: count n-grams per shard and serve lookups.

Data is shuffled as messages: rows with a destination `shard`, a `kind`, and a batch of `keys` and
`values` as raw bytes. Messages are sliced from whole arrays, so small ones add no Python overhead.

The high bits of an n-gram's key select its shard. Within a shard it is identified by the low 48
bits, its fingerprint, so fewer than one in 100 million lookups collide with another n-gram.
"""

from collections.abc import Iterator, Mapping
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import (
    enumerate_rows,
    from_binary,
    lengths_to_offsets,
    run_starts,
    to_binary,
)
from tickertone.llm.payloads import pack, get_shard_ids, unpack
from tickertone.llm.vocabulary import SHAPE_MASK, suffix_keys
from tickertone.llm.word_hashes import distinct

MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.int64(),
        "tag": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
        "census": pa.list_(pa.int64()),
    }
)
_FINGERPRINT_BYTES = 6
_SPARE_BITS = 64 - 8 * _FINGERPRINT_BYTES
# `census` holds the counts of counts (n-grams seen 1, 2, 3, 4 and 5+ times), then the total count.
NUM_COUNT_BINS = 5


class MessageKind(IntEnum):
    """Message payload type. `tag` is the n-gram order in training and the slice id in scoring."""

    GRAMS = 1
    """N-gram tokens with partial counts."""
    FOLLOWERS = 2
    """Context fingerprints with partial `_follower_statistics`."""
    STORED_GRAMS = 3
    STORED_FOLLOWERS = 4
    REQUEST = 5
    """Fingerprints to look up."""
    ANSWER = 6
    """A bitmap of the fingerprints that were found. For each hit, its discounted count, plus its
    total count and discounted mass as a context."""
    SLICE = 7
    """Tokens of a batch of documents awaiting lookup responses."""


def make_message(
    shard: int, kind: MessageKind, tag: int, **payload: object
) -> pa.Table:
    """Build a table containing a single message."""
    return pa.Table.from_pylist(
        [{"shard": shard, "kind": kind, "tag": tag, **payload}], MESSAGE_SCHEMA
    )


def _make_messages(
    shard: np.ndarray, kind: MessageKind, tag: int, **payload: pa.Array
) -> pa.Table:
    headers = {
        "shard": shard,
        "kind": np.full(len(shard), kind),
        "tag": np.full(len(shard), tag),
    }
    null_columns = {
        field.name: pa.nulls(len(shard), field.type) for field in MESSAGE_SCHEMA
    }
    return pa.table(null_columns | headers | payload, MESSAGE_SCHEMA)


def _split_to_binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(np.ascontiguousarray(rows).ravel(), offsets * rows.shape[1])


def deal(
    keys: np.ndarray, shards: int, kind: MessageKind, tag: int, /, **rows: np.ndarray
) -> pa.Table:
    """Partition the rows of each matrix by `keys`, one message per shard. `keys` must be sorted."""
    shard_ids = get_shard_ids(keys, shards)
    offsets = np.append(run_starts(shard_ids), len(keys))
    payload = {name: _split_to_binary(matrix, offsets) for name, matrix in rows.items()}
    return _make_messages(shard_ids[offsets[:-1]], kind, tag, **payload)


def filter_by_kind(messages: pa.Table, *kinds: MessageKind) -> pa.Table:
    """Return the messages of the given kinds."""
    return messages.filter(pc.is_in(messages["kind"], pa.array(kinds, pa.int64())))


def read_payload_matrix(
    messages: pa.Table, column: str, dtype: type, width: int
) -> np.ndarray:
    """Decode a binary column of all messages into a single matrix."""
    return from_binary(messages[column].combine_chunks(), dtype)[0].reshape(-1, width)


def fingerprint_bytes(keys: np.ndarray) -> np.ndarray:
    """Return each key's fingerprint as a row of bytes."""
    low_bytes = np.ndarray(
        len(keys), f"V{_FINGERPRINT_BYTES}", keys.astype("<i8"), strides=8
    )
    return low_bytes.copy().view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _read_fingerprints(messages: pa.Table) -> np.ndarray:
    """Read the messages' fingerprints into the high bits of 64-bit integers."""
    data = np.pad(read_payload_matrix(messages, "keys", np.uint8, 1).ravel(), (0, 8))
    count = (len(data) - 8) // _FINGERPRINT_BYTES
    return np.ndarray(count, "<i8", data, strides=_FINGERPRINT_BYTES) << _SPARE_BITS


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the summed `values` per distinct key, sorted by key."""
    indices, group_ids = distinct(keys)
    return indices, np.column_stack(
        [np.bincount(group_ids, column).astype(np.int64) for column in values.T]
    )


def count_ngrams(ngrams: np.ndarray, shards: int) -> pa.Table:
    """Count the occurrences of each n-gram and partition the counts into per-shard messages."""
    keys = suffix_keys(ngrams)[-1]
    indices, counts = _sum_by_key(keys, np.ones((len(keys), 1), np.int64))
    tokens = np.column_stack([row[indices] for row in ngrams])
    payload = {"keys": tokens, "values": counts.astype(np.uint32)}
    return deal(keys[indices], shards, MessageKind.GRAMS, len(ngrams), **payload)


def _follower_statistics(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's contribution to its context: its count and flags for 1, 2 and 3+."""
    return np.column_stack((counts, counts == 1, counts == 2, counts > 2))


def _serialize_counts(fingerprints: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize the sorted, delta-encoded fingerprints and each column of their summed values."""
    indices, sums = _sum_by_key(fingerprints, values)
    deltas = np.diff(fingerprints[indices], prepend=0).view(np.uint64) >> _SPARE_BITS
    return pack(deltas, *sums.T)


def finalize_order(messages: pa.Table, order: int, shards: int) -> Iterator[pa.Table]:
    """Store a shard's n-grams and contexts of this length, and emit the next lower order's inputs.

    Lower orders use continuation counts: an n-gram counts once per distinct preceding token.
    """
    shard = messages["shard"][0].as_py()
    yield filter_by_kind(
        messages, MessageKind.STORED_GRAMS, MessageKind.STORED_FOLLOWERS
    )
    if followers := filter_by_kind(messages, MessageKind.FOLLOWERS):
        serialized = _serialize_counts(
            _read_fingerprints(followers),
            read_payload_matrix(followers, "values", np.int64, 4),
        )
        yield make_message(
            shard, MessageKind.STORED_FOLLOWERS, order + 1, values=serialized
        )
    if not (partial_counts := filter_by_kind(messages, MessageKind.GRAMS)):
        return
    ngrams = read_payload_matrix(partial_counts, "keys", np.int64, order).T
    keys = suffix_keys(ngrams)[-1]
    indices, counts = _sum_by_key(
        keys, read_payload_matrix(partial_counts, "values", np.uint32, 1)
    )
    ngrams = ngrams.T.take(indices, 0).T
    count_bins = np.minimum(counts.ravel(), NUM_COUNT_BINS) - 1
    count_stats = [*np.bincount(count_bins, minlength=NUM_COUNT_BINS), counts.sum()]
    if order == 1:
        count_stats.extend(np.bincount(ngrams[0] & SHAPE_MASK))
    serialized = _serialize_counts(keys[indices] << _SPARE_BITS, counts)
    yield make_message(
        shard, MessageKind.STORED_GRAMS, order, values=serialized, census=count_stats
    )
    if order > 1:
        yield count_ngrams(ngrams[:-1], shards)
        contexts = suffix_keys(ngrams[1:])[-1]
        indices, statistics = _sum_by_key(contexts, _follower_statistics(counts))
        payload = {"keys": fingerprint_bytes(contexts[indices]), "values": statistics}
        yield deal(contexts[indices], shards, MessageKind.FOLLOWERS, order, **payload)


class SortedKeys:
    """Sorted, distinct fingerprints, indexed by high bits since they are uniformly distributed."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._low_bits = 63 - len(keys).bit_length()
        self._first_in_slot = np.full(1 << 64 - self._low_bits, len(keys), np.int32)
        slots = keys >> self._low_bits
        slot_starts = run_starts(slots)
        self._first_in_slot[slots.take(slot_starts)] = slot_starts

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching keys in `queries` and in this index."""
        positions = self._first_in_slot.take(queries >> self._low_bits)
        probed_keys = self._keys.take(positions)
        pending = np.flatnonzero(probed_keys < queries)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            probed_keys[pending] = next_keys = self._keys.take(next_positions)
            pending = pending.compress(next_keys < queries.take(pending))
        matches = np.flatnonzero(probed_keys == queries)
        return matches, positions.take(matches)


def _pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bit-pack ragged rows of flags. Each row ends with a set bit and is zero-padded to a byte."""
    pad_lengths = 8 - np.diff(offsets) % 8
    padded = np.insert(flags, np.repeat(offsets[1:], pad_lengths), False)
    pad_offsets = lengths_to_offsets(pad_lengths)
    padded[offsets[1:] + pad_offsets[:-1]] = True
    return to_binary(np.packbits(padded), (offsets + pad_offsets) // 8)


def _unpack_flags(rows: pa.Array) -> np.ndarray:
    """Unpack rows produced by `_pack_flags` into a flat array of flags."""
    data, offsets = from_binary(rows)
    last_bytes = data[offsets[1:] - 1]
    row, offset_from_end = enumerate_rows(np.bitwise_count(last_bytes ^ last_bytes - 1))
    return np.delete(np.unpackbits(data), 8 * offsets[1:][row] - 1 - offset_from_end)


def serve_lookups(
    model: pa.Table, messages: pa.Table, discounts: Mapping[int, tuple]
) -> pa.Table:
    """Serve a shard's lookup requests from its stored counts, passing slice messages through."""
    requests = filter_by_kind(messages, MessageKind.REQUEST)
    if not requests:
        return messages
    fingerprints = _read_fingerprints(requests)
    unique_indices, inverse = distinct(fingerprints)
    requested_keys = SortedKeys(fingerprints.take(unique_indices))
    is_found = np.zeros(len(unique_indices), bool)
    discounted_counts, context_totals, backoff_mass = results = np.zeros(
        (3, len(unique_indices)), np.float32
    )
    # Process the parts in a fixed order so that floating-point sums are bitwise reproducible.
    for part in pc.sort_indices(model["values"]).to_pylist():
        deltas, *columns = unpack(model["values"][part].as_buffer())
        rows, positions = requested_keys.find(
            np.cumsum(deltas, out=deltas) << _SPARE_BITS
        )
        counts, *followers = (column.take(rows) for column in columns)
        discount = np.array(discounts[model["tag"][part].as_py()])
        is_found[positions] = True
        if model["kind"][part].as_py() == MessageKind.STORED_GRAMS:
            discounted_counts[positions] = counts - discount.take(
                counts - 1, mode="clip"
            )
        else:
            np.add.at(context_totals, positions, counts.astype(np.float32))
            np.add.at(
                backoff_mass,
                positions,
                sum(map(np.multiply, discount, followers)).astype(np.float32),
            )
    offsets = from_binary(requests["keys"].combine_chunks())[1] // _FINGERPRINT_BYTES
    hit_mask = is_found.take(inverse)
    hits = np.flatnonzero(hit_mask)
    values = _split_to_binary(
        results.take(inverse.take(hits), axis=1).T, np.searchsorted(hits, offsets)
    )
    payload = {"keys": _pack_flags(hit_mask, offsets), "values": values}
    responses = _make_messages(
        requests["shard"], MessageKind.ANSWER, requests["tag"].to_numpy(), **payload
    )
    return pa.concat_tables([responses, filter_by_kind(messages, MessageKind.SLICE)])


def decode_responses(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a column index for each of a slice's sorted keys, and the three-row result matrix.

    Keys that were not found map to the first column, which is all zeros.
    """
    responses = filter_by_kind(messages, MessageKind.ANSWER).sort_by("shard")
    hit_mask = _unpack_flags(responses["keys"].combine_chunks())
    values = np.pad(
        read_payload_matrix(responses, "values", np.float32, 3), ((1, 0), (0, 0))
    )
    return np.cumsum(hit_mask, dtype=np.int32) * hit_mask, values.T.copy()
