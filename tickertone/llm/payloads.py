"""Compact serialization of integer arrays for bulk storage and transfer."""

import numpy as np
import zstandard

_HEADER = np.dtype("<i8")


def _split_byte_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """Split integers into byte planes, least significant first, dropping all-zero high planes."""
    numbers = np.ascontiguousarray(numbers, "<i8").view("<u8")
    width = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    return [numbers.view(np.uint8)[byte_idx::8] for byte_idx in range(width)]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 64-bit integer arrays by byte plane, so small values take little space."""
    planes = [*map(_split_byte_planes, arrays)]
    header = np.array([len(arrays), *map(len, arrays), *map(len, planes)], _HEADER)
    parts = [
        header.view(np.uint8),
        *(plane for array_planes in planes for plane in array_planes),
    ]
    return zstandard.compress(np.concatenate(parts), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a payload produced by `pack`."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    arrays = []
    start = _HEADER.itemsize * (1 + 2 * int(data[: _HEADER.itemsize].view(_HEADER)[0]))
    for length, width in data[:start].view(_HEADER)[1:].reshape(2, -1).T.tolist():
        arrays.append(np.zeros(length, "<i8"))
        for byte_idx in range(width):
            arrays[-1].view(np.uint8)[byte_idx::8] = data[start : start + length]
            start += length
    return arrays


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hashed key, based on its high bits."""
    return ((keys >> 32) + (1 << 31)) * shards >> 32
