"""Compact binary encoding for long arrays of small integers, to reduce storage and shuffle size."""

import struct

import numpy as np
import pyarrow as pa

# Element count, followed by the byte width of the largest value.
HEADER_FORMAT = "<qB"


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Each byte plane is compressed separately because high-order bytes vary little."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    frames = (pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes)
    return struct.pack(HEADER_FORMAT, len(values), byte_width) + b"".join(frames)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_numbers` into an int64 array."""
    length, byte_width = struct.unpack_from(HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(HEADER_FORMAT) :],
        length * byte_width,
        "zstd",
        asbytes=True,
    )
    *lower_planes, highest_plane = np.frombuffer(planes, np.uint8).reshape(
        byte_width, length
    )
    values = highest_plane.astype(np.min_scalar_type(256**byte_width - 1))
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values.astype(np.int64)
