"""Arrays of whole numbers as compressed bytes, for rows that carry many of them.

The bytes of all numbers are laid out plane by plane, which compresses better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def squeeze(values: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers of up to ``width`` bytes, compressed byte plane by byte plane."""
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(len(values), width).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def numbers(data: bytes, width: int = 4) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(f"<u{width}").ravel().astype(np.int64)


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers, as the steps between them."""
    return squeeze(np.diff(values, prepend=values.dtype.type(0)), 8)


def sorted_numbers(data: bytes) -> np.ndarray:
    return np.cumsum(numbers(data, 8))
