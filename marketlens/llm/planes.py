"""Byte-plane encoding of non-negative integer matrices, for better compression.

An encoded value stores the least significant byte of every element, then the next byte, up to the width of the
largest element. Small integers produce long runs of zeros, which compress well in shuffles and files.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_planes(
    rows: Sequence[np.ndarray] | np.ndarray, offsets: Sequence[int] | None = None
) -> list[bytes]:
    """Encode the matrix as one binary value per column range between consecutive `offsets`, or one value by default."""
    byte_width = (max(int(row.max(initial=1)) for row in rows).bit_length() + 7) // 8
    planes = np.empty((byte_width, len(rows), len(rows[0])), np.uint8)
    for byte_index, row_index in np.ndindex(byte_width, len(rows)):
        np.right_shift(
            rows[row_index],
            8 * byte_index,
            out=planes[byte_index, row_index],
            casting="unsafe",
        )
    column_ranges = pairwise([0, len(rows[0])] if offsets is None else offsets)
    return [
        b"".join([bytes([byte_width]), planes[..., start:end].ravel()])
        for start, end in column_ranges
    ]


def from_planes_with_bounds(
    column: pa.Array | pa.ChunkedArray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column, returning its matrices concatenated horizontally and their column offsets."""
    parts = [
        np.frombuffer(value, np.uint8)[1:].reshape(value[0], n_rows, -1)
        for value in column.to_pylist()
    ]
    byte_width = max(map(len, parts), default=1)
    offsets = np.cumsum([0, *(part.shape[-1] for part in parts)])
    item_size = 4 if byte_width < 4 else 8
    buffer = np.zeros((n_rows, offsets[-1], item_size), np.uint8)
    for part, (start, end) in zip(parts, pairwise(offsets.tolist())):
        for byte_index, plane in enumerate(part):
            buffer[:, start:end, byte_index] = plane
    return buffer.view(f"<i{item_size}")[..., 0], offsets


def from_planes(column: pa.Array | pa.ChunkedArray, n_rows: int) -> np.ndarray:
    return from_planes_with_bounds(column, n_rows)[0]
