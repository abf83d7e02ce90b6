"""Texts of an Arrow column as long runs of bytes, so that numpy handles many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21


def byte_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of `size` bytes together, or a single longer one: first row, UTF-8 bytes and edges.

    Text i of a block stands at bytes edges[i] to edges[i + 1].  Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + size, "right")) - 1)
        yield first, data[edges[first]:edges[last]], edges[first:last + 1] - edges[first]
        first = last


def text_array(data: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The texts between the edges as an Arrow array, the reverse of `byte_blocks`."""
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(pa.binary()).cast(kind)
