"""Helpers for ragged arrays in Arrow's layout: one flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and n + 1 zero-based offsets of n non-null string or binary values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the rows of ``flat`` as a zero-copy binary array. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(offsets * flat.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert string or binary values to Python bytes, several times faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_elements`` elements; an oversized row gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` bytes of ``text`` each, to bound task memory."""
    for batch in batches:
        for row_slice in iter_batch_slices(flatten_bytes(batch["text"])[1], max_bytes):
            yield batch[row_slice]
