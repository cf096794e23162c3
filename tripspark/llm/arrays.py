"""Arrow and NumPy helpers for text batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step works on; bounds a task's memory whatever the batch size, and
#: with it what an idle worker still holds while later jobs run.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows holding at most ``limit`` bytes of
    ``text`` each (a longer text is a run of its own).  Null texts become
    empty ones."""
    for batch in batches:
        column = pc.fill_null(batch.column(text), "")
        batch = batch.set_column(batch.schema.get_field_index(text), text, column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, end to end, and
    the offsets of its values (one more than there are values)."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def gather_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + counts[i]]`` for every i, end to end."""
    at = offsets_of(counts)
    index = np.arange(at[-1], dtype=np.int64)
    index += np.repeat(starts - at[:-1], counts)
    return values[index]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
