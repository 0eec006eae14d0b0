"""Helpers for running vectorised Arrow UDFs on text in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from finsheet.session import ship_library

SLICE_BYTES = 2 * 2**20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def apply_arrow_udf(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``column``, a non-null string or binary column of ``df``."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_bounded_slices(batch)]
        )

    ship_library(df.sparkSession)
    return arrow_udf(apply_in_slices, return_type)(column)


def iter_bounded_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` bytes, not counting each slice's last value."""
    offsets, start = to_flat_bytes(values)[1], 0
    while start < len(values):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + max_bytes)), len(values)
        )
        yield slice(start, stop)
        start = stop


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte buffer, with their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array that shares memory with ``data``. Inverse of ``to_flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list array. Inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
