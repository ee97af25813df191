"""Convert columns between Arrow batches and NumPy, in slices that bound per-task memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum bytes or list elements per slice. A single value over this limit gets its own slice.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(text_col: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def apply_in_slices(
    func: Callable[..., pa.Array], values: Column, result_type: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to a non-null binary or array column in slices of ``SLICE_SIZE``.

    The matching rows of any ``extra_cols`` are passed as additional arguments. If the session has
    no Arrow batch size configured, it is set to a few slices: the JVM and Python both hold several
    copies of a batch, so Spark's 64 MB default causes memory pressure on small executors.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_SIZE)

    def convert_batch(*columns: pa.Array) -> pa.Array:
        slices = (
            [column[row_slice] for column in columns]
            for row_slice in _pieces(columns[0])
        )
        return pa.concat_arrays([func(*arrays) for arrays in slices])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(convert_batch, result_type).asNondeterministic()(
        values, *extra_cols
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrays_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more arrays of the same dtype, one list per array."""
    return list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting the buffer of ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.tobytes()),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _pieces(batch: pa.Array) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    # Add a fixed per-row overhead so that batches with many empty values are also split.
    offsets = lengths_to_offsets(length_func(batch).to_numpy() + 64)
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right") - 1,
        )
        yield slice(start, end)
        start = end
