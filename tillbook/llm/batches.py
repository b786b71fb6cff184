"""Helpers for applying vectorised Python functions to text columns in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.columns import quoted

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting memory overhead outside the executor heap.

    Spark sends batches of up to 64 MiB by default, so the session's batch size is set to
    :data:`SLICE_BYTES` unless already configured. Python workers are reused across tasks, so each
    task releases unused Arrow memory to the OS when it finishes.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run_and_release, schema)


def map_arrow_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``output_ddl``, one output row per input row.

    ``func`` receives one Arrow array per input column, about :data:`SLICE_BYTES` of text at a
    time, and returns one array or list per output column. Other columns pass through unless their
    name collides with an output column.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    replaced_cols = {name.lower() for name in (*input_cols, *output_schema.names)}
    passthrough_cols = [
        name for name in df.columns if name.lower() not in replaced_cols
    ]
    positional_df = df.select(*map(quoted, [*passthrough_cols, *input_cols]))
    positional_df = positional_df.toDF(
        *(f"_{i}" for i in range(len(positional_df.columns)))
    )
    schema = StructType(
        [*positional_df.schema.fields[: len(passthrough_cols)], *output_schema.fields]
    )

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch.columns[len(passthrough_cols) :]):
                columns = batch[row_slice].columns
                outputs = map(
                    _to_arrow_array,
                    func(*columns[len(passthrough_cols) :]),
                    output_types,
                )
                yield pa.record_batch(
                    [*columns[: len(passthrough_cols)], *outputs], names=schema.names
                )

    return map_batches(positional_df, process_batches, schema).toDF(
        *passthrough_cols, *output_schema.names
    )


def iter_slices(columns: Sequence[pa.Array]) -> Iterator[slice]:
    """Return slices of whole rows whose start offsets are within :data:`SLICE_BYTES`."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; inverse of :func:`get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
