"""Apply NumPy transforms to Arrow batches that are sliced by byte size to limit memory use.

Spark sizes batches by row count, but a transform needs many times its input size in working
memory. Each transform therefore receives about ``SLICE_BYTES`` at a time, without ever splitting
a row or group.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm.arrays import find_equal_runs

SLICE_BYTES = 1 << 19
ROW_BYTES = 256

Columns = Mapping[str, object]
BatchTransform = Callable[[pa.RecordBatch], Columns]


def map_slices(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each batch slice. It may return any number of rows, as named columns."""
    return _map_in_arrow(df, slices, transform, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Like ``map_slices``, but each slice holds complete groups sorted by their integer ``keys``.

    Small groups are batched into one call. The caller must ensure each group fits in memory.
    """
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return _map_in_arrow(
        partitioned_df,
        lambda batches: _align_batches_to_groups(slices(batches), keys),
        transform,
        schema,
    )


def compute_struct_column(
    transform: BatchTransform, schema: str, **inputs: Column
) -> Column:
    """Compute a struct column by applying ``transform`` to the named ``inputs`` in an Arrow UDF."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))

    def transform_structs(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = slices(map(pa.RecordBatch.from_struct_array, structs))
        return (
            result.to_struct_array()
            for result in _apply_transform(transform, batches, arrow_schema)
        )

    # Mark the UDF nondeterministic so that a filter on the result doesn't evaluate it twice.
    return F.arrow_udf(transform_structs, spark_schema).asNondeterministic()(
        input_struct
    )


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        row_sizes = np.full(len(batch), ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts, _ = find_equal_runs(np.cumsum(row_sizes) // SLICE_BYTES)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of the values between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, transform: BatchTransform, schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _apply_transform(transform, rebatch(batches), arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def _apply_transform(
    transform: BatchTransform, batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Transform each batch, then release unused memory because workers are reused across tasks."""

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = transform(batch)
        arrays = [pa.array(columns[field.name], field.type) for field in schema]
        return pa.record_batch(arrays, schema=schema)

    yield from map(transform_batch, batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch on group boundaries, buffering each batch's last group in case it continues."""
    buffered, buffered_key = [], None
    for batch in batches:
        key_columns = columns_to_numpy(batch, *keys)
        last_start = find_equal_runs(*key_columns)[0][-1]
        last_key = [column[-1] for column in key_columns]
        if last_key != buffered_key and (buffered or last_start):
            yield pa.concat_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
        buffered_key = last_key
    if buffered:
        yield pa.concat_batches(buffered)
