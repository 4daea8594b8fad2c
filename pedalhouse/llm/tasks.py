"""Run Python generators over the partitions of a DataFrame, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 512

Rows = Iterator[tuple]


def map_to_columns(
    df: DataFrame, task: Callable[[Rows], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition as tuples to ``task``, which yields lists of equal-length columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in task(_batches_to_tuples(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_to_rows(df: DataFrame, task: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition as tuples to ``task``, which yields output rows as tuples."""

    def to_column_batches(input_rows: Rows) -> Iterator[Sequence]:
        output_rows = task(input_rows)
        while batch := list(islice(output_rows, ROWS_PER_BATCH)):
            yield list(zip(*batch, strict=True))

    return map_to_columns(df, to_column_batches, schema)


def map_groups(
    df: DataFrame, key: str, task: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``task`` like ``map_to_rows``, but once per ``key`` group.

    No shuffle is needed if ``df`` is already partitioned by ``key``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = task(_batches_to_tuples(batches))
        while batch := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch, strict=True)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def chunk_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield chunks of consecutive ``items``, ending each once its size is at least ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += max(size_of(item), 1)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            columns = batch.slice(start, ROWS_PER_BATCH).columns
            yield from zip(*map(_to_python_values, columns), strict=True)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, returning lists without nulls as NumPy arrays."""
    flat_values = column.flatten() if pa.types.is_list(column.type) else column
    if flat_values.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
