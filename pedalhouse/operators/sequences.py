"""Order-dependent operators for groups too large to sort in one task.

Each operator partitions a group into slices, such as hours, processes them in parallel, and passes
only one or two rows per slice to a second stage that handles the boundaries. Slices must be
consistent with the sort order: no row may sort before a row of an earlier slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, struct


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``; null for a key's first row."""
    lagged = lag(struct(*columns))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    sliced = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": lagged.over(slice_window),
            "_closes_slice": lead(lit(False), default=True).over(slice_window),
        }
    )
    is_slice_start = col("previous").isNull()
    key_window = Window.partitionBy(*keys).orderBy(*order)
    slice_starts = (
        sliced.filter(is_slice_start | col("_closes_slice"))
        .withColumn("_across", lagged.over(key_window))
        .filter(is_slice_start)
        .select(*df.columns, col("_across").alias("previous"))
    )
    return (
        sliced.filter(~is_slice_start)
        .select(*df.columns, "previous")
        .unionByName(slice_starts)
    )


def with_position(
    df: DataFrame, slice_by: Column, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``; only per-slice counts go to a single task."""
    sliced = df.withColumn("_slice", slice_by)
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_slice")
        .count()
        .select("_slice", F.sum("count").over(preceding_window).alias("_offset"))
    )
    slice_row_number = row_number().over(Window.partitionBy("_slice").orderBy(*order))
    position = coalesce("_offset", lit(0)) + slice_row_number
    return sliced.join(offsets, "_slice").select(
        *df.columns, position.alias(output_col)
    )
