"""Exact quantiles without collecting a group's rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log2, rint, signum, when

from pedalhouse.operators.joins import null_safe_join
from pedalhouse.storage import materialize

BANDS_PER_DOUBLING = 64


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **totals: Column,
) -> DataFrame:
    """Return ``n_values`` and the named, interpolated quantiles of each key's non-null values.

    Rows are first aggregated to a count per distinct value, and values are bucketed into narrow
    bands. A task sorts one band of a key, or that key's per-band totals, but never all its values.

    ``totals`` are counts or sums over all rows of the key, computed in the same scan.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_rows"),
        *[total.alias(name) for name, total in totals.items()],
    )
    histogram = materialize(
        histogram.withColumn("_band", _band(col(value_col))), "histogram"
    )

    def cumulative_count(*partition_cols: str, order_by: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, 0))

    bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_below", cumulative_count(*keys, order_by="_band") - col("_rows"))
        .withColumn("n_values", F.sum("_rows").over(Window.partitionBy(*keys)))
        .drop("_rows")
    )
    cumulative = null_safe_join(
        histogram.withColumn(
            "_in_band", cumulative_count(*keys, "_band", order_by=value_col)
        ),
        bands,
        [*keys, "_band"],
        "inner",
    ).withColumn("_so_far", col("_below") + col("_in_band"))

    def compute_quantile(probability: float) -> Column:
        position = (col("n_values") - 1) * probability
        lower, upper = (
            F.min(when(col("_so_far") > index, col(value_col)))
            for index in (floor(position), ceil(position))
        )
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    return cumulative.groupBy(*keys, "n_values").agg(
        *[
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        *[F.sum(name).alias(name) for name in totals],
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    return rint(signum(value) * log2(F.abs(value) + 1.0) * BANDS_PER_DOUBLING)
