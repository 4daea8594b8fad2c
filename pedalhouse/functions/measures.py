"""Hash keys, ratios and aggregate expressions shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, xxhash64


def category_key(features: Sequence[Column | str]) -> Column:
    """Hash a combination of features into a null-safe 64-bit key."""
    return xxhash64(*[xxhash64(feature) for feature in features])


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half up to two places using exact decimals: 23 of 160 is 14.38, but 14.37 with doubles.
    """
    percentage = try_divide(
        count.cast("decimal(15, 0)") * 100, total.cast("decimal(15, 0)")
    )
    return F.round(percentage, 2).cast("double")


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate non-null values into a weighted mean; null if there are none."""
    effective_weight = when(col(value_col).isNotNull(), col(weight_col))
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(effective_weight))
