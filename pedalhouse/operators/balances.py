"""Minimum and maximum of a running balance, such as bikes at a station or trips in progress.

A *span* summarizes a time interval beginning at ``start``: its increments (``rises``), decrements
(``falls``), and the ``low`` and ``high`` of the balance starting from 0. ``high_at`` is when the
high is first reached. Consecutive spans can be merged, so balances are rolled up hierarchically
(timestamps, hours, days) and no task has to sort all events of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, struct


def aggregate_events_to_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, rises: Column
) -> DataFrame:
    """Return one span per key and timestamp; an event counts +1 if ``rises``, and -1 if not."""
    net_change = col("rises") - col("falls")
    return (
        events.groupBy(*keys, col(time_col).alias("start"))
        .agg(count_if(rises).alias("rises"), count_if(~rises).alias("falls"))
        .withColumns({"low": net_change, "high": net_change, "high_at": col("start")})
    )


def opening_balance(keys: Sequence[str]) -> Column:
    """Return the cumulative balance of all preceding spans with the same key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(col("rises") - col("falls")).over(preceding_window), lit(0))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the spans of each key, in time order, into one."""
    opening = col("_opening")
    high = opening + col("high")
    return (
        spans.withColumn("_opening", opening_balance(keys))
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.sum("rises").alias("rises"),
            F.sum("falls").alias("falls"),
            F.min(opening + col("low")).alias("low"),
            F.max(high).alias("high"),
            min_by("high_at", struct(-high, "high_at")).alias("high_at"),
        )
    )
