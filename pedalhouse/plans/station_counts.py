"""Station-hour counts that are updated incrementally, without rescanning earlier trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from pedalhouse.functions.times import hour_start, month_key
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.models.staging import get_valid_trips
from pedalhouse.sinks.tables import Table

_KEY_COLUMNS = ["station", "activity_hour", "month_key"]
_MEASURE_COLUMNS = (
    "departures",
    "arrivals",
    "electric_departures",
    "seconds",
    "timed_departures",
)


class StationCounts:
    """A table of additive aggregates, partitioned by month.

    The mean duration is stored as a sum and a count. Each row also lists the batch IDs applied to
    it. That list is written together with the totals, so replaying an interrupted batch is
    idempotent: it is counted exactly once per row, even after a partial write.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._table = Table(spark, name, ("month_key",))

    def read(self) -> DataFrame:
        """Return hourly departures, arrivals, mean departure duration and electric departures."""
        return self._table.read().select(
            "station",
            "activity_hour",
            "departures",
            "arrivals",
            (col("departures") + col("arrivals")).alias("total_activity"),
            try_divide("seconds", "timed_departures").alias(
                "avg_departure_duration_sec"
            ),
            "electric_departures",
        )

    def add(self, raw_trips: DataFrame, batch_id: int) -> None:
        """Merge ``raw_trips`` into the counts, overwriting only the affected month partitions."""
        events = build_station_events(get_valid_trips(raw_trips)).withColumn(
            "month_key", month_key("time")
        )
        totals = _aggregate_events(events).withColumn(
            "batches", array(lit(batch_id).cast("long"))
        )
        if self._table.exists():
            existing_totals = self._table.read_partitions(
                self._table.partitions_of(events)
            )
            totals = _merge_batch_totals(existing_totals, totals, batch_id)
        self._table.replace_partitions(totals)


def _aggregate_events(events: DataFrame) -> DataFrame:
    is_departure = col("is_departure")
    duration = when(is_departure, col("duration_sec"))
    return (
        events.withColumn("activity_hour", hour_start("time"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
            count_if(is_departure & col("is_electric")).alias("electric_departures"),
            coalesce(F.sum(duration), lit(0.0)).alias("seconds"),
            count(duration).alias("timed_departures"),
        )
    )


def _merge_batch_totals(
    existing_totals: DataFrame, batch_totals: DataFrame, batch_id: int
) -> DataFrame:
    is_replayed = array_contains("stored.batches", batch_id)
    merged_measures = [
        when(is_replayed, col(f"stored.{name}"))
        .otherwise(zeroifnull(f"stored.{name}") + zeroifnull(f"batch.{name}"))
        .alias(name)
        for name in _MEASURE_COLUMNS
    ]
    batch_id_cols = ("stored.batches", "batch.batches")
    return (
        existing_totals.alias("stored")
        .join(batch_totals.alias("batch"), _KEY_COLUMNS, "full")
        .select(
            *_KEY_COLUMNS,
            *merged_measures,
            coalesce(array_union(*batch_id_cols), *batch_id_cols).alias("batches"),
        )
    )
