"""System-wide demand reports: membership and bike type, temperature, and peak concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    minute,
    to_date,
    try_divide,
    when,
)

from pedalhouse.functions.times import hour_start, is_weekend, month_start
from pedalhouse.models.intermediate import trip_ends
from pedalhouse.operators.balances import (
    aggregate_events_to_spans,
    merge_spans,
    opening_balance,
)
from pedalhouse.operators.quantiles import exact_quantiles


def build_membership_cube(trips: DataFrame) -> DataFrame:
    """Aggregate ridership by month, membership type and bike type, with all subtotals.

    ``level`` is the grouping ID: these dimensions add 4, 2 and 1 respectively when rolled up. Trips
    are pre-aggregated so that the cube's eightfold row expansion applies only to the aggregates.
    """
    dimensions = ("month", "membership_type", "is_electric")
    pre_aggregated = (
        trips.withColumn("month", month_start("departed_at"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("trips"),
            count_if(col("number_of_stopovers") > 0).alias("stopover_trips"),
            F.sum("duration_sec").alias("seconds"),
            count("duration_sec").alias("timed_trips"),
            F.sum("distance_m").alias("metres"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.sum("trips").alias("trips"),
        F.sum("stopover_trips").alias("stopover_trips"),
        try_divide(F.sum("seconds"), F.sum("timed_trips")).alias("avg_duration_sec"),
        F.sum("metres").alias("total_distance_m"),
        grouping_id().cast("int").alias("level"),
    )
    return cube.select("level", *cube.drop("level").columns)


def compute_demand_by_temperature(trips: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute trips per day by daily median temperature band, for weekdays and weekends."""
    daily_stats = exact_quantiles(
        trips.withColumn("day", to_date("departed_at")),
        ["day"],
        "departure_temp_c",
        {"median_c": 0.5},
        trips=count("*"),
        seconds=F.sum("duration_sec"),
        timed_trips=count("duration_sec"),
    )
    band = (floor(col("median_c") / band_width) * float(band_width)).try_cast("int")
    return daily_stats.groupBy(
        band.alias("band_c"), is_weekend("day").alias("is_weekend")
    ).agg(
        count("*").alias("n_days"),
        F.sum("trips").alias("trips"),
        avg("trips").alias("trips_per_day"),
        try_divide(F.sum("seconds"), F.sum("timed_trips")).alias("avg_duration_sec"),
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak trip concurrency and when it first occurred, for each hour with departures.

    The running balance of departures and returns is rolled up from timestamps to minutes and hours.
    Only the cumulative sum across hours runs in a single task, on one row per hour of history.
    """
    events = trip_ends(trips.filter(col("returned_at") > col("departed_at")))
    spans = aggregate_events_to_spans(
        events, [], "time", rises=col("is_departure")
    ).withColumns({"hour_start": hour_start("start"), "minute": minute("start")})
    hourly_spans = merge_spans(
        merge_spans(spans, ["hour_start", "minute"]), ["hour_start"]
    )

    # The opening balance can be the peak only if no event occurs exactly at the start of the hour.
    peaks_at_hour_start = (col("start") > col("hour_start")) & (col("high") <= 0)
    peak_delta = when(peaks_at_hour_start, 0).otherwise(col("high"))
    peak_at = when(peaks_at_hour_start, col("hour_start")).otherwise(col("high_at"))
    return hourly_spans.select(
        "hour_start",
        col("rises").alias("departures"),
        (opening_balance([]) + peak_delta).alias("peak_trips"),
        peak_at.alias("peak_at"),
    ).filter(col("departures") > 0)
