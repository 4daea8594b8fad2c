"""Mart layer: system-wide demand, route rankings and station trends.

Marts read the intermediate layer's hourly aggregates, which have at most one row per station and
hour. The size of a station's window partition is therefore bounded by the date range rather than
by trip volume.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    desc,
    explode,
    when,
)

from pedalhouse.functions.measures import percent, weighted_mean
from pedalhouse.functions.times import calendar_parts, day_number, day_start
from pedalhouse.models.intermediate import route_hour_derived_columns
from pedalhouse.operators.frames import WindowFactory, trailing_mean
from pedalhouse.operators.ranking import with_rank

# Sort order of each mart in query results and storage; the first entry is its hour column.
MART_SORT_COLUMNS = {
    "hourly_patterns": ("departed_hour",),
    "popular_routes": ("departed_hour", "hourly_rank"),
    "station_activity": ("activity_hour", "station", "peak_hour"),
}


def hourly_patterns(station_hours: DataFrame, *, weighted: bool = False) -> DataFrame:
    """Aggregate system-wide demand, active stations and electric share by hour.

    Average duration and distance are means of the per-station means. Stations are weighted
    equally by default, or by departure count if ``weighted`` is set.
    """

    def avg_over_stations(mean_col: str) -> Column:
        return weighted_mean(mean_col, "departures") if weighted else avg(mean_col)

    departures = F.sum("departures")
    electric_departures = F.sum("electric_departures")
    totals = station_hours.groupBy(col("activity_hour").alias("departed_hour")).agg(
        departures.alias("total_departures"),
        F.sum("arrivals").alias("total_arrivals"),
        F.sum("total_activity").alias("total_activity"),
        avg_over_stations("avg_departure_duration_sec").alias("avg_duration_sec"),
        avg_over_stations("avg_departure_distance_m").alias("avg_distance_m"),
        electric_departures.alias("electric_departures"),
        count("*").alias("active_stations"),
        percent(electric_departures, departures).alias("electric_pct"),
    )
    hour, *measures = totals.columns
    return totals.select(
        hour, day_start(hour).alias("departed_date"), *calendar_parts(hour), *measures
    )


def popular_routes(
    route_flows: DataFrame, *, ordered: bool = True, store_ranks: bool = False
) -> DataFrame:
    """Rank each route-hour by trip count within its hour and its day.

    If ``ordered`` is set, the result is sorted by hour and hourly rank. Each task sorts a range of
    hours, with at most one row per route and hour. Daily ranks come from a frequency table of each
    day's trip counts, so busy days do not cause skew; ``store_ranks`` materializes it eagerly.
    ``route_flows`` is read twice and also sampled for range partitioning.
    """
    ranked = with_rank(
        route_flows,
        ["departed_date"],
        "trip_count",
        "daily_rank",
        store_ranks=store_ranks,
    )
    # Hourly ranking, sorting and a month-partitioned write all reuse one range shuffle by hour.
    # The derived columns are cheaper to recompute than to shuffle.
    derived_cols = route_hour_derived_columns()
    pruned = ranked.drop(*ranked.select(*derived_cols).columns)
    ranked = pruned.repartitionByRange("departed_hour").select("*", *derived_cols)
    # Adding year and month does not affect ranks, but lets a partitioned write reuse the sort too.
    hour_window = Window.partitionBy(
        *([] if ordered else ["year", "month_of_year"]), "departed_hour"
    )
    hourly_rank = F.rank().over(hour_window.orderBy(desc("trip_count")))
    ranked = ranked.select(
        *route_flows.columns, hourly_rank.alias("hourly_rank"), "daily_rank"
    )
    return ranked.orderBy(*MART_SORT_COLUMNS["popular_routes"]) if ordered else ranked


def station_hour_profile(activity: DataFrame) -> DataFrame:
    """Sum and rank each station's ``total_activity`` by ``hour_of_day`` over its full history."""
    total = col("total_hourly_activity")
    station_window = Window.partitionBy("station")
    rank = F.rank().over(station_window.orderBy(total.desc()))
    return (
        activity.groupBy("station", "hour_of_day")
        .agg(F.sum("total_activity").alias("total_hourly_activity"))
        .withColumn("hour_rank", rank)
        .withColumn("is_peak", col("hour_rank") == 1)
        .withColumn("activity_share", total / F.sum(total).over(station_window))
    )


def find_peak_hours(activity: DataFrame, *, keep_ties: bool = True) -> DataFrame:
    """Return each station's peak hours of day: all ties if ``keep_ties``, else the earliest."""
    peaks = (
        station_hour_profile(activity)
        .filter("is_peak")
        .select("station", "hour_of_day", "total_hourly_activity")
    )
    if not keep_ties:
        peaks = peaks.groupBy("station").min("hour_of_day", "total_hourly_activity")
    return peaks.toDF("station", "peak_hour", "peak_hour_activity")


def station_activity(
    station_hours: DataFrame,
    *,
    keep_ties: bool = True,
    frame: Literal["rows", "days"] = "rows",
) -> DataFrame:
    """Add the station's peak hour and two rolling averages of activity to each station-hour.

    The short average covers the same hour of day over the last 7 rows; the long one covers all
    hours over the last 30 rows. With ``frame="days"``, the frames span calendar days instead. Both
    exclude hours with no activity. With ``keep_ties``, a station's rows are duplicated for each
    tied peak hour before the averages are computed.

    The peak hours and both averages share a single shuffle by station.
    """
    station_window, hour_window = (
        Window.partitionBy("station", *cols) for cols in ([], ["hour_of_day"])
    )
    is_peak = col("hour_total") == col("peak_hour_activity")
    peaks = collect_set(when(is_peak, col("hour_of_day"))).over(station_window)
    hour_frame = _make_window_factory(frame, "station", "hour_of_day")
    station_frame = _make_window_factory(frame, "station")
    return (
        station_hours.repartition("station")
        .withColumn("hour_total", F.sum("total_activity").over(hour_window))
        .withColumn("peak_hour_activity", F.max("hour_total").over(station_window))
        .withColumn("peaks", peaks)
        .select(
            *station_hours.columns,
            col("total_activity").alias("trips_per_hour"),
            (explode("peaks") if keep_ties else array_min("peaks")).alias("peak_hour"),
            "peak_hour_activity",
        )
        .withColumn(
            "rolling_7d_avg_activity", trailing_mean("total_activity", hour_frame, 7)
        )
        .withColumn(
            "rolling_30d_avg_activity",
            trailing_mean("total_activity", station_frame, 30),
        )
    )


def _make_window_factory(frame: str, *partition_cols: str) -> WindowFactory:
    if frame == "rows":
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("activity_hour", "peak_hour")
            .rowsBetween
        )
    if frame == "days":
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(day_number("activity_hour"))
            .rangeBetween
        )
    raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")
