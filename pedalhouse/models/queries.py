"""Queries that build each model from a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from pedalhouse.models import intermediate, marts, staging
from pedalhouse.sources.datasets import read_dataset, read_valid_trips


def stage_epoch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the legacy warehouse trips, parsing epoch strings as timestamps."""
    return staging.stage_epoch_trips(read_dataset(spark, data_dir, "epoch_trips"))


def station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and arrivals by station and hour."""
    return intermediate.station_hours(read_valid_trips(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by undirected route and hour."""
    return intermediate.route_flows(read_valid_trips(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system mart of demand, active stations and electric share, sorted by hour."""
    mart = marts.hourly_patterns(station_hours(spark, data_dir))
    return mart.orderBy(*marts.MART_SORT_COLUMNS["hourly_patterns"])


def hourly_patterns_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly average duration and distance, weighting stations by departure count."""
    return (
        marts.hourly_patterns(station_hours(spark, data_dir), weighted=True)
        .filter(col("total_departures") > 0)
        .select(
            "departed_hour", "total_departures", "avg_duration_sec", "avg_distance_m"
        )
    )


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart of undirected routes per hour, sorted by hour and hourly rank."""
    return marts.popular_routes(route_flows(spark, data_dir))


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's hours of day by activity and flag its peak hours."""
    return marts.station_hour_profile(_read_event_activity(spark, data_dir))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak hour of day over its full history, including ties."""
    return marts.find_peak_hours(_read_event_activity(spark, data_dir))


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station mart with peak hours and rolling averages, sorted by hour and station."""
    mart = marts.station_activity(station_hours(spark, data_dir))
    # A global sort samples its input. Shuffle first so the windows are not computed twice.
    return mart.repartition("activity_hour").orderBy(
        *marts.MART_SORT_COLUMNS["station_activity"]
    )


def station_trends_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station activity with a single peak hour and rolling averages over calendar days."""
    hourly_activity = station_hours(spark, data_dir)
    return marts.station_activity(
        hourly_activity, keep_ties=False, frame="days"
    ).select(
        "station",
        "activity_hour",
        "total_activity",
        "peak_hour",
        "rolling_7d_avg_activity",
        "rolling_30d_avg_activity",
    )


def _read_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read departures and arrivals with an activity of 1, avoiding a shuffle by calendar hour."""
    events = intermediate.build_station_events(read_valid_trips(spark, data_dir))
    return events.withColumns({"hour_of_day": hour("time"), "total_activity": lit(1)})
