"""Entry points that run the analytics reports on a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.analytics import (
    demand,
    estimates,
    fleet,
    group_rides,
    rebalancing,
    routes,
    stations,
)
from pedalhouse.models.queries import route_flows
from pedalhouse.sources.datasets import read_dataset, read_valid_trips


def top_routes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest undirected routes per hour, including ties."""
    return routes.get_top_routes_per_hour(route_flows(spark, data_dir))


def top_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest undirected routes per day, including ties."""
    return routes.get_top_routes_per_day(route_flows(spark, data_dir))


def directed_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix of trip counts, durations and reverse trip counts."""
    return routes.build_directed_route_matrix(read_valid_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips whose duration is an outlier for their route."""
    return routes.detect_route_duration_outliers(read_valid_trips(spark, data_dir))


def membership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by month, membership type and bike type, with all subtotals."""
    return demand.build_membership_cube(read_valid_trips(spark, data_dir))


def demand_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ridership by temperature band, for weekdays and weekends."""
    return demand.compute_demand_by_temperature(read_valid_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour, for fleet sizing."""
    return demand.compute_peak_concurrent_trips(read_valid_trips(spark, data_dir))


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow and the bikes and docks needed to meet demand, per station and day."""
    return stations.compute_station_daily_imbalance(read_valid_trips(spark, data_dir))


def plan_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly bike moves from surplus to deficit stations, minimizing total distance."""
    return rebalancing.plan_rebalancing_moves(
        read_valid_trips(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )


def detect_group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of bikes that take the same route within three minutes of each other."""
    return group_rides.detect_group_rides(read_valid_trips(spark, data_dir))


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely station closures: three days or more without a departure or arrival."""
    return stations.station_idle_spells(read_valid_trips(spark, data_dir))


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily station departures against a trailing four-week baseline."""
    return stations.detect_station_demand_anomalies(read_valid_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer staff relocations of bikes from consecutive trips."""
    return fleet.detect_bike_relocations(read_valid_trips(spark, data_dir))


def bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bike's consecutive trips into sessions of continuous use."""
    return fleet.sessionize_bike_trips(read_dataset(spark, data_dir, "raw_bike_trips"))


def bike_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage and cumulative mileage per bike, for maintenance planning."""
    return fleet.compute_bike_monthly_usage(read_valid_trips(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bikes, stations and routes per day, per month and overall."""
    return estimates.estimate_active_counts(read_valid_trips(spark, data_dir))


def approx_rolling_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct bike counts per departure station."""
    return estimates.estimate_rolling_bike_counts(read_valid_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per station and month."""
    return estimates.estimate_duration_quantiles(read_valid_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes by share of all trips."""
    return estimates.find_frequent_routes(read_valid_trips(spark, data_dir))
