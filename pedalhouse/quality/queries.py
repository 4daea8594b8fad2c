"""Run data quality checks on a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.quality import station_names, trips
from pedalhouse.sources.datasets import read_dataset, read_valid_trips


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that the staging model filters out, with the rejection reason."""
    return trips.staging_rejects(read_dataset(spark, data_dir, "raw_bike_trips"))


def trip_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible trips per source file and check."""
    return trips.trip_quality_checks(read_dataset(spark, data_dir, "raw_bike_trips"))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips of the same bike, which indicate clock errors or missed duplicates."""
    return trips.overlapping_bike_trips(read_dataset(spark, data_dir, "raw_bike_trips"))


def geocode_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station names lack coordinates, cause join fan-out, or are unused."""
    return station_names.geocode_match_report(
        read_valid_trips(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )


def suggest_station_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known station name for each name without an exact match."""
    return station_names.suggest_station_matches(
        read_valid_trips(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )
