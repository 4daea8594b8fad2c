"""Queries that train and evaluate models on a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.learning import forecast, profiles, trip_models
from pedalhouse.sources.datasets import read_dataset, read_valid_trips


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly departures per station for the last week."""
    return forecast.forecast_station_demand(read_valid_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for trips in the last four weeks."""
    stations = read_dataset(spark, data_dir, "stations")
    return trip_models.predict_trip_duration(
        read_valid_trips(spark, data_dir), stations
    )


def predict_return_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and top three predicted return stations for the last four weeks' trips."""
    return trip_models.predict_return_station(read_valid_trips(spark, data_dir))


def impute_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trip distances and score recent trips as a test set."""
    stations = read_dataset(spark, data_dir, "stations")
    return trip_models.impute_trip_distance(read_valid_trips(spark, data_dir), stations)


def predict_membership_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing membership types and score recent trips as a test set."""
    return trip_models.predict_membership_type(read_valid_trips(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly usage, e.g. residential, office and leisure."""
    return profiles.cluster_station_profiles(read_valid_trips(spark, data_dir))
