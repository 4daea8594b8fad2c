"""Time-based train/test split and features shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log, when, zeroifnull

from pedalhouse.functions.stations import great_circle_m
from pedalhouse.functions.times import day_number
from pedalhouse.models.staging import geocode

TEST_DAYS = 28


def in_last_days(trips: DataFrame, days: int) -> Column:
    """Return whether a trip departs within the last ``days`` calendar days of ``trips``."""
    last_day = trips.agg(day_number(F.max("departed_at"))).first()[0]
    return day_number("departed_at") > lit(last_day).cast("int") - days


def is_positive(column: str) -> Column:
    """Return whether a value is finite and positive; false for null."""
    value = col(column)
    return value.isNotNull() & (value > 0) & (value < float("inf"))


def is_round_trip() -> Column:
    """Return whether a trip starts and ends at the same station."""
    return col("departure_station") == col("return_station")


def riding_seconds() -> Column:
    """Return the duration excluding stopovers, or null unless it is finite and positive."""
    seconds = col("duration_sec") - zeroifnull("stopover_duration_sec")
    return when((seconds > 0) & (seconds < float("inf")), seconds)


def log_band(value: Column, ratio: float) -> Column:
    """Return the log-scale bin index of ``value``; bin edges grow by a factor of ``ratio``."""
    return floor(log(ratio, value))


def with_straight_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``straight_m``, the great-circle distance between the departure and return stations.

    The distance is 0 for round trips, and otherwise null if either station has no coordinates.
    """
    straight_m = great_circle_m(
        "departure_longitude",
        "departure_latitude",
        "return_longitude",
        "return_latitude",
    )
    return geocode(trips, stations, unique=True).select(
        *trips.columns,
        when(is_round_trip(), 0.0).otherwise(straight_m).alias("straight_m")
    )
