"""Data quality checks for rejected, implausible and overlapping trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from pedalhouse.functions.times import seconds_between
from pedalhouse.models.staging import trip_validation_rules
from pedalhouse.operators.intervals import find_overlapping_pairs

MAX_DURATION_MISMATCH_SEC = 120
MAX_SPEED_M_PER_SEC = 15


def staging_rejects(raw_trips: DataFrame) -> DataFrame:
    """Return the invalid trips unchanged, adding the first failed rule as ``reason``."""
    reasons = [
        when(~is_valid, reason) for reason, is_valid in trip_validation_rules().items()
    ]
    return raw_trips.withColumn("reason", coalesce(*reasons)).filter(
        col("reason").isNotNull()
    )


def plausibility_checks() -> dict[str, Column]:
    """Return a predicate per check: true if a trip fails it, null if a required input is null."""
    departure = col("departure")
    return_time = col("return")
    duration = col("duration_sec").cast("double")
    distance = col("covered_distance_m").cast("double")
    duration_diff = F.abs(duration - seconds_between(departure, return_time))
    exceeds_max_speed = distance > MAX_SPEED_M_PER_SEC * duration
    return {
        "return_before_departure": return_time < departure,
        "duration_not_positive": duration <= 0,
        "duration_mismatch": duration_diff > MAX_DURATION_MISMATCH_SEC,
        "negative_distance": distance < 0,
        "too_fast": when(
            exceeds_max_speed.isNotNull(), exceeds_max_speed & (duration > 0)
        ),
    }


def trip_quality_checks(raw_trips: DataFrame) -> DataFrame:
    """Count the ``tested`` and ``failed`` trips per source file and check."""
    check_counts = [
        struct(
            lit(name).alias("check_name"),
            count(is_failure).alias("tested"),
            count_if(is_failure).alias("failed"),
        )
        for name, is_failure in plausibility_checks().items()
    ]
    return (
        raw_trips.groupBy("source_file")
        .agg(array(*check_counts).alias("checks"))
        .select("source_file", inline("checks"))
    )


def overlapping_bike_trips(raw_trips: DataFrame) -> DataFrame:
    """Return pairs of distinct, overlapping trips of the same bike, with the overlap in seconds."""
    pairs = find_overlapping_pairs(
        raw_trips.dropna(subset="bike"), ["bike"], "departure", "return"
    )
    overlap_end = least("first_return", "second_return")
    return pairs.withColumn(
        "overlap_sec", seconds_between(col("second_departure"), overlap_end)
    )
