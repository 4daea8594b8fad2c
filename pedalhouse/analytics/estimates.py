"""Approximate counts and quantiles using mergeable sketches to avoid shuffling every trip.

Distinct counts use theta sketches. They are exact at low cardinality, and their estimates do not
depend on input order or duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    xxhash64,
)

from pedalhouse.functions.stations import normalize_route
from pedalhouse.functions.times import day_number, month_start

# A sketch keeps 2 ** 13 hashes, for a standard error of about 1.1%.
SKETCH_BITS = 13

DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def estimate_active_counts(trips: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct bikes, stations and undirected routes per day, per month and overall.

    Trips are scanned once to build daily sketches, which are merged for the coarser grains.
    """
    route_hash = xxhash64(*normalize_route("departure_station", "return_station"))
    origin_sketch, destination_sketch = (
        theta_sketch_agg(xxhash64(col), bits)
        for col in ("departure_station", "return_station")
    )
    daily_sketches = trips.groupBy(to_date("departed_at").alias("day")).agg(
        count("*").alias("trips"),
        theta_sketch_agg("bike_id", bits).alias("active_bikes"),
        theta_union(origin_sketch, destination_sketch, bits).alias("active_stations"),
        theta_sketch_agg(route_hash, bits).alias("active_routes"),
    )
    sketch_cols = ("active_bikes", "active_stations", "active_routes")
    return (
        daily_sketches.withColumns(
            {"month": month_start("day"), "all": lit(None).cast("date")}
        )
        .unpivot(
            ["trips", *sketch_cols], ["day", "month", "all"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            *[
                theta_sketch_estimate(theta_union_agg(c, bits)).alias(c)
                for c in sketch_cols
            ],
        )
    )


def estimate_rolling_bike_counts(
    trips: DataFrame, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct bike counts per departure station and day."""
    station_window = Window.partitionBy("station").orderBy(day_number("day"))

    def estimate_bikes(days: int) -> Column:
        merged = theta_union_agg("bikes", bits).over(
            station_window.rangeBetween(1 - days, 0)
        )
        return theta_sketch_estimate(merged).alias(f"bikes_{days}d")

    return (
        trips.filter(F.col("bike_id").isNotNull())
        .groupBy(
            F.col("departure_station").alias("station"),
            to_date("departed_at").alias("day"),
        )
        .agg(
            count("*").alias("departures"),
            theta_sketch_agg("bike_id", bits).alias("bikes"),
        )
        .select("station", "day", "departures", estimate_bikes(7), estimate_bikes(30))
    )


def estimate_duration_quantiles(
    trips: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per departure station and month."""
    quantiles = percentile_approx(
        "duration_sec", list(DURATION_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        trips.filter(F.col("duration_sec").isNotNull())
        .groupBy(
            F.col("departure_station").alias("station"),
            month_start("departed_at").alias("month"),
        )
        .agg(
            count("*").alias("trips"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ],
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the undirected routes that account for at least ``min_share`` of all trips.

    The counts are exact. Route cardinality is low relative to the trip count, so each task's
    partial aggregates are about as small as a heavy-hitter sketch would be.
    """
    route_counts = trips.groupBy(
        *normalize_route("departure_station", "return_station")
    ).agg(count("*").alias("estimated_trips"))
    total = route_counts.agg(F.sum("estimated_trips")).scalar()
    return route_counts.withColumn("total_trips", total).filter(
        F.col("estimated_trips") >= min_share * F.col("total_trips")
    )
