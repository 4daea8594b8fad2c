"""Shortest riding times through the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct

from pedalhouse.operators.quantiles import exact_quantiles
from pedalhouse.storage import materialize, materialize_and_measure, release


def ride_times_from_hub(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest typical riding time from the busiest station to each reachable station.

    A leg is a directed route with at least ``min_trips`` timed trips, weighted by median duration.
    """
    busiest_station = (
        trips.groupBy(col("departure_station").alias("hub"))
        .count()
        .orderBy(desc("count"), "hub")
        .limit(1)
    )
    timed_trips = trips.select(
        col("departure_station").alias("station"),
        col("return_station").alias("target"),
        "duration_sec",
    ).filter((col("duration_sec") > 0) & (col("station") != col("target")))
    legs = exact_quantiles(
        timed_trips, ["station", "target"], "duration_sec", {"leg_sec": 0.5}
    )
    return shortest_paths(legs.filter(col("n_values") >= min_trips), busiest_station)


def shortest_paths(legs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Find the minimum ``total_sec`` from each ``hub`` to each ``station``, then fewest ``legs``.

    The input ``legs`` are edges from ``station`` to ``target`` with a positive ``leg_sec``. Each
    iteration extends only the paths improved by the last one (Bellman-Ford), until none improves.
    """
    legs = materialize(legs.select("station", "target", "leg_sec"), "legs")
    paths = previous = hubs.select(
        col("hub").alias("station"),
        "hub",
        lit(0.0).alias("total_sec"),
        lit(0).alias("legs"),
        lit(True).alias("is_new"),
    )
    while True:
        best_paths = paths.groupBy("station", "hub").agg(
            F.min(struct("total_sec", "legs", "is_new")).alias("path")
        )
        best_paths, metrics = materialize_and_measure(
            best_paths.select("station", "hub", "path.*"),
            "paths",
            improved=count_if("is_new"),
        )
        release(previous)
        previous = best_paths
        if not metrics["improved"]:
            release(legs)
            return best_paths.drop("is_new")
        extended_paths = (
            best_paths.filter("is_new")
            .join(legs, "station")
            .select(
                col("target").alias("station"),
                "hub",
                (col("total_sec") + col("leg_sec")).alias("total_sec"),
                (col("legs") + 1).alias("legs"),
                "is_new",
            )
        )
        paths = best_paths.withColumn("is_new", lit(False)).unionByName(extended_paths)
