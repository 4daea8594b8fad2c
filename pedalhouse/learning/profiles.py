"""Cluster stations by their hourly usage profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from pedalhouse.errors import ConvergenceError
from pedalhouse.functions.times import HOURS_PER_DAY
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.storage import materialize

_PARTITIONS = 8
_MAX_ITERATIONS = 1000
_SEEDS = range(10)


def build_station_profiles(trips: DataFrame, min_activity: int = 20) -> DataFrame:
    """Build a ``profile`` for each station with at least ``min_activity`` events.

    The profile holds 24 hourly departure counts, then 24 arrival counts, normalized to sum to 1.
    """
    slot = hour("time") + when(col("is_departure"), 0).otherwise(HOURS_PER_DAY)
    shares = transform(
        sequence(lit(0), lit(2 * HOURS_PER_DAY - 1)),
        lambda index: coalesce(col("counts")[index], lit(0)) / col("total_activity"),
    )
    return (
        build_station_events(trips)
        .groupBy("station", slot.alias("slot"))
        .count()
        .groupBy("station")
        .agg(
            F.sum("count").alias("total_activity"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .filter(col("total_activity") >= min_activity)
        .select("station", "total_activity", shares.alias("profile"))
    )


def cluster_station_profiles(trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means and return each station's ``cluster`` and ``distance`` to its centroid."""
    profiles = materialize(build_station_profiles(trips), "profiles")
    distances = array(*map(_distance_to, _fit_centroids(profiles, n_clusters))).cast(
        "array<double>"
    )
    min_distance = array_min("distances")
    return profiles.withColumn("distances", distances).select(
        "station",
        "total_activity",
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster"),
        min_distance.alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    """Return the sorted centroids of a converged k-means fit with no empty clusters."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(n_clusters + 1)
    ]
    if len(distinct_profiles) <= n_clusters:
        return sorted(distinct_profiles)

    # Initial centroids are sampled per partition; fix partitioning and order for reproducibility.
    features_df = (
        profiles.repartition(_PARTITIONS, "station")
        .sortWithinPartitions("station")
        .select(array_to_vector("profile").alias("features"))
    )
    for seed in _SEEDS:
        model = KMeans(k=n_clusters, seed=seed, tol=1e-12, maxIter=_MAX_ITERATIONS).fit(
            features_df
        )
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise ConvergenceError(f"K-means did not settle on {n_clusters} clusters")


def _distance_to(centre: list[float]) -> Column:
    squared_diffs = zip_with("profile", lit(centre), lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
