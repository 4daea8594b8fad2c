"""PageRank of stations, weighted by trip counts and computed with iterative joins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from pedalhouse.errors import ConvergenceError
from pedalhouse.storage import materialize, materialize_and_measure, release

ITERATIONS_PER_JOB = 7
EXTRAPOLATED_JOBS = 12
MAX_JOBS = 200


def station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each station's outbound and inbound trip counts and ``score``; the scores sum to 1.

    The random walk follows an outbound trip with probability ``damping``. Otherwise, or at a
    dangling node, it teleports to any station. Teleportation is uniform in both cases, so the
    weight of dangling nodes can be dropped as long as the final scores are normalized. Iteration
    stops when no weight has a relative change greater than ``tolerance``.
    """
    edges = materialize(
        trips.groupBy(
            col("departure_station").alias("station"),
            col("return_station").alias("target"),
        ).agg(count("*").alias("trips")),
        "links",
    )
    stations = materialize(_compute_trip_totals(edges), "stations")
    weighted_edges = edges.join(stations, "station").select(
        "station", "target", (damping * col("trips") / col("trips_out")).alias("share")
    )
    # Zero-weight self-loops keep every station in the result and carry its weight history forward.
    self_loops = stations.select(
        "station", col("station").alias("target"), lit(0.0).alias("share")
    )
    transitions = materialize(weighted_edges.unionByName(self_loops), "transitions")

    weights, total_weight = _iterate_until_converged(
        stations, transitions, 1 - damping, tolerance
    )
    release(edges, transitions)
    return stations.join(weights, "station").select(
        *stations.columns, (col("weight") / total_weight).alias("score")
    )


def _compute_trip_totals(edges: DataFrame) -> DataFrame:
    outbound = edges.groupBy("station").agg(F.sum("trips").alias("trips_out"))
    inbound = edges.groupBy(col("target").alias("station")).agg(
        F.sum("trips").alias("trips_in")
    )
    return outbound.join(inbound, "station", "full").fillna(0)


def _iterate_until_converged(
    stations: DataFrame, transitions: DataFrame, teleport_prob: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the stationary ``weight`` of every station and the sum of the weights.

    Each job runs several iterations and records each station's weight history in ``trail``. The
    next job starts from the best linear combination of those weights (reduced rank extrapolation),
    which needs about a third as many iterations. If that stalls, it falls back to plain power
    iteration, which always converges.
    """
    history = col("trail")
    latest = history[ITERATIONS_PER_JOB]
    deltas = [history[step + 1] - history[step] for step in range(ITERATIONS_PER_JOB)]
    weights = previous = stations.select("station", lit(1.0).alias("weight"))
    for job in range(MAX_JOBS):
        histories = weights.select("station", array("weight").alias("trail"))
        for length in range(1, ITERATIONS_PER_JOB + 1):
            histories = _propagate_weights(
                histories, length, transitions, teleport_prob
            )
        histories, metrics = materialize_and_measure(
            histories,
            "pagerank",
            total=F.sum(latest),
            unsettled=count_if(F.abs(deltas[-1]) > tolerance * latest),
            products=array(*[F.sum(a * b) for a in deltas for b in deltas]),
        )
        release(previous)
        previous = histories
        if not metrics["unsettled"]:
            return histories.select("station", latest.alias("weight")), metrics["total"]
        weight = (
            _extrapolate(metrics["products"]) if job < EXTRAPOLATED_JOBS else latest
        )
        weights = histories.select("station", weight.alias("weight"))
    raise ConvergenceError(
        f"PageRank did not settle in {MAX_JOBS * ITERATIONS_PER_JOB} steps"
    )


def _propagate_weights(
    histories: DataFrame, length: int, transitions: DataFrame, teleport_prob: float
) -> DataFrame:
    """Propagate the last of each history's ``length`` weights along edges and append the result."""
    history = col("trail")
    is_self_loop = col("station") == col("target")
    previous_weights = [
        F.max(when(is_self_loop, history[index])) for index in range(length)
    ]
    next_weight = teleport_prob + F.sum(col("share") * history[length - 1])
    return (
        transitions.join(histories, "station")
        .groupBy("target")
        .agg(array(*previous_weights, next_weight).alias("trail"))
        .withColumnRenamed("target", "station")
    )


def _extrapolate(inner_products: list[float]) -> Column:
    """Return the minimum-residual weighted mean of ``trail``, given its deltas' inner products."""
    gram = np.reshape(inner_products, (ITERATIONS_PER_JOB, ITERATIONS_PER_JOB))
    ridge = 1e-14 * np.eye(ITERATIONS_PER_JOB)
    coeffs = np.linalg.solve(gram / np.trace(gram) + ridge, np.ones(ITERATIONS_PER_JOB))
    return sum(
        col("trail")[step + 1] * float(coeff)
        for step, coeff in enumerate(coeffs / coeffs.sum())
    )
