"""Detect group rides: different bikes on the same route at nearly the same time.

Each route's rides are first split into candidate clusters wherever consecutive departures or
returns are more than ``max_gap`` apart. This takes one shuffle and resolves most rides as either
singletons or members of a simple chain.

The remaining rides are bucketed into a grid of departure time by return time, with cells of width
``max_gap``. A cell with at least two distinct bikes is already connected and collapses into one
graph node. Only boundary rides of neighbouring nodes are compared, which avoids an all-pairs join
when many rides depart at once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
)

from pedalhouse.functions.times import EPOCH, timestamp_ntz_lit
from pedalhouse.operators.components import connected_components
from pedalhouse.operators.joins import tiled_join
from pedalhouse.session import estimate_task_count
from pedalhouse.storage import materialize

ROUTE = ["departure_station", "return_station"]
_CELL_KEY = [*ROUTE, "cell_x", "cell_y"]
_SLICE_KEY = [*ROUTE, "slice"]

# Each route is sorted in time slices of this many cells (one day at the default gap).
_CELLS_PER_SLICE = 480

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = [[1, -1], [1, 0], [1, 1], [0, 1]]


def detect_group_rides(
    trips: DataFrame, max_gap: timedelta = timedelta(seconds=180)
) -> DataFrame:
    """Return one row per connected component of two or more distinct companion rides.

    Two rides are companions if they have different bikes, the same route, and departures and
    returns at most ``max_gap`` apart. Trips with no bike id or no return after departure are
    excluded.
    """
    candidates = materialize(_find_candidate_rides(trips, max_gap), "bunched-rides")
    chained = candidates.filter(col("party").isNotNull())
    grid_linked = _link_rides_by_grid(candidates.filter(col("party").isNull()), max_gap)
    first_ride = col("party")
    return (
        chained.unionByName(grid_linked)
        .groupBy(
            *ROUTE,
            first_ride["departed_at"].alias("first_departure"),
            first_ride["returned_at"].alias("first_return"),
            first_ride["bike_id"].alias("first_bike"),
        )
        .agg(
            F.max("ride.returned_at").alias("last_return"),
            count("*").alias("n_rides"),
            count_distinct("ride.bike_id").alias("n_bikes"),
        )
        .filter(col("n_rides") > 1)
    )


def _find_candidate_rides(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return rides that may have a companion, with ``party`` as the group's first ride if known.

    A cluster (``bunch``) forms one group if each ride is a companion of the previous one. Clusters
    at a slice boundary are left unresolved because they may extend into the adjacent slice.
    """
    cell = _cell("departed_at", max_gap)
    rides = (
        trips.filter(
            col("bike_id").isNotNull() & (col("returned_at") > col("departed_at"))
        )
        .select(*ROUTE, "departed_at", "returned_at", "bike_id")
        .withColumn("slice", floor(cell / _CELLS_PER_SLICE))
        .repartition(
            estimate_task_count(trips.sparkSession, trips.count()), *_SLICE_KEY
        )
        .distinct()
        .withColumn(
            "at_border", pmod(cell, _CELLS_PER_SLICE).isin(0, _CELLS_PER_SLICE - 1)
        )
        .withColumn("bunch", lit(0))
    )
    for time_col in ("departed_at", "returned_at", "departed_at"):
        rides = _split_at_time_gaps(rides, time_col, max_gap)

    window = Window.partitionBy(*_SLICE_KEY, "bunch").orderBy("ride")
    cluster_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ride, previous = col("ride"), col("previous")
    continues_chain = previous.isNull() | _are_companions(ride, previous, max_gap)
    is_chain = bool_and(continues_chain & ~col("at_border")).over(cluster_window)
    return (
        rides.withColumn("ride", struct("departed_at", "returned_at", "bike_id"))
        .withColumn("previous", lag(ride).over(window))
        .select(
            *ROUTE,
            ride,
            when(is_chain, F.min(ride).over(cluster_window)).alias("party"),
        )
    )


def _split_at_time_gaps(
    rides: DataFrame, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Split clusters where consecutive ``time_col`` values are more than ``max_gap`` apart.

    Singletons are dropped unless they are at a slice boundary.
    """
    window = Window.partitionBy(*_SLICE_KEY).orderBy("bunch", time_col)

    def is_cluster_boundary(offset: int) -> Column:
        cluster, other_time = (
            lead(name, offset).over(window) for name in ("bunch", time_col)
        )
        return ~cluster.eqNullSafe(col("bunch")) | (
            F.abs(other_time - col(time_col)) > lit(max_gap)
        )

    return (
        rides.withColumns(
            {"opens": is_cluster_boundary(-1), "closes": is_cluster_boundary(1)}
        )
        .filter(~(col("opens") & col("closes")) | col("at_border"))
        .withColumn("bunch", count_if("opens").over(window))
        .drop("opens", "closes")
    )


def _link_rides_by_grid(rides: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group rides by linking neighbouring grid cells; set ``party`` to each group's first ride."""
    rides = _assign_graph_nodes(rides, max_gap)
    forward = _select_boundary_rides(rides, sign=1).select(
        *_CELL_KEY, "step", "node", "ride"
    )
    backward = _select_boundary_rides(rides, sign=-1).select(
        *_CELL_KEY, "step", "node", "ride"
    )
    backward = backward.withColumnsRenamed({"node": "other_node", "ride": "other"})
    edges = tiled_join(forward, backward, [*_CELL_KEY, "step"]).filter(
        _are_companions(col("ride"), col("other"), max_gap)
    )
    components = connected_components(edges, ["node", "other_node"], ROUTE)
    return rides.join(components, [*ROUTE, "node"], "left").select(
        *ROUTE, "ride", coalesce("component", "node").alias("party")
    )


def _are_companions(one: Column, other: Column, max_gap: timedelta) -> Column:
    return (
        (one["bike_id"] != other["bike_id"])
        & (F.abs(one["departed_at"] - other["departed_at"]) <= lit(max_gap))
        & (F.abs(one["returned_at"] - other["returned_at"]) <= lit(max_gap))
    )


def _assign_graph_nodes(rides: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign each ride a grid cell and a graph ``node``.

    The node is the cell's first ride if the cell has multiple bikes, otherwise the ride itself.
    """
    rides = rides.select(
        *ROUTE,
        _cell("ride.departed_at", max_gap).alias("cell_x"),
        _cell("ride.returned_at", max_gap).alias("cell_y"),
        "ride",
    )
    is_multi_bike = F.min("ride.bike_id") < F.max("ride.bike_id")
    leaders = (
        rides.groupBy(*_CELL_KEY)
        .agg(when(is_multi_bike, F.min("ride")).alias("leader"))
        .dropna()
    )
    rides = rides.join(materialize(leaders, "mixed-cells"), _CELL_KEY, "left")
    return materialize(rides.withColumn("node", coalesce("leader", "ride")), "rides")


def _select_boundary_rides(rides: DataFrame, sign: int) -> DataFrame:
    """Select the rides that can link their node to the cell at offset ``sign * step``.

    A ride is dominated, and pruned, if another ride on the same bike or rides on two distinct bikes
    are at least as close to that cell on both time axes. Both sides of a boundary use the forward
    cell's coordinates as their join key.
    """
    exploded = rides.withColumn("step", explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)))
    step_x = col("step")[0]
    step_y = col("step")[1]
    bike = col("ride.bike_id")
    x = sign * step_x * _epoch_seconds(col("ride.departed_at"))
    y = sign * step_y * _epoch_seconds(col("ride.returned_at"))
    x_window = (
        Window.partitionBy(*ROUTE, "node", "step")
        .orderBy(x.desc(), y.desc(), "ride")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best = col("best")
    two_bike_bound = F.max(when(best["bike"] != bike, least(y, best["y"]))).over(
        x_window
    )
    dominance_bound = greatest(two_bike_bound, when(best["bike"] == bike, best["y"]))
    frontier = (
        exploded.filter(col("leader").isNotNull())
        .withColumn(
            "best", F.max(struct(y.alias("y"), bike.alias("bike"))).over(x_window)
        )
        .withColumn("is_outdone", coalesce(dominance_bound >= y, lit(False)))
        .filter(~col("is_outdone"))
    )
    boundary = exploded.filter(col("leader").isNull()).union(
        frontier.select(*exploded.columns)
    )
    if sign < 0:
        return boundary
    forward_cell = {"cell_x": col("cell_x") + step_x, "cell_y": col("cell_y") + step_y}
    return boundary.withColumns(forward_cell)


def _cell(time_col: str, width: timedelta) -> Column:
    return floor(
        _epoch_seconds(col(time_col)) / lit(width).cast("decimal(12, 6)")
    ).cast("long")


def _epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - timestamp_ntz_lit(EPOCH)).cast("decimal(18, 6)")
