"""Plan nightly bike rebalancing from stations with a surplus to stations with a deficit.

Spark aggregates trips into a net flow per station and day. Each day is an independent
transportation problem solved in one task. Its size depends on the station count, not trip volume.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from pedalhouse.functions.stations import EARTH_RADIUS_M
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.models.staging import get_station_locations

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVES_SCHEMA = (
    "day date, from_station string, to_station string, bikes long, straight_m double"
)


def plan_rebalancing_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Plan daily bike moves between stations with known coordinates, minimizing total distance.

    The number of bikes moved is the lesser of the day's total surplus and total deficit. The plan
    is deterministic regardless of input row order.
    """
    net_flow = F.sum(when(col("is_departure"), -1).otherwise(1))
    return (
        build_station_events(trips)
        .groupBy("station", to_date("time").alias("day"))
        .agg(net_flow.alias("net_flow"))
        .filter(col("net_flow") != 0)
        .join(get_station_locations(stations), "station")
        # The data is small but compute-heavy, so partition count must not depend on data size.
        .repartition(trips.sparkSession.sparkContext.defaultParallelism, "day")
        .groupBy("day")
        .applyInArrow(_plan_day, _MOVES_SCHEMA)
    )


def solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow matrix that exhausts the lesser of ``supply`` and ``demand``.

    Uses the successive shortest path algorithm. Each source (row) in turn sends flow to the nearest
    sink (column) with unmet demand, rerouting other flows if needed. Potentials on saturated sinks
    keep the reduced edge costs non-negative.
    """
    if supply.sum() > demand.sum():
        return solve_min_cost_flow(demand, supply, cost.T).T
    flows = np.zeros(cost.shape, np.int64)
    potentials = np.zeros(len(demand))
    demand = demand.copy()
    for source, excess in enumerate(supply.tolist()):
        while excess:
            rows, columns = _find_augmenting_path(
                source, flows, demand, cost, potentials
            )
            amount = flows[rows[:-1], columns[1:]].min(
                initial=min(excess, demand[columns[0]])
            )
            flows[rows, columns] += amount
            flows[rows[:-1], columns[1:]] -= amount
            demand[columns[0]] -= amount
            excess -= amount
    return flows


def _find_augmenting_path(
    source: int,
    flows: np.ndarray,
    demand: np.ndarray,
    cost: np.ndarray,
    potentials: np.ndarray,
) -> np.ndarray:
    """Return the row and column indices of the shortest augmenting path's forward edges.

    Edges are ordered from a sink with unmet demand back to ``source``. Updates ``potentials`` in
    place.
    """
    distance = cost[source] + potentials
    parent_row = np.full(len(demand), source)
    unvisited = np.ones(len(demand), bool)
    parent_column = {source: None}
    while not demand[column := np.where(unvisited, distance, np.inf).argmin()]:
        unvisited[column] = False
        for row in flows[:, column].nonzero()[0].tolist():
            if row not in parent_column:
                parent_column[row] = column
                new_distance = cost[row] + potentials
                new_distance += distance[column] - new_distance[column]
                is_shorter = unvisited & (new_distance < distance)
                distance[is_shorter], parent_row[is_shorter] = (
                    new_distance[is_shorter],
                    row,
                )
    potentials[~unvisited] += distance[column] - distance[~unvisited]

    path = []
    while column is not None:
        path.append((parent_row[column], column))
        column = parent_column[parent_row[column]]
    return np.transpose(path)


def _plan_day(day: pa.Table) -> pa.Table:
    day = day.sort_by("station")
    net_flow = day["net_flow"].to_numpy()
    sources = np.flatnonzero(net_flow > 0)
    sinks = np.flatnonzero(net_flow < 0)
    lon, lat = (
        np.radians(day[axis].to_numpy(), dtype=float)
        for axis in ("longitude", "latitude")
    )
    unit_vecs = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(unit_vecs[sources, None] - unit_vecs[sinks], axis=2)
    distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.fmin(chords / 2, 1))

    flows = solve_min_cost_flow(net_flow[sources], -net_flow[sinks], distances_m)
    source_idx, sink_idx = flows.nonzero()
    return pa.table(
        {
            "day": day["day"].take(sources[source_idx]),
            "from_station": day["station"].take(sources[source_idx]),
            "to_station": day["station"].take(sinks[sink_idx]),
            "bikes": flows[source_idx, sink_idx],
            "straight_m": distances_m[source_idx, sink_idx],
        }
    )
