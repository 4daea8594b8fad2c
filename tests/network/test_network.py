"""Test the graph algorithms against in-memory reference implementations."""

import heapq
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from pedalhouse.network import communities, components, pagerank, paths, queries
from pedalhouse.operators.components import connected_components
from pedalhouse.storage import get_shared_root
from tests.support.builders import make_trip, make_trips_df
from tests.support.comparing import assert_same_rows, collect_sorted_rows
from tests.support.plain_trips import select


def build_trip_matrix(data_dir: str, condition: str = "true") -> pd.DataFrame:
    """Return trip counts by origin (rows) and destination (columns), sorted by station name."""
    trips = select(f"SELECT * FROM trips WHERE {condition}", data_dir)
    stations = sorted({*trips.departure_station, *trips.return_station})
    counts = pd.crosstab(trips.departure_station, trips.return_station)
    return counts.reindex(index=stations, columns=stations, fill_value=0)


def index_by_station(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("station").sort_index()


def greedy_modularity(modularity_matrix: np.ndarray) -> float:
    """Return the modularity after greedy merging, given observed minus expected edge weights."""
    modularity = np.trace(modularity_matrix)
    gains = 2 * modularity_matrix
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity += gains[target, source]
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
    return modularity


def test_pagerank_matches_linear_system_solution(spark, data_dir):
    trip_matrix = build_trip_matrix(data_dir)
    n_stations = len(trip_matrix)
    transitions = (
        trip_matrix.div(trip_matrix.sum(axis=1), axis=0)
        .fillna(1 / n_stations)
        .to_numpy()
    )
    scores = np.linalg.solve(
        np.eye(n_stations) - 0.85 * transitions.T,
        np.full(n_stations, 0.15 / n_stations),
    )

    result = index_by_station(queries.station_pagerank(spark, data_dir))
    assert result.trips_out.to_dict() == trip_matrix.sum(axis=1).to_dict()
    assert result.trips_in.to_dict() == trip_matrix.sum(axis=0).to_dict()
    assert result.score.to_numpy() == pytest.approx(scores, rel=1e-8)


def test_ride_times_match_dijkstra(spark, data_dir):
    edges = """
        SELECT departure_station, return_station, median(duration_sec) AS seconds FROM trips
        WHERE duration_sec > 0 GROUP BY ALL HAVING count(*) >= 3
    """
    edges = select(edges, data_dir)
    hub = build_trip_matrix(data_dir).sum(axis=1).idxmax()
    visited, frontier = {}, [(0.0, 0, hub)]
    while frontier:
        seconds, n_hops, station = heapq.heappop(frontier)
        if station not in visited:
            visited[station] = (station, hub, seconds, n_hops)
            for edge in edges[edges.departure_station == station].itertuples():
                heapq.heappush(
                    frontier, (seconds + edge.seconds, n_hops + 1, edge.return_station)
                )
    assert_same_rows(queries.ride_times_from_hub(spark, data_dir), visited.values())


def test_communities_are_connected_with_modularity_near_greedy_baseline(
    spark, data_dir
):
    directed_weights = build_trip_matrix(
        data_dir, "departure_station <> return_station"
    )
    weights = directed_weights + directed_weights.T
    result = index_by_station(queries.station_communities(spark, data_dir))
    assert result.trip_ends.to_dict() == weights.sum().to_dict()

    same_community = np.equal.outer(
        result.community.to_numpy(), result.community.to_numpy()
    )
    reachability = (same_community & (weights.to_numpy() > 0)) + np.eye(len(weights))
    for _ in range(len(weights).bit_length()):
        reachability = np.sign(reachability @ reachability)
    assert (
        result.community.tolist() == weights.index[reachability.argmax(axis=1)].tolist()
    )

    norm_weights = weights.to_numpy() / weights.to_numpy().sum()
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=0), norm_weights.sum(axis=0)
    )
    assert modularity_matrix[same_community].sum() >= 0.9 * greedy_modularity(
        modularity_matrix
    )


def test_two_cliques_with_one_bridge_are_two_communities(spark):
    edges = [*combinations("ABCD", 2), *combinations("WXYZ", 2), ("D", "W"), ("Q", "Q")]
    trips_df = make_trips_df(
        spark, *[make_trip(origin=a, destination=b) for a, b in edges]
    )
    actual = collect_sorted_rows(
        communities.station_communities(trips_df), "station", "community"
    )
    assert actual == list(zip("ABCDWXYZ", "AAAAWWWW", strict=True))


def test_small_graph_modularity_is_at_least_greedy_baseline(spark):
    edges = np.random.default_rng(5).integers(0, 9, (20, 2))
    weights = np.zeros((9, 9))
    np.add.at(weights, tuple(edges[edges[:, 0] != edges[:, 1]].T), 1)
    norm_weights = (weights + weights.T) / weights.sum() / 2
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=0), norm_weights.sum(axis=0)
    )

    trips_df = make_trips_df(
        spark, *[make_trip(origin=str(a), destination=str(b)) for a, b in edges]
    )
    labels = index_by_station(
        communities.station_communities(trips_df)
    ).community.to_numpy()
    assert (
        modularity_matrix[np.equal.outer(labels, labels)].sum()
        >= greedy_modularity(modularity_matrix) - 1e-12
    )


@pytest.mark.parametrize(
    "algorithm", [pagerank.station_pagerank, paths.ride_times_from_hub]
)
def test_iterations_clean_up_intermediate_checkpoints(spark, algorithm):
    chain = [
        make_trip(origin=a, destination=b, duration_sec=60)
        for a, b in pairwise("ABCDEFGHIJ")
    ]
    scratch_dir = Path(get_shared_root(spark))
    paths_before = set(scratch_dir.glob("*/*"))
    assert algorithm(make_trips_df(spark, *chain * 3)).count() == 10
    assert 0 < len(set(scratch_dir.glob("*/*")) - paths_before) <= 2


def test_long_chain_forms_single_component(spark):
    nodes = [f"{n:03}" for n in range(100)]
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), ("loop", "loop")], list(components.ENDPOINT_COLUMNS)
    )
    expected = [(node, "000", 100) for node in nodes] + [("loop", "loop", 1)]
    assert (
        collect_sorted_rows(connected_components(edges_df, components.ENDPOINT_COLUMNS))
        == expected
    )


@pytest.mark.parametrize(
    "algorithm",
    [
        pagerank.station_pagerank,
        components.route_network_components,
        paths.ride_times_from_hub,
        communities.station_communities,
    ],
)
def test_returns_no_stations_without_valid_trips(spark, algorithm):
    assert algorithm(make_trips_df(spark, make_trip(None))).isEmpty()
