from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from pedalhouse.analytics import queries, sql
from pedalhouse.analytics.rebalancing import solve_min_cost_flow, plan_rebalancing_moves
from pedalhouse.models.sql import STATION_LOCATIONS
from tests.support.builders import make_stations_df, make_trip, make_trips_df
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supply, demand = (rng.integers(1, 3, rng.integers(1, 5)) for _ in range(2))
    cost = rng.integers(0, 9, (len(supply), len(demand))).astype(float)
    flows = solve_min_cost_flow(supply, demand, cost)
    assert flows.min() >= 0 and flows.sum() == min(supply.sum(), demand.sum())
    assert all(flows.sum(axis=1) <= supply) and all(flows.sum(axis=0) <= demand)

    unit_costs = cost.repeat(supply, axis=0).repeat(demand, axis=1)
    unit_costs = unit_costs.T if supply.sum() > demand.sum() else unit_costs
    assignments = np.array(
        list(permutations(range(unit_costs.shape[1]), len(unit_costs)))
    )
    assert (flows * cost).sum() == unit_costs[
        np.arange(len(unit_costs)), assignments
    ].sum(axis=1).min()


def test_plan_minimizes_total_distance_instead_of_matching_greedily(spark):
    longitudes = {"A": 0, "B": 2, "C": 3, "D": 5}
    stations = make_stations_df(
        spark, *[(name, longitude, 0) for name, longitude in longitudes.items()]
    )
    trips = [
        make_trip(origin="B", destination="A"),
        make_trip(origin="D", destination="C"),
    ]
    trips += [
        make_trip(origin="Nowhere", destination="Elsewhere"),
        make_trip("2024-01-02", None, "A"),
    ]
    day = date(2024, 1, 1)
    two_degrees_m = np.radians(2) * 6_371_000
    assert_same_rows(
        plan_rebalancing_moves(make_trips_df(spark, *trips), stations),
        [(day, "A", "B", 1, two_degrees_m), (day, "C", "D", 1, two_degrees_m)],
    )


def test_plan_maximizes_bikes_moved_per_day(spark, data_dir):
    imbalance_sql = f"""
        SELECT day, station, net_flow FROM ({sql.STATION_DAILY_IMBALANCE})
        JOIN ({STATION_LOCATIONS}) USING (station)
    """
    balance = Counter(
        {
            (day, name): net
            for day, name, net in collect_sorted_rows(run_sql(imbalance_sql, data_dir))
        }
    )
    for day, source, target, bikes, _ in collect_sorted_rows(
        queries.plan_rebalancing_moves(spark, data_dir)
    ):
        balance.update({(day, source): -bikes, (day, target): bikes})
        assert balance[day, target] <= 0 <= balance[day, source] and bikes > 0
    surplus_days, deficit_days = (
        {day for day, _ in residual} for residual in (+balance, -balance)
    )
    assert not surplus_days & deficit_days
