"""Test the physical plan properties that determine how queries scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from pedalhouse.cli import discover_queries
from pedalhouse.models import intermediate, marts
from pedalhouse.session import setting
from tests.support.builders import make_trip, make_trips_df

QUERIES = discover_queries()

# Expected (scan, shuffle) counts for the core queries that all other results depend on.
PLAN_BUDGETS = {
    "type_export_rows": (1, 0),
    "dedupe_export_rows": (1, 1),
    "validate_station_feed": (1, 0),
    "stage_trips": (3, 0),
    "station_hours": (1, 1),
    "route_flows": (1, 1),
    "hourly_patterns": (1, 3),
    "popular_routes": (2, 5),
    "station_activity": (1, 4),
}

QUERIES_WITH_JOINS = [
    "stage_trips",
    "station_departures",
    "overlapping_bike_trips",
    "geocode_trips_as_of",
    "suggest_station_matches",
    "station_week_frames",
    "station_idle_spells",
    "approx_frequent_routes",
]


@pytest.fixture
def explain(spark, awkward_dir, capsys):
    def get_plan(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_core_queries_match_scan_and_shuffle_budgets_without_python_udfs(explain, name):
    plan = explain(name)
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == PLAN_BUDGETS[name]
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_queries_do_not_require_broadcast_or_cartesian_joins(spark, explain, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert not re.search("Broadcast|Cartesian", explain(name))


def test_single_day_route_ranking_is_distributed_across_partitions(spark):
    trips_df = make_trips_df(
        spark, *[make_trip(f"{n % 24:02}:00", origin=str(n)) for n in range(240)]
    )
    ranked_df = marts.popular_routes(intermediate.route_flows(trips_df))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        partition_ids = ranked_df.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
    assert len(partition_ids.unique()) == 8


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("station_hour_profile", "formatted")
    assert "IsNotNull(departure)" in re.search("PushedFilters: .*", plan)[0]
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["departure", "return", "departure_station", "return_station"]


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_codegen_methods_stay_below_jit_size_limit(spark, explain, name):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000
