import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pedalhouse.errors import ModelBuildError
from pedalhouse.functions.times import timestamp_ntz_lit
from pedalhouse.models import queries as models
from pedalhouse.models import sql as models_sql
from pedalhouse.models.marts import MART_SORT_COLUMNS
from pedalhouse.plans import model_build
from pedalhouse.plans.model_build import Sources
from pedalhouse.session import setting
from pedalhouse.sinks import tables
from pedalhouse.sinks.tables import Table
from pedalhouse.sinks.trip_table import TripTable
from pedalhouse.sources.datasets import read_dataset
from pedalhouse.storage import get_shared_root
from tests.support.builders import at, frame, make_stations_df, make_trip
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


def test_build_aborts_when_layer_fails_twice(spark, database, caplog):
    with pytest.raises(ModelBuildError, match="staging layer failed twice"):
        model_build.publish_views(spark, Sources(database), ["intermediate", "staging"])
    assert caplog.text.count("will be tried again") == 1


def test_retry_publishes_layer_after_transient_failure(spark, monkeypatch):
    sources = Sources(trips="early_trips", stations="late_stations")
    frame(spark, [make_trip()]).createOrReplaceTempView(sources.trips)
    stations_df = make_stations_df(spark, *[("Alder", 1, 2), ("Birch", 3, 4)] * 2)
    monkeypatch.setattr(
        model_build, "sleep", lambda _: stations_df.createTempView(sources.stations)
    )
    model_build.publish_views(spark, sources)

    # Duplicate station rows fan out both the departure and return joins (2 x 2 rows).
    assert spark.table("stg_bike_trips").count() == 4
    assert collect_sorted_rows(spark.table("int_departures"), "departures") == [(4,)]


def publish_over_stored_tables(spark, database: str, layout: str) -> None:
    sources = Sources(database)
    trips_df = frame(
        spark,
        [make_trip("2023-01-05"), make_trip("2024-01-05"), make_trip("2024-02-05")],
    )
    timestamped_df = trips_df.withColumn("loaded_at", timestamp_ntz_lit(at("12:00")))
    TripTable(spark, sources.trip_table, layout).append(timestamped_df)
    Table(spark, sources.station_table).append(make_stations_df(spark, ("Alder", 1, 2)))
    model_build.publish_views(spark, sources, database=database)


@pytest.mark.parametrize("layout", ["month", "file"])
def test_staging_view_schema_is_independent_of_storage_layout(spark, database, layout):
    for _ in range(2):
        publish_over_stored_tables(spark, database, layout)
    columns = spark.newSession().table(f"{database}.stg_bike_trips").columns
    assert len(columns) == 30 and columns[25:27] == [
        "source_file",
        "departure_longitude",
    ]


@pytest.mark.parametrize("view", ["stg_bike_trips", "int_departures"])
def test_year_and_month_filter_prunes_partitions(spark, database, view, capsys):
    publish_over_stored_tables(spark, database, "month")
    month_df = spark.table(f"{database}.{view}").filter(
        "departure_year = 2024 AND departure_month = 1"
    )
    month_df.explain("formatted")
    partition_filters = re.search("PartitionFilters: .*", capsys.readouterr().out)[0]
    assert "= 2024" in partition_filters and "% 100) = 1" in partition_filters
    assert collect_sorted_rows(month_df, "departed_date") == [(at("2024-01-05"),)]


def test_rejects_unknown_layers(spark):
    with pytest.raises(ValueError, match="marts"):
        model_build.publish_views(spark, Sources(), ["marts"])


def test_rebuild_fully_overwrites_existing_marts(spark, database):
    for day in ("2023-05-01", "2024-01-01"):
        row_counts = model_build.publish_marts(
            frame(spark, [make_trip(day, day)]), database
        )
    assert row_counts == {
        "hourly_patterns": 1,
        "popular_routes": 1,
        "station_activity": 2,
    }
    summary_df = model_build.reconcile_marts(spark, database)
    assert collect_sorted_rows(summary_df, "mart", "year", "trips") == [
        (mart, 2024, 1) for mart in MART_SORT_COLUMNS
    ]


def test_routes_are_ranked_and_written_with_one_shuffle_excluding_route_key(
    spark, database, awkward_dir, monkeypatch
):
    original_write_counted = tables.write_counted
    plans = []

    def capture_plan_and_write(rows, write):
        if "hourly_rank" in rows.columns:
            plans.append(
                spark.sql("EXPLAIN SELECT * FROM {rows}", rows=rows).first()[0]
            )
        return original_write_counted(rows, write)

    monkeypatch.setattr(tables, "write_counted", capture_plan_and_write)
    model_build.publish_marts(
        read_dataset(spark, awkward_dir, "raw_bike_trips"), database
    )
    (plan,) = plans
    assert plan.count(" Exchange ") == 1
    assert "route_key" not in plan.partition(" Exchange ")[2]


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_stored_routes_match_reference_sql_and_files_are_sorted(
    spark, database, awkward_dir, broadcast_bytes
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        model_build.publish_marts(
            read_dataset(spark, awkward_dir, "raw_bike_trips"), database
        )
    routes_df = spark.table(f"{database}.popular_routes")
    columns = models.popular_routes(spark, awkward_dir).columns
    assert_matches_sql(
        routes_df.select(*columns), models_sql.POPULAR_ROUTES, awkward_dir
    )
    sort_columns = list(MART_SORT_COLUMNS["popular_routes"])
    for file in routes_df.inputFiles():
        sort_keys = pq.read_table(file, columns=sort_columns)
        assert sort_keys.equals(
            sort_keys.sort_by([(key, "ascending") for key in sort_columns])
        )


def test_build_without_valid_trips_writes_empty_marts_and_cleans_up_scratch_files(
    spark, database
):
    scratch_dir = Path(get_shared_root(spark), "pedalhouse")
    paths_before = set(scratch_dir.iterdir())
    row_counts = model_build.publish_marts(
        frame(spark, [make_trip(None), make_trip(origin=None)]), database
    )
    assert row_counts == dict.fromkeys(MART_SORT_COLUMNS, 0)
    assert model_build.reconcile_marts(spark, database).isEmpty()
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize("mart", MART_SORT_COLUMNS)
def test_mart_queries_return_sorted_rows(spark, sample_dir, mart):
    sort_keys = (
        getattr(models, mart)(spark, sample_dir)
        .toArrow()
        .select(list(MART_SORT_COLUMNS[mart]))
    )
    assert sort_keys.equals(
        sort_keys.sort_by([(key, "ascending") for key in MART_SORT_COLUMNS[mart]])
    )
