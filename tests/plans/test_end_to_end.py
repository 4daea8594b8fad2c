"""Test the pipeline from source files to marts on a small dataset with hand-computed results."""

import pytest

from pedalhouse import schemas
from pedalhouse.errors import NoUsableSnapshotError
from pedalhouse.plans.end_to_end import load_and_publish
from pedalhouse.plans.model_build import Sources, publish_marts
from pedalhouse.sinks.tables import create_unique_database
from tests.support import small_system
from tests.support.builders import at, frame, make_snapshot, write_files
from tests.support.comparing import collect_sorted_rows

EIGHT = at("2017-12-31 08:00")
NINE = at("2017-12-31 09:00")
LATE = at("2018-01-01 23:00")


def make_feed_df(spark, http_status: int = 200):
    response = make_snapshot(1, "08:00", small_system.FEED, http_status)
    return frame(spark, [response], schemas.STATION_FEED)


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("exports"), small_system.EXPORTS)


@pytest.fixture(scope="module")
def sources(spark) -> Sources:
    return Sources(
        create_unique_database(spark, "small_system"), trips="rides", stations="docks"
    )


@pytest.fixture(scope="module", autouse=True)
def report(spark, exports, sources):
    report = load_and_publish(exports, make_feed_df(spark), sources)
    publish_marts(spark.table(sources.trip_table), sources.database)
    return report


def test_load_report_accounts_for_all_rows_and_files(report):
    assert (report.rows_read, report.duplicates, report.incomplete, report.loaded) == (
        8,
        2,
        2,
        4,
    )
    assert report.null_counts["departure_temperature_c"] == 3
    assert report.null_counts["electric_bike"] == 0
    assert list(report.skipped_files) == ["trips_2016.xls"]


def test_deduplication_selects_first_occurrence_even_if_incomplete(spark, sources):
    assert collect_sorted_rows(
        spark.table(sources.trip_table), "bike", "covered_distance_m"
    ) == [
        (1, 1000),
        (2, 3000),
        (4, None),
        (5, 2000),
    ]


def test_departures_are_aggregated_by_station_and_hour(spark):
    new_years_eve = at("2017-12-31 00:00")
    new_years_day = at("2018-01-01 00:00")
    assert collect_sorted_rows(spark.sql("SELECT * FROM int_departures")) == [
        (
            "Alder",
            -123.125,
            49.25,
            EIGHT,
            new_years_eve,
            8,
            0,
            12,
            2017,
            2,
            900,
            2000,
            0,
        ),
        (
            "Alder",
            -123.125,
            49.25,
            LATE,
            new_years_day,
            23,
            1,
            1,
            2018,
            1,
            900,
            2000,
            1,
        ),
        (
            "Birch",
            -123.0625,
            49.28125,
            EIGHT,
            new_years_eve,
            8,
            0,
            12,
            2017,
            1,
            600,
            None,
            1,
        ),
    ]


def test_arrivals_retain_null_coordinates_and_hours(spark):
    arrivals_df = spark.table("int_arrivals")
    assert collect_sorted_rows(
        arrivals_df, "station", "arrival_latitude", "arrived_hour", "arrivals"
    ) == [
        ("Alder", 49.25, EIGHT, 1),
        ("Birch", 49.28125, EIGHT, 1),
        ("Birch", 49.28125, None, 1),
        ("Café", None, NINE, 1),
    ]


def test_system_averages_are_computed_from_station_averages(spark, sources):
    mart_df = spark.table(f"{sources.database}.hourly_patterns")
    metric_columns = (
        "total_activity",
        "avg_duration_sec",
        "active_stations",
        "electric_pct",
    )
    assert collect_sorted_rows(mart_df, "departed_hour", *metric_columns) == [
        (EIGHT, 5, 750, 2, 33.33),
        (NINE, 1, None, 1, None),
        (LATE, 1, 900, 1, 100),
    ]


def test_routes_ignore_direction(spark, sources):
    mart_df = spark.table(f"{sources.database}.popular_routes")
    assert collect_sorted_rows(
        mart_df, "departed_hour", "route_key", "trip_count", "hourly_rank"
    ) == [
        (EIGHT, "Alder <-> Birch", 2, 1),
        (EIGHT, "Alder <-> Café", 1, 2),
        (LATE, "Alder <-> Birch", 1, 1),
    ]


def test_station_peak_hours_and_rolling_averages(spark, sources):
    mart_df = spark.table(f"{sources.database}.station_activity")
    avg_columns = ("rolling_7d_avg_activity", "rolling_30d_avg_activity")
    assert collect_sorted_rows(
        mart_df, "activity_hour", "station", "total_activity", "peak_hour", *avg_columns
    ) == [
        (EIGHT, "Alder", 3, 8, 3, 3),
        (EIGHT, "Birch", 2, 8, 2, 2),
        (NINE, "Café", 1, 9, 1, 1),
        (LATE, "Alder", 1, 8, 1, 2),
    ]


def test_unusable_feed_aborts_run_before_loading_trips(spark, exports, database):
    with pytest.raises(NoUsableSnapshotError):
        load_and_publish(exports, make_feed_df(spark, 500), Sources(database))
    assert not spark.catalog.tableExists(Sources(database).trip_table)
