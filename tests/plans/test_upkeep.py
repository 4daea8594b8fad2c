"""Tests for the reports, side tables and idempotency of the table maintenance jobs."""

import pytest

from pedalhouse import schemas
from pedalhouse.errors import NoUsableSnapshotError
from pedalhouse.plans import station_load, trip_upkeep
from pedalhouse.plans.station_counts import StationCounts
from pedalhouse.plans.trip_upkeep import MergeReport
from pedalhouse.sinks.trip_table import TripTable
from tests.support.builders import (
    at,
    make_trip_load,
    make_feed_body,
    frame,
    make_snapshot,
    make_trip,
)
from tests.support.comparing import collect_sorted_rows

TRIP_LOADS = [
    make_trip_load(4, "10:00", bike=None, membership_type="corrected"),
    make_trip_load(3, "10:00", bike=2, membership_type="second"),
    make_trip_load(2, "10:00", bike=2, membership_type="first"),
    make_trip_load(1, "2024-02-01", bike=3, destination=None),
]


@pytest.fixture
def entries(spark):
    return frame(spark, TRIP_LOADS, schemas.TRIP_LOADS)


@pytest.fixture
def trips(spark, database) -> TripTable:
    table = TripTable(spark, f"{database}.trips")
    table.append(frame(spark, [make_trip(bike=None, membership_type="stored")] * 2))
    return table


def make_feed_df(spark, *snapshots: dict):
    return frame(spark, snapshots, schemas.STATION_FEED)


def test_appends_one_load_per_arrival_month(entries, trips):
    assert trip_upkeep.append_monthly_loads(entries, trips) == {202401: 3, 202402: 1}


@pytest.mark.parametrize(
    "job", [trip_upkeep.append_monthly_loads, trip_upkeep.upsert_corrections]
)
def test_adds_loaded_at_column_for_empty_input(entries, trips, job):
    job(entries.limit(0), trips)
    assert collect_sorted_rows(trips.read(), "loaded_at") == [(None,), (None,)]


def test_merge_inserts_first_occurrences_and_is_idempotent(spark, entries, trips):
    assert trip_upkeep.merge_new_trips(entries, trips) == MergeReport(
        1, 0, ignored=2, rejected=1
    )
    assert trip_upkeep.merge_new_trips(entries, trips) == MergeReport(
        0, 0, ignored=3, rejected=1
    )
    assert collect_sorted_rows(trips.read(), "membership_type") == [
        ("first",),
        ("stored",),
        ("stored",),
    ]
    quarantine_df = spark.table(f"{trips.name}_quarantine")
    assert collect_sorted_rows(quarantine_df, "entry_id", "reason") == [
        (1, "no_return_station")
    ]


def test_upsert_keeps_latest_versions_and_is_idempotent(entries, trips):
    assert trip_upkeep.upsert_corrections(entries, trips) == MergeReport(
        1, 1, 1, rejected=1
    )
    assert trip_upkeep.upsert_corrections(entries, trips) == MergeReport(
        0, 2, 1, rejected=1
    )
    assert collect_sorted_rows(trips.read(), "membership_type") == [
        ("corrected",),
        ("second",),
    ]


def test_replace_files_does_not_rewrite_other_partitions(spark, database):
    table = TripTable(spark, f"{database}.trips", layout="file")
    table.append(frame(spark, [make_trip(source_file="other.csv")]))
    original_files = set(table.read().inputFiles())
    for bike in (7, 8):
        table.replace_files(
            frame(spark, [make_trip(bike=bike, source_file="again.csv")])
        )
    assert original_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(), "bike") == [(1,), (8,)]


def test_repair_deduplicates_table_in_place(spark, trips):
    trip_upkeep.repair_double_loads(trips.read(), trips)
    assert trips.read().count() == 1
    assert collect_sorted_rows(spark.table(f"{trips.name}_removed")) == [
        ("trips_2024-01.csv", 1)
    ]


def test_replayed_trip_batch_is_counted_once(spark, database):
    counts = StationCounts(spark, f"{database}.counts")
    batches = {
        1: [make_trip(duration_sec=100)],
        2: [make_trip(duration_sec=400), make_trip(returns=None)],
    }
    for batch_id in (1, 2, 1):
        counts.add(frame(spark, batches[batch_id]), batch_id)
    assert collect_sorted_rows(counts.read()) == [
        ("Alder", at("08:00"), 3, 0, 3, 250, 0),
        ("Birch", at("08:00"), 0, 2, 2, None, 0),
    ]


def test_rejected_snapshots_are_reported_and_not_loaded(spark, database):
    valid_body = make_feed_body(("A", 1, 2), ("A", 1, 2))
    invalid_body = make_feed_body(("B", 1, 2), ("C", 1))
    snapshots = [
        make_snapshot(1, "08:00", valid_body),
        make_snapshot(2, "09:00", invalid_body),
    ]
    report = station_load.append_stations(
        make_feed_df(spark, *snapshots), f"{database}.stations"
    )
    assert report == station_load.StationLoadReport(
        2, snapshots=1, refused={"bad_station": 1}
    )


def test_replace_stations_uses_last_valid_snapshot_or_preserves_table(spark, database):
    table_name = f"{database}.stations"
    failed_snapshots = [
        make_snapshot(n, "09:00", None, 503)
        for n in range(2 * station_load.RECENT_SNAPSHOTS)
    ]
    valid_snapshot = make_snapshot(-1, "08:00", make_feed_body(("A", 1, 2)))
    assert (
        station_load.replace_stations(
            make_feed_df(spark, valid_snapshot, *failed_snapshots), table_name
        )
        == 1
    )
    with pytest.raises(NoUsableSnapshotError):
        station_load.replace_stations(
            make_feed_df(spark, *failed_snapshots), table_name
        )
    assert collect_sorted_rows(spark.table(table_name)) == [("A", 1, 2)]


def test_older_snapshot_does_not_overwrite_newer_coordinates(spark, database):
    table_name = f"{database}.stations"
    station_load.upsert_stations(
        make_feed_df(spark, make_snapshot(1, "09:00", make_feed_body(("A", 3, 4)))),
        table_name,
    )
    older_snapshot = make_snapshot(2, "08:00", make_feed_body(("A", 1, 2), ("B", 5, 6)))
    assert collect_sorted_rows(
        station_load.upsert_stations(make_feed_df(spark, older_snapshot), table_name)
    ) == [
        ("A", 3, 4, at("09:00"), "kept"),
        ("B", 5, 6, at("08:00"), "inserted"),
    ]
