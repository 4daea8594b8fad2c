"""Tests for stream recovery after a batch is written but not yet committed to the checkpoint."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from pedalhouse import schemas
from pedalhouse.sinks.tables import Table
from pedalhouse.streaming import (
    live_counts,
    live_loads,
    live_stations,
    queries,
    running,
    sql,
)
from tests.support.builders import make_trip_load, frame, write_files
from tests.support.comparing import assert_matches_sql, collect_sorted_rows

SQL_BY_QUERY = {
    queries.stream_unique_trips: sql.STREAM_UNIQUE_TRIPS,
    queries.stream_station_departures: sql.STREAM_STATION_DEPARTURES,
    queries.stream_hourly_patterns: sql.STREAM_HOURLY_PATTERNS,
    queries.stream_top_routes: sql.STREAM_TOP_ROUTES,
    queries.stream_bike_positions: sql.STREAM_BIKE_POSITIONS,
    queries.stream_late_trips: sql.STREAM_LATE_TRIPS,
    queries.stream_station_changes: sql.STREAM_STATION_CHANGES,
}


@pytest.fixture(autouse=True)
def crash_after_second_batch(monkeypatch):
    """Crash each streaming query once and restart it, so its second micro-batch is replayed."""
    original_for_each_batch = running.for_each_batch
    original_catch_up = running.catch_up
    crashed_handlers = []

    def for_each_batch_with_crash(stream_df, handler, *args):
        def write_then_crash(batch):
            handler(batch)
            if batch.number == 1 and handler not in crashed_handlers:
                crashed_handlers.append(handler)
                raise RuntimeError("a crash made up for the test")

        return original_for_each_batch(stream_df, write_then_crash, *args)

    def catch_up_with_restart(spark, writers):
        for checkpoint, writer in writers.items():
            try:
                original_catch_up(spark, {checkpoint: writer})
            except StreamingQueryException as error:
                assert "made up for the test" in str(error)
                original_catch_up(spark, {checkpoint: writer})

    for module in (live_counts, live_loads, live_stations):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_crash)
    monkeypatch.setattr(running, "catch_up", catch_up_with_restart)
    yield
    assert crashed_handlers


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_batch_replay_is_idempotent(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


def test_late_trips_are_written_to_side_table_exactly_once(spark, database):
    arrival_times = ["2024-01-02 09:00:00", "2024-01-02 09:00:01", "2024-02-01"]
    trip_loads_df = frame(
        spark,
        [make_trip_load(*args) for args in enumerate(arrival_times)],
        schemas.TRIP_LOADS,
    )
    table_name = f"{database}.late_trips"
    running.replay(
        trip_loads_df, "loaded_at", [partial(live_counts.late_trips, table=table_name)]
    )
    assert collect_sorted_rows(spark.table(table_name), "entry_id") == [(1,), (2,)]


def test_deduplicates_by_file_order_regardless_of_arrival_order(
    spark, tmp_path, database
):
    input_dir = tmp_path / "in box"
    table = Table(spark, f"{database}.trips")
    writer = live_loads.build_export_ingest_writer(
        spark, write_files(input_dir, {}), table.name
    )

    def ingest_file(name: str, destinations: dict[int, str]) -> list[tuple]:
        rows = [
            f"1/{bike}/24 8:00,{bike},Alder,{station}\n"
            for bike, station in destinations.items()
        ]
        header = "Departure,Bike,Departure station,Return station\n"
        write_files(
            input_dir, {name: header + "".join(rows), f"{name}.xls": "unreadable"}
        )
        running.catch_up(spark, {str(tmp_path / "checkpoint"): writer})
        return collect_sorted_rows(table.read(), "bike", "return_station")

    assert ingest_file("t_2022.csv", {1: "B", 2: "B", 3: "", 4: ""}) == [
        (1, "B"),
        (2, "B"),
    ]
    assert ingest_file("t_2021.csv", {1: "A", 2: "", 3: "A"}) == [(1, "A"), (3, "A")]
    assert ingest_file("t_2023.csv", dict.fromkeys(range(1, 6), "C")) == [
        (1, "A"),
        (3, "A"),
        (5, "C"),
    ]
    status_counts_df = spark.table(f"{table.name}_files").groupBy("status").count()
    assert collect_sorted_rows(status_counts_df) == [("loaded", 3), ("skipped", 3)]


def test_files_ignored_by_spark_are_ingested_exactly_once(spark, tmp_path, database):
    input_dir = tmp_path / "inbox"
    table = Table(spark, f"{database}.trips")
    writer = live_loads.build_export_ingest_writer(
        spark, write_files(input_dir, {}), table.name
    )
    csv_template = (
        "Departure,Bike,Departure station,Return station\n1/1/24 8:00,{},Alder,Birch"
    )
    name_batches = [
        ["notes.txt"],
        ["_1.csv", "_SUCCESS", "more.txt"],
        ["12:00.csv"],
        ["_3.csv"],
    ]
    file_batches = [
        dict.fromkeys(names, csv_template.format(bike))
        for bike, names in enumerate(name_batches)
    ]
    for files in [*file_batches, {"empty.csv": ""}, {}]:
        write_files(input_dir, files)
        running.catch_up(spark, {str(tmp_path / "checkpoint"): writer})
    names = ["_1.csv", "12:00.csv", "_3.csv"]
    assert collect_sorted_rows(table.read(), "bike", "source_file") == list(
        enumerate(names, start=1)
    )
    file_statuses = collect_sorted_rows(
        spark.table(f"{table.name}_files"), "batch_id", "source_file", "status"
    )
    expected = [(name, "loaded") for name in names] + [("empty.csv", "skipped")]
    assert [row[1:] for row in file_statuses] == expected
    assert len({row[0] for row in file_statuses}) == len(expected)


@pytest.mark.parametrize(("compact_every", "log"), [(1, [(2,)] * 3), (50, [(0,)] * 4)])
def test_log_compaction_preserves_bike_positions(spark, database, compact_every, log):
    """A compacted log holds both bikes and the last change; otherwise all changes, one replayed."""
    trip_loads = [
        make_trip_load(1, "10:00", "08:00", destination="Birch"),
        make_trip_load(2, "11:00", "08:00", destination="Cedar", bike=2),
        make_trip_load(3, "12:00", "09:00", destination="Dell"),
    ]
    table_name = f"{database}.positions"
    job = partial(
        live_counts.bike_positions, table=table_name, compact_every=compact_every
    )
    running.replay(frame(spark, trip_loads, schemas.TRIP_LOADS), "loaded_at", [job])
    actual = collect_sorted_rows(
        spark.table(table_name), "bike", "station", "n_entries"
    )
    assert actual == [(1, "Dell", 2), (2, "Cedar", 1)]
    assert collect_sorted_rows(spark.table(f"{table_name}_log"), "generation") == log
