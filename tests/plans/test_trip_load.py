import pytest

from pedalhouse import schemas
from pedalhouse.errors import FractionalValueError, NoExportsError
from pedalhouse.plans.trip_load import load_trip_exports, resumable_load
from pedalhouse.sinks.staging import Staging
from pedalhouse.sinks.trip_table import TripTable
from tests.support.builders import at, make_export_row, frame, make_trip, write_files
from tests.support.comparing import collect_sorted_rows

HEADER = "Departure,Bike,Departure station,Return station\n"


@pytest.fixture
def table(database) -> str:
    return f"{database}.trips"


def test_load_fails_when_exports_have_no_rows(spark, tmp_path, table):
    export_dir = write_files(tmp_path, {"header.csv": HEADER, "empty.csv": ""})
    with pytest.raises(NoExportsError, match="gives any rows"):
        load_trip_exports(spark, export_dir, table)


def test_strict_load_reports_fractional_value_and_appends_nothing(
    spark, tmp_path, table
):
    export_dir = write_files(
        tmp_path, {"a.csv": f"{HEADER}1/1/24 8:00,1,A,B\n1/1/24 8:00,2.5,A,B"}
    )
    with pytest.raises(FractionalValueError, match=r"a.csv, row 2: bike .* '2.5'"):
        load_trip_exports(spark, export_dir, table, strict=True)
    assert not spark.catalog.tableExists(table)


def test_reload_replaces_rows_by_source_file_and_sets_loaded_at(spark, tmp_path, table):
    existing_trips = [
        make_trip("2023-05-01", bike=1, source_file="a.csv"),
        make_trip(bike=2, source_file="b.csv"),
    ]
    TripTable(spark, table).append(frame(spark, existing_trips))
    export_dir = write_files(tmp_path, {"a.csv": f"{HEADER}1/1/24 8:00,3,A,B"})
    load_trip_exports(
        spark, export_dir, table, replace_files=True, loaded_at=at("12:00")
    )
    assert collect_sorted_rows(spark.table(table), "bike", "loaded_at") == [
        (2, None),
        (3, at("12:00")),
    ]


def test_resumed_load_is_idempotent_and_reads_exports_once(spark, tmp_path, table):
    rows = [
        make_export_row("a.csv", n, departure=f"{n % 3 + 1}/1/24 {n}:00")
        for n in range(1, 10)
    ]
    read_calls = []

    def read_rows():
        read_calls.append("read")
        return frame(spark, rows, schemas.EXPORT_ROWS)

    # Simulate a truncated file left by a run killed during staging.
    write_files(tmp_path / "staged_trips", {"part-0.parquet": "cut short"})
    staging = Staging(spark, str(tmp_path), "trips")
    assert next(resumable_load(read_rows, staging, table)).startswith("staged")

    # Simulate a partial write left by a run killed during an append.
    TripTable(spark, table).append(
        staging.read().filter("row_no < 3").select(*schemas.TRIP_COLUMNS)
    )
    for missing_count in (7, 0):
        messages = list(resumable_load(read_rows, staging, table, commits=1))
        assert messages == [f"appended {missing_count} trips to {table}"]
    assert collect_sorted_rows(spark.table(table), "departure") == collect_sorted_rows(
        staging.read(), "departure"
    )
    assert read_calls == ["read"]
