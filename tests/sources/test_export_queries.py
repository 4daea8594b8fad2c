"""Compare the queries that read export files against a pure Python reference implementation."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pedalhouse import schemas
from pedalhouse.models.sql import STATION_DEPARTURES
from pedalhouse.plans import queries as plans
from pedalhouse.plans.sql import REPLACE_STATIONS
from pedalhouse.sources import queries
from pedalhouse.streaming.queries import stream_export_ingest
from tests.support import plain_exports
from tests.support.builders import make_arrow_table
from tests.support.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.support.plain_exports import (
    COLUMN_BY_HEADER,
    read_archived_exports,
    is_utf8,
    load_deduplicated_trips,
    typed_row,
)


def test_encoding_detection_uses_entire_file(spark, data_dir):
    expected = [
        (
            export.name,
            "utf-8" if is_utf8(export.content) else "latin-1",
            export.content.startswith(b"\xef\xbb\xbf"),
            sum(not is_utf8(line) for line in export.content.split(b"\n")),
        )
        for export in read_archived_exports(data_dir, "csv")
    ]
    assert_same_rows(queries.detect_export_encodings(spark, data_dir), expected)


def test_csv_cells_are_read_verbatim(spark, data_dir):
    rows = [
        row
        for export in read_archived_exports(data_dir, "csv")
        for row in export.text_rows()
    ]
    result_df = queries.read_csv_exports(spark, data_dir)
    assert result_df.schema.toNullable() == schemas.EXPORT_ROWS
    assert_same_rows(result_df, [row.values() for row in rows])


def test_workbook_cells_are_cast_to_column_types(spark, data_dir):
    rows = [
        row
        for export in read_archived_exports(data_dir, "xlsx")
        for row in export.text_rows()
    ]
    expected = [typed_row(row).values() for row in rows]
    assert_same_rows(queries.read_workbook_exports(spark, data_dir), expected)


def test_read_report_has_status_for_each_file(spark, data_dir):
    expected = [
        (
            export.name,
            (
                "skipped"
                if export.records is None
                else "loaded" if export.records else "empty"
            ),
            len(export.records or []),
            export.records is None,
        )
        for export in read_archived_exports(data_dir)
    ]
    report_df = queries.export_read_report(spark, data_dir)
    assert_same_rows(
        report_df.withColumn("error", report_df["error"].isNotNull()), expected
    )


def test_header_drift_reports_dropped_defaulted_and_merged_columns(spark, data_dir):
    expected = set()
    for export in read_archived_exports(data_dir):
        if export.header is not None:
            column_counts = Counter(map(COLUMN_BY_HEADER.get, export.header))
            findings = [
                ("dropped", header)
                for header in export.header
                if header not in COLUMN_BY_HEADER
            ]
            findings += [
                ("defaulted", name)
                for name in schemas.CORE_COLUMNS
                if not column_counts[name]
            ]
            findings += [
                ("merged", name)
                for name in schemas.CORE_COLUMNS
                if column_counts[name] > 1
            ]
            expected |= {(export.name, *finding) for finding in findings}
    assert_same_rows(queries.header_drift_report(spark, data_dir), expected)


@pytest.mark.parametrize("load", [plans.ingest_trip_exports, stream_export_ingest])
def test_ingest_keeps_first_occurrence_of_each_trip_if_complete(spark, data_dir, load):
    trips_df = load(spark, data_dir)
    assert trips_df.schema == schemas.TRIPS
    assert_same_rows(
        trips_df, [trip.values() for trip in load_deduplicated_trips(data_dir)]
    )


def test_user_rules_apply_before_deduplication(spark, sample_dir, monkeypatch):
    default_parser = plain_exports.as_time
    baseline_trips = load_deduplicated_trips(sample_dir)

    def parse_with_day_first_fallback(cell: str | None):
        day_first_match = re.fullmatch(
            r"\s*(\d\d?)/(\d\d?)(/\d{4} \d\d?:\d\d)\s*", cell or ""
        )
        return default_parser(cell) or (
            day_first_match and default_parser(day_first_match.expand(r"\2/\1\3"))
        )

    monkeypatch.setitem(COLUMN_BY_HEADER, "return stn", "return_station")
    monkeypatch.setattr(plain_exports, "as_time", parse_with_day_first_fallback)
    expected = load_deduplicated_trips(sample_dir)
    assert expected != baseline_trips
    assert_same_rows(
        plans.ingest_with_user_rules(spark, sample_dir), map(dict.values, expected)
    )


def test_end_to_end_pipeline_matches_individual_stages(spark, data_dir, tmp_path):
    trips = make_arrow_table(load_deduplicated_trips(data_dir), schemas.TRIPS)
    pq.write_table(trips, tmp_path / "raw_bike_trips.parquet")
    pq.write_table(run_sql(REPLACE_STATIONS, data_dir), tmp_path / "stations.parquet")
    departures_df = plans.exports_to_departures(spark, data_dir)
    assert_matches_sql(departures_df, STATION_DEPARTURES, str(tmp_path))
