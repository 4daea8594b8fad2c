from pedalhouse import schemas
from pedalhouse.ingest import audit
from tests.support.builders import make_export_row, frame
from tests.support.comparing import collect_sorted_rows


def test_quarantine_preserves_raw_cell_values(spark, tmp_path):
    rows = [
        make_export_row("a_2024-01.csv", 1, bike=" 1.0 "),
        make_export_row("z_2024.csv", 9, return_station="NA"),
        make_export_row("z_2024.csv", 10, bike="2"),
    ]
    audit.quarantine_rows(frame(spark, rows, schemas.EXPORT_ROWS), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path)).select(
        "reason", "kept_row_no", "hidden", "cells.bike"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("duplicate", 9, True, " 1.0 "),
        ("no_return_station", None, False, "1"),
    ]


def test_audit_includes_total_row_for_empty_input(spark):
    empty_df = frame(spark, [], schemas.EXPORT_ROWS)
    assert collect_sorted_rows(audit.build_ingest_audit(empty_df)) == [
        (None, 0, 0, 0, 0)
    ]
