import pytest

from pedalhouse import schemas
from pedalhouse.errors import NoExportsError
from pedalhouse.sources.exports import MAX_LOGGED_FILES, read_exports
from pedalhouse.sources.file_copies import unpack_files
from pedalhouse.sources.manifest import export_manifest, list_exports
from tests.support.builders import frame, write_files
from tests.support.comparing import collect_sorted_rows


def test_manifest_orders_exports_by_period_then_format_then_name(spark, tmp_path):
    expected_order = [
        "z_2023.xls",
        "B_2023-07.csv",
        "a_2023-07.csv",
        "A_2023-07.xlsx",
        "_2024.csv",
    ]
    write_files(
        tmp_path, dict.fromkeys([*expected_order, ".a.csv", "a.CSV", "a.txt"], "")
    )
    write_files(tmp_path / "nested.csv", {"a_2020.csv": "Bike\n1\n"})
    manifest_df = export_manifest(list_exports(spark, str(tmp_path)))
    assert collect_sorted_rows(manifest_df, "load_order", "source_file") == list(
        enumerate(expected_order, start=1)
    )


@pytest.mark.parametrize("folder", ["", "absent"])
def test_list_exports_raises_when_no_exports_found(spark, tmp_path, folder):
    write_files(tmp_path, {"notes.txt": "none yet"})
    with pytest.raises(NoExportsError):
        list_exports(spark, str(tmp_path / folder))


def test_file_names_with_special_characters_are_read_and_preserved(spark, tmp_path):
    names = [
        "_first.csv",
        "at 10:30.csv",
        "a+b %41#?.csv",
        "[x]{y}*.csv",
        "a,b.csv",
        "é.csv",
    ]
    folder = write_files(tmp_path / "in [a] folder", dict.fromkeys(names, "Bike\n1\n"))
    df = read_exports(list_exports(spark, folder)).rows
    assert collect_sorted_rows(df, "source_file", "bike") == [
        (name, "1") for name in sorted(names)
    ]


def test_unpack_files_preserves_content_and_prevents_path_traversal(
    spark, tmp_path, caplog
):
    names = ["a.csv", "a.csv.gz", "../escaped.csv", "..", ""]
    archive = [{"file_name": name, "content": b"\x00\xff"} for name in names]
    unpack_files(frame(spark, archive, schemas.EXPORT_FILES), str(tmp_path / "inbox"))
    written_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written_files == {
        tmp_path / "inbox" / name: b"\x00\xff" for name in names[:2]
    }
    assert "Left out 3 files" in caplog.text


def test_caps_logged_names_but_reports_all_skipped_files(spark, tmp_path):
    names = [f"{i:03}.xls" for i in range(3 * MAX_LOGGED_FILES)]
    exports = read_exports(
        list_exports(spark, write_files(tmp_path, dict.fromkeys(names, "")))
    )
    assert exports.n_skipped == exports.report.count() == len(names)
    assert list(exports.first_skipped) == names[:MAX_LOGGED_FILES]
