import random
from datetime import datetime

import pytest

from pedalhouse.sources.exports import inspect_exports
from pedalhouse.sources.manifest import list_exports
from pedalhouse.sources.workbook_records import FirstSheet
from tests.support.builders import RawCell, workbook, write_files
from tests.support.comparing import collect_sorted_rows


def read(rows, **options) -> list[list]:
    row_numbers, cells = zip(*FirstSheet(workbook(rows, **options)).rows(), strict=True)
    assert row_numbers == tuple(range(len(cells)))
    return list(cells)


@pytest.mark.parametrize("inline", [False, True])
def test_missing_cells_and_rows_preserve_positions(inline):
    rows = [["a", "b", "c"], ["x & y", None, 3], None, [None, True], [], [""]]
    assert read(rows, inline=inline) == [
        ["a", "b", "c"],
        ["x & y", None, "3"],
        [],
        [None, "true"],
    ]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (datetime(2024, 3, 10, 2, 30, 0, 600_000), "2024-03-10 02:30:01"),
        (RawCell('s="2"', "<v>43101</v>"), "2018-01-01 00:00:00"),
        (RawCell('s="3"', "<v>43101</v>"), "43101"),
        (RawCell('s="1"', "<v>1e30</v>"), "1e30"),
        (RawCell('t="e"', "<v>#DIV/0!</v>"), None),
        (RawCell('t="str"', "<f>A1</f><v>computed</v>"), "computed"),
        (RawCell('t="inlineStr"', "<is><r><t>Mi</t></r><r><t>ll</t></r></is>"), "Mill"),
        ("two_x000D_lines", "two\rlines"),
    ],
)
def test_converts_cell_types_to_text(cell, text):
    assert read([["header"], [cell]]) == [["header"], [text]]


def test_supports_1904_date_system():
    epoch_noon_cell = RawCell('s="1"', "<v>0.5</v>")
    assert read([[epoch_noon_cell]], options='date1904="1"') == [
        ["1904-01-01 12:00:00"]
    ]


def test_empty_sheet_has_empty_header():
    assert read([]) == [[]]


def test_corrupt_workbooks_do_not_fail_job(spark, tmp_path):
    valid_workbook = workbook([["Bike"], [1]])
    rng = random.Random(0)

    # Simulate corruption with random bytes and a ZIP entry mislabelled as bzip2.
    def corrupt_byte(offset: int, value: int) -> bytes:
        return valid_workbook[:offset] + bytes([value]) + valid_workbook[offset + 1 :]

    files = {
        f"{n}.xlsx": corrupt_byte(n, rng.randrange(256))
        for n in range(0, len(valid_workbook), 3)
    }
    files |= {
        "sound.xlsx": valid_workbook,
        "bzip2.xlsx": corrupt_byte(valid_workbook.index(b"PK\x01\x02") + 10, 12),
    }
    report_df = inspect_exports(list_exports(spark, write_files(tmp_path, files)))
    statuses = dict(collect_sorted_rows(report_df, "source_file", "status"))
    assert statuses.keys() == files.keys()
    assert (statuses["sound.xlsx"], statuses["bzip2.xlsx"]) == ("loaded", "skipped")
