"""Parse Excel workbooks into numbered records of string cells.

A workbook is a non-splittable zip archive, but a sheet has at most about a million rows.
Workbooks are distributed across Spark tasks, which only parse the XML. Header matching and
type casting happen downstream, using the same expressions as for CSV files.
"""

import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache, partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pedalhouse.sources.manifest import ExportFiles
from pedalhouse.task_files import open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits and built-in date formats of the Office Open XML standard (ECMA-376).
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "block": pa.int64(),
        "place": pa.int32(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

Cells = list[str | None]


def read_workbook_records(files: ExportFiles) -> DataFrame:
    """Read each workbook's first sheet as one block, using the ``read_csv_records`` schema.

    A corrupt workbook produces a row with an ``error``, possibly after some parsed records.
    """
    files = files.of_format("xlsx")
    return files.dealt(files.listing.select("source_file")).mapInArrow(
        partial(_parse_workbooks, files.folder),
        "source_file string, block long, place int, cells array<string>, error string",
    )


def _parse_workbooks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_names = (
        name for batch in batches for name in batch["source_file"].to_pylist()
    )
    records = (
        record for name in file_names for record in _read_sheet_records(folder, name)
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_RECORD_SCHEMA)


def _read_sheet_records(folder: str, file_name: str) -> Iterator[tuple]:
    with open_file(f"{folder}/{file_name}") as file:
        content = file.read()
    try:
        for row_no, cells in FirstSheet(content).rows():
            yield file_name, 0, row_no, cells, None
    except MemoryError:
        raise
    except Exception as error:
        # The file is already in memory, so any zip, XML, lookup or OS error indicates corruption.
        yield file_name, 0, None, None, f"broken workbook: {error!r}"


class FirstSheet:
    """Reader for the first sheet in workbook order, returning cell values as strings."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        book_path = self._links("")["officeDocument"]
        book = self._xml(book_path)
        rels = self._links(book_path)
        self._namespace = book.tag.removesuffix("workbook")

        sheet = book.find("{*}sheets/{*}sheet")
        (rel_id,) = [value for key, value in sheet.items() if key.endswith("}id")]
        self._sheet_path = rels[rel_id]

        strings = self._xml(rels["sharedStrings"]) if "sharedStrings" in rels else ()
        self._shared_strings = [self._rich_text(item) for item in strings]
        self._date_styles = (
            _date_styles(self._xml(rels["styles"])) if "styles" in rels else ()
        )
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self) -> Iterator[tuple[int, Cells]]:
        """Yield zero-indexed rows through the last non-empty one, always including row 0."""
        next_row_no = 0
        for row_no, cells in self._filled_rows():
            if not next_row_no <= row_no < MAX_ROWS:
                raise ValueError(f"row {row_no + 1} is out of place")
            yield from (
                (blank_row_no, []) for blank_row_no in range(next_row_no, row_no)
            )
            yield row_no, cells
            next_row_no = row_no + 1
        if next_row_no == 0:
            yield 0, []

    def _filled_rows(self) -> Iterator[tuple[int, Cells]]:
        row_tag, value_tag, inline_tag = (
            self._namespace + tag for tag in ("row", "v", "is")
        )
        get_column_index = cache(_column_index)
        sheet_row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(self._sheet_path)):
            if row.tag != row_tag:
                continue
            sheet_row_no = int(row.get("r", sheet_row_no + 1))
            cells, column = [], -1
            for cell in row:
                address = cell.get("r")
                column = (
                    get_column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                inline = cell.find(inline_tag)
                value = (
                    cell.findtext(value_tag)
                    if inline is None
                    else self._rich_text(inline)
                )
                text = self._text(cell, value) if value else ""
                if text != "":
                    cells += [None] * (column + 1 - len(cells))
                    cells[column] = text
            row.clear()
            if cells:
                yield sheet_row_no - 1, cells

    def _text(self, cell: ElementTree.Element, value: str) -> str | None:
        match cell.get("t", "n"):
            case "n" if cell.get("s", "0") in self._date_styles:
                return self._time(value)
            case "s":
                return self._shared_strings[int(value)]
            case "b":
                return "true" if value in ("1", "true") else "false"
            case "e":
                return None
            case _:
                return value

    def _time(self, serial: str) -> str:
        """Format an Excel serial date as ISO to the nearest second; return invalid values as is."""
        try:
            return str(
                self._day_zero
                + timedelta(seconds=math.floor(float(serial) * 86_400 + 0.5))
            )
        except (OverflowError, ValueError):
            return serial

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Return the text of a string item and its rich text runs, excluding phonetic hints."""
        parts = [item, *item.findall(self._namespace + "r")]
        text = "".join([part.findtext(self._namespace + "t", "") for part in parts])
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _links(self, path: str) -> dict[str, str]:
        """Return the relationship targets of the part at ``path``, keyed by both ID and type."""
        folder, name = posixpath.split(path)
        rels = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target[1:]
        return rels


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(BUILT_IN_DATE_FORMATS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode")).lower()
        is_date[int(num_fmt.get("numFmtId"))] = any(
            letter in placeholders for letter in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _column_index(letters: str) -> int:
    """Convert Excel column letters to a zero-based index: ``A`` is 0 and ``AA`` is 26."""
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_no <= MAX_COLUMNS:
        raise ValueError(f"there is no column {letters}")
    return column_no - 1
