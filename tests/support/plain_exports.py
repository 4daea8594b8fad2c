"""Sequential Python reference implementation of the trip load, independent of the Spark logic."""

import codecs
import csv
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq

from pedalhouse.functions.cells import MISSING_TOKENS, WHITE_SPACE
from pedalhouse.schemas import CORE_COLUMNS, REQUIRED_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from pedalhouse.sources.headers import HEADER_ALIASES

COLUMN_BY_HEADER = {name: name for name in CORE_COLUMNS} | {
    alias: name for name, aliases in HEADER_ALIASES.items() for alias in aliases
}


@dataclass
class Export:
    """A parsed export file; ``header`` and ``records`` are None if the file is unreadable."""

    name: str
    content: bytes
    header: list[str] | None
    records: list[list[str | None]] | None

    def text_rows(self) -> list[dict]:
        columns = [COLUMN_BY_HEADER.get(header) for header in self.header or []]
        rows = []
        for row_no, cells in enumerate(self.records or [], start=1):
            row = {"source_file": self.name, "row_no": row_no} | dict.fromkeys(
                CORE_COLUMNS
            )
            for column, cell in zip(columns, cells, strict=False):
                if column and row[column] is None and cell not in MISSING_TOKENS:
                    row[column] = cell
            if "electric_bike" not in columns:
                row["electric_bike"] = "false"
            rows.append(row)
        return rows


def read_export(name: str, content: bytes) -> Export:
    parser = {"csv": csv_table, "xlsx": sheet_table}.get(
        name.rpartition(".")[2], lambda _: None
    )
    table = parser(content)
    if not table:
        return Export(name, content, None, None)
    header = [(cell or "").strip(WHITE_SPACE).lower() for cell in table[0]]
    return Export(name, content, header, table[1:])


def read_archived_exports(data_dir: str, *formats: str) -> list[Export]:
    """Parse the files in the ``export_files`` table and return them in load order."""
    formats = formats or ("csv", "xlsx", "xls")
    exports = []
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        stem, _, extension = file["file_name"].rpartition(".")
        if extension in formats and not file["file_name"].startswith("."):
            sort_key = (
                stem.split("_")[-1],
                formats.index(extension),
                file["file_name"],
            )
            exports.append((sort_key, read_export(file["file_name"], file["content"])))
    return [export for _, export in sorted(exports)]


def load_deduplicated_trips(data_dir: str) -> list[dict]:
    """Keep the first archived record per trip key, then drop records missing required values."""
    first_row_by_key = {}
    for export in read_archived_exports(data_dir):
        for row in map(typed_row, export.text_rows()):
            first_row_by_key.setdefault(tuple(row[name] for name in TRIP_KEY), row)
    return [
        {name: row[name] for name in TRIP_COLUMNS}
        for row in first_row_by_key.values()
        if all(row[name] is not None for name in REQUIRED_COLUMNS)
    ]


def is_utf8(content: bytes) -> bool:
    return content.decode(errors="ignore").encode() == content


def csv_table(content: bytes) -> list[list[str]] | None:
    text = content.removeprefix(codecs.BOM_UTF8).decode(
        "utf-8" if is_utf8(content) else "latin-1"
    )
    lines = list(io.StringIO(f"{text}\nthe end\n", newline=""))
    reader = csv.reader(lines)
    records = [cells for cells in reader if lines[reader.line_num - 1].strip(" \t\r\n")]
    quotes_are_closed = records.pop() == ["the end"]
    if quotes_are_closed and all(len(cells) <= len(records[0]) for cells in records):
        return records
    return None


def sheet_table(content: bytes) -> list[list[str | None]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _read_first_sheet(archive)
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return None


def _read_first_sheet(archive: zipfile.ZipFile) -> list[list[str | None]]:
    def find_elements(part: str, xpath: str) -> list[ElementTree.Element]:
        return ElementTree.fromstring(archive.read(f"xl/{part}")).findall(xpath)

    def extract_text(element: ElementTree.Element) -> str:
        return "".join(run.text or "" for run in element.findall(".//{*}t"))

    first_sheet_attrs = find_elements("workbook.xml", ".//{*}sheet")[0].attrib.values()
    (sheet_rel,) = [
        rel
        for rel in find_elements("_rels/workbook.xml.rels", "*")
        if rel.get("Id") in first_sheet_attrs
    ]
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        list(map(extract_text, find_elements("sharedStrings.xml", "*")))
        if has_shared_strings
        else []
    )
    format_codes = {
        f.get("numFmtId"): f.get("formatCode")
        for f in find_elements("styles.xml", ".//{*}numFmt")
    }
    format_ids = [
        style.get("numFmtId", "0")
        for style in find_elements("styles.xml", "{*}cellXfs/*")
    ]
    is_date_style = [
        14 <= int(format_id) <= 22 or "yy" in format_codes.get(format_id, "")
        for format_id in format_ids
    ]

    grid = {}
    for cell in find_elements(sheet_rel.get("Target").removeprefix("/xl/"), ".//{*}c"):
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v") or extract_text(cell)
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type == "b":
            value = str(value == "1").lower()
        elif cell_type == "n" and value and is_date_style[int(cell.get("s", 0))]:
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        if value:
            address = cell.get("r")
            grid[int(address[1:]), ord(address[0]) - ord("A")] = (
                None if cell_type == "e" else value
            )
    width = max(column for row, column in grid if row == 1) + 1
    return [
        [grid.get((row + 1, column)) for column in range(width)]
        for row in range(max(grid)[0])
    ]


def typed_row(row: dict) -> dict:
    parsers = dict.fromkeys(CORE_COLUMNS, as_float) | {
        "departure": as_time,
        "return": as_time,
        "bike": as_integer,
        "electric_bike": as_boolean,
        "departure_station": as_text,
        "return_station": as_text,
        "membership_type": as_text,
        "duration_sec": lambda cell: as_float(cell) if is_whole(cell) else None,
    }
    return row | {name: parser(row[name]) for name, parser in parsers.items()}


def as_text(cell: str | None) -> str | None:
    return None if cell is None or cell in MISSING_TOKENS else cell.strip(WHITE_SPACE)


def parse_number(cell: str | None) -> Decimal | None:
    text = as_text(cell) or ""
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return Decimal(text)
    return None


def is_whole(cell: str | None) -> bool | None:
    number = parse_number(cell)
    return None if number is None else number == number.to_integral_value()


def as_integer(cell: str | None) -> int | None:
    number = parse_number(cell)
    return int(number) if is_whole(cell) and -(2**63) <= number < 2**63 else None


def as_float(cell: str | None) -> float | None:
    number = parse_number(cell)
    if number is None or abs(float(number)) > float(np.finfo(np.float32).max):
        return None
    return float(np.float32(float(number)))


def as_boolean(cell: str | None) -> bool:
    return (as_text(cell) or "").lower() in ("true", "t", "yes", "y") or bool(
        parse_number(cell)
    )


def as_time(cell: str | None) -> datetime | None:
    text = as_text(cell) or ""
    iso_pattern = r"(\d{4})-(\d\d)-(\d\d)[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?"
    month_first_pattern = r"(\d\d?)/(\d\d?)/(\d{4}|\d\d) (\d\d?):(\d\d)(?::(\d\d))?"
    if match := re.fullmatch(iso_pattern, text, re.ASCII):
        *parts, fraction = match.groups("0")
        parts.append(fraction.ljust(6, "0"))
    elif match := re.fullmatch(month_first_pattern, text, re.ASCII):
        month, day, year, *time_parts = match.groups("0")
        parts = [year if len(year) == 4 else f"20{year}", month, day, *time_parts]
    else:
        return None
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None
