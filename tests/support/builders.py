"""Build small inputs. All stations, trips and files here are made up for the tests."""

import io
import json
import zipfile
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pedalhouse import schemas
from pedalhouse.models.staging import get_valid_trips


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp; time-only values default to Monday, 1 January 2024."""
    if text is None:
        return None
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def make_trip(
    departs="08:00", returns="08:10", origin="Alder", destination="Birch", **overrides
) -> dict:
    """Build a raw trip record; columns without a value or default are null."""
    return {
        "departure": at(departs),
        "return": at(returns),
        "bike": 1,
        "departure_station": origin,
        "return_station": destination,
        "source_file": "trips_2024-01.csv",
    } | overrides


def make_trip_load(entry_id: int, loaded_at: str, *args, **overrides) -> dict:
    """Build an incoming trip record with its entry ID and load timestamp."""
    return make_trip(*args, entry_id=entry_id, loaded_at=at(loaded_at), **overrides)


def make_export_row(source_file: str, row_no: int, **overrides) -> dict:
    """Build an export row of string cells with all required columns populated."""
    return {
        "source_file": source_file,
        "row_no": row_no,
        "departure": "2024-01-01 8:00",
        "bike": "1",
        "departure_station": "Alder",
        "return_station": "Birch",
    } | overrides


def make_feed_body(*stations: tuple) -> str:
    """Build a station feed JSON body from ``(label, longitude, latitude)`` tuples."""
    records = [
        {"label": label, "coordinates": coordinates} for label, *coordinates in stations
    ]
    return json.dumps({"data": {"stations": records}})


def make_snapshot(
    snapshot_id: int, fetched_at: str, body: str | None, http_status: int = 200
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": at(fetched_at),
        "http_status": http_status,
        "body": body,
    }


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows, schema: StructType = schemas.TRIPS) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build the valid trips DataFrame that reports consume from raw trip records."""
    return get_valid_trips(frame(spark, rows))


def make_stations_df(spark: SparkSession, *stations: tuple) -> DataFrame:
    rows = [
        dict(zip(schemas.STATIONS.names, station, strict=True)) for station in stations
    ]
    return frame(spark, rows, schemas.STATIONS)


def evaluate_column_function(
    spark: SparkSession, function, values, dtype: pa.DataType | None = None
) -> list:
    """Apply a ``Column -> Column`` function to ``values``, which are typed as strings by default."""
    table = pa.table({"value": pa.array(list(values), dtype or pa.string())})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def write_files(output_dir: Path, files: dict[str, bytes | str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


@dataclass(frozen=True)
class RawCell:
    """A workbook cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def workbook(
    rows: list[list | None], *, inline: bool = False, options: str = ""
) -> bytes:
    """Build an xlsx file with ``rows`` in its first sheet, which is stored as ``sheet2.xml``.

    None skips a row or cell. Style 1 is a built-in date format, 2 a custom date format,
    and 3 a number format with a quoted unit.
    """
    shared_strings: list[str] = []

    def encode_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell('t="b"', f"<v>{int(value)}</v>")
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)).total_seconds() / 86_400
            return RawCell('s="1"', f"<v>{serial_date}</v>")
        if not isinstance(value, str):
            return RawCell("", f"<v>{value}</v>")
        if inline:
            return RawCell('t="inlineStr"', f"<is><t>{escape(value)}</t></is>")
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")

    sheet_xml = ""
    for row_no, row in enumerate(rows, start=1):
        if row is not None:
            cells = {
                chr(65 + i): encode_cell(value)
                for i, value in enumerate(row)
                if value is not None
            }
            cell_elements = [
                f'<c r="{letter}{row_no}" {cell.attributes}>{cell.content}</c>'
                for letter, cell in cells.items()
            ]
            sheet_xml += f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_uri = f"{base_uri}/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        rels_xml = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{rels_uri}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        )
        namespace = f"{base_uri}/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{rels_xml}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><workbookPr {options}/><sheets>'
            '<sheet name="Trips" sheetId="2" r:id="rId2"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": (
            f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>"
        ),
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/styles.xml": (
            f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;m&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
