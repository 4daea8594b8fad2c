"""Reports on the archived exports and feed responses in a folder of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.ingest.conform import cast_core_columns
from pedalhouse.sources import manifest
from pedalhouse.sources.csv_records import detect_encodings
from pedalhouse.sources.datasets import read_dataset, unpack_exports
from pedalhouse.sources.exports import inspect_exports, read_exports
from pedalhouse.sources.feed import parse_snapshots
from pedalhouse.sources.headers import DEFAULT_RULES, report_header_drift, match_headers


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every export with its format, period, size and load order."""
    return manifest.export_manifest(_unpack_and_list_exports(spark, data_dir))


def detect_export_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each CSV export is UTF-8 or Latin-1 based on its full content."""
    return detect_encodings(_unpack_and_list_exports(spark, data_dir))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable CSV exports into a common schema of string columns."""
    return read_exports(_unpack_and_list_exports(spark, data_dir).of_format("csv")).rows


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable Excel exports, conformed and cast to the core schema."""
    return cast_core_columns(
        read_exports(_unpack_and_list_exports(spark, data_dir).of_format("xlsx")).rows
    )


def export_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's status (loaded, empty or skipped) and any error."""
    return inspect_exports(_unpack_and_list_exports(spark, data_dir)).drop("header")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's dropped headers and its missing or duplicate columns."""
    files = inspect_exports(_unpack_and_list_exports(spark, data_dir))
    return report_header_drift(match_headers(files, DEFAULT_RULES))


def validate_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved feed response and report the reason for any failure."""
    return parse_snapshots(read_dataset(spark, data_dir, "station_feed")).drop(
        "stations"
    )


def _unpack_and_list_exports(
    spark: SparkSession, data_dir: str
) -> manifest.ExportFiles:
    return manifest.list_exports(spark, unpack_exports(spark, data_dir))
