"""Queries that run individual ingestion steps on the ``export_rows`` Parquet dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.ingest import audit, conform
from pedalhouse.sources.datasets import read_dataset
from pedalhouse.storage import create_unique_folder

log = logging.getLogger(__name__)


def type_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast export rows to the trip schema, replacing unparseable values with null."""
    return conform.cast_core_columns(_rows(spark, data_dir))


def dedupe_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per trip across overlapping exports, with its occurrence count."""
    return conform.deduplicate_trips(type_export_rows(spark, data_dir))


def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and parse failures per column before incomplete trips are dropped."""
    return audit.profile_nulls(_rows(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, duplicate, incomplete and loaded rows, per export and in total."""
    return audit.build_ingest_audit(_rows(spark, data_dir))


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows to a new quarantine directory and list them with rejection reasons."""
    quarantine_dir = create_unique_folder(spark, "quarantine")
    log.info("Quarantining dropped rows in %s", quarantine_dir)
    return audit.quarantine_rows(_rows(spark, data_dir), quarantine_dir).drop("cells")


def check_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractional bike IDs and durations that would fail a strict load."""
    return conform.find_fractional_cells(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "export_rows")
