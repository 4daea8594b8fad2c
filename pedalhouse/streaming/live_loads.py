"""Streaming ingestion into the trip table.

Duplicates can arrive arbitrarily late, so deduplication needs every key ever seen. That is too
much for a state store, so each batch deduplicates against the tables themselves, reading only the
affected departure months. Incomplete first occurrences, which are not loaded but still suppress
later duplicates, are stored in ``<table>_incomplete``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pedalhouse.functions.file_names import load_order
from pedalhouse.functions.times import month_key
from pedalhouse.ingest.conform import deduplicate_trips, is_complete, cast_core_columns
from pedalhouse.operators.copies import first_per_key
from pedalhouse.operators.joins import null_safe_join, anti_join
from pedalhouse.schemas import ARRIVAL_ORDER, TRIP_COLUMNS, TRIP_KEY, TRIPS
from pedalhouse.sinks.tables import Table
from pedalhouse.sources.exports import read_exports
from pedalhouse.sources.headers import DEFAULT_RULES, HeaderRules
from pedalhouse.sources.manifest import ExportFiles, list_folder
from pedalhouse.storage import materialize, materialize_and_measure, qualify_path
from pedalhouse.streaming.running import MicroBatch, for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class _DeduplicatedTripStore:
    """Store the first occurrence of each trip, in separate complete and incomplete tables."""

    def __init__(self, spark: SparkSession, table: str, schema: StructType) -> None:
        self._complete = Table(spark, table, ("month_key",))
        self._incomplete = Table(spark, f"{table}_incomplete", ("month_key",))
        for target in (self._complete, self._incomplete):
            target.prepare(StructType([*schema]).add("month_key", "integer"))

    def add_unseen(self, entries: MicroBatch) -> None:
        """Append the first record for each new key. Replaying a batch adds no duplicates."""
        deduplicated = first_per_key(entries.rows, TRIP_KEY, ARRIVAL_ORDER)
        new_trips = anti_join(deduplicated, self._stored(entries.partitions), TRIP_KEY)
        self._append(materialize(new_trips, "unseen-trips"))

    def merge_by_file_order(self, trips: DataFrame) -> None:
        """Keep the record from the earliest file for each key, regardless of arrival order.

        New trips are appended; a month partition is rewritten only if a trip in it is superseded.
        """
        trips, metrics = materialize_and_measure(
            trips.withColumn("month_key", month_key("departure")),
            "new-trips",
            months=collect_set("month_key"),
        )
        existing = self._stored(metrics["months"])
        self._append(
            trips if existing.isEmpty() else self._make_room_for(trips, existing)
        )

    def _make_room_for(self, trips: DataFrame, existing: DataFrame) -> DataFrame:
        """Delete the loaded trips superseded by ``trips`` and return the rows to insert.

        A superseded incomplete record can remain, as its replacement suppresses the same duplicates.
        """
        file_order = struct(*load_order("source_file"))
        incoming = trips.select(*TRIP_KEY, file_order.alias("newcomer"))
        is_superseded = col("newcomer") < file_order
        conflicts, metrics = materialize_and_measure(
            null_safe_join(existing, incoming, TRIP_KEY, "inner").select(
                *TRIP_KEY,
                (~is_superseded).alias("stays"),
                (is_superseded & is_complete()).alias("displaced"),
            ),
            "clashes",
            months=collect_set(when(col("displaced"), month_key("departure"))),
        )
        if metrics["months"]:
            self._complete.delete(
                conflicts.filter("displaced"), TRIP_KEY, metrics["months"]
            )
        return anti_join(trips, conflicts.filter("stays"), TRIP_KEY)

    def _append(self, trips: DataFrame) -> None:
        self._complete.append(trips.filter(is_complete()))
        self._incomplete.append(trips.filter(~is_complete()))

    def _stored(self, months: Collection) -> DataFrame:
        return self._complete.read_partitions(months).unionByName(
            self._incomplete.read_partitions(months), allowMissingColumns=True
        )


def unique_trips(entries: DataFrame, table: str) -> DataStreamWriter:
    """Append the first record of each trip to ``table``, if that record is complete."""
    trip_store = _DeduplicatedTripStore(entries.sparkSession, table, entries.schema)
    with_month_key = entries.withColumn("month_key", month_key("departure"))
    return for_each_batch(with_month_key, trip_store.add_unseen, "month_key")


def build_export_ingest_writer(
    spark: SparkSession,
    folder: str,
    table: str,
    rules: HeaderRules = DEFAULT_RULES,
    time_layouts: Sequence[str] = (),
    max_files_per_batch: int = 100_000,
) -> DataStreamWriter:
    """Incrementally ingest ``folder`` so that ``table`` matches a full load of its exports.

    A late-arriving file for an earlier period supersedes trips from later files. Each file is read
    once, so it must be written atomically. Its ingestion status is recorded in ``<table>_files``.

    Spark's file source skips empty files and those whose name starts with ``_``. A rate source
    therefore forces a batch on every trigger, by default once a minute, which also picks up any
    such files that have no recorded status.
    """
    folder = qualify_path(spark, folder)
    trip_store = _DeduplicatedTripStore(spark, table, TRIPS)
    status_table = Table(spark, f"{table}_files", ("batch_id",))

    def ingest_batch(batch: MicroBatch) -> None:
        file_name = substring_index("path", "/", -1)
        is_in_folder = col("path") == concat(lit(f"{folder}/"), file_name)
        discovered_files = batch.rows.filter(is_in_folder).select(file_name, "length")
        skipped_files = _find_unprocessed_files(folder, status_table, batch.number)
        files = ExportFiles.among(folder, skipped_files.union(discovered_files))
        if files.work:
            exports = read_exports(files, rules)
            trips = deduplicate_trips(cast_core_columns(exports.rows, time_layouts))
            trip_store.merge_by_file_order(trips.select(*TRIP_COLUMNS))
            status_table.replace_partitions(batch.stamp(exports.report))

    file_stream = (
        _create_small_files_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        # Copied files may keep an old modification time, so the default maxFileAge would skip them.
        .options(maxFileAge="36500d", maxFilesPerTrigger=max_files_per_batch)
        .load(folder)
        .select("path", "length")
    )
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = for_each_batch(
        heartbeat.unionByName(file_stream, allowMissingColumns=True), ingest_batch
    )
    return writer.trigger(processingTime="1 minute")


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to stream many small files with few tasks.

    By default Spark runs one listing task per file in a batch, repeats this after a restart, and
    scans 32 files per task regardless of how small they are. A file stream rereads these settings
    from its originating session on every batch, so setting them only at startup is not enough.
    """
    session = spark.newSession()
    desired_conf = spark.conf.getAll | {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "32k",
    }
    for key, value in desired_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _find_unprocessed_files(
    folder: str, status_table: Table, batch_id: int
) -> DataFrame:
    is_skipped_by_spark = col("source_file").startswith("_") | (col("size_bytes") == 0)
    files = list_folder(status_table.spark, folder).filter(is_skipped_by_spark)
    if not status_table.exists():
        return files
    return files.join(
        status_table.read().filter(col("batch_id") < batch_id),
        "source_file",
        "left_anti",
    )
