"""Maintain the trip table as late, duplicate, corrected or reissued entries arrive.

*Entries* are typed trip records with an ``entry_id`` and a ``loaded_at`` ingestion timestamp.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, to_date, when

from pedalhouse.functions.times import month_key, month_start
from pedalhouse.ingest.conform import is_complete, missing_value_reason
from pedalhouse.operators.copies import first_per_key, last_per_key
from pedalhouse.operators.joins import null_safe_join, anti_join
from pedalhouse.schemas import ARRIVAL_ORDER, TRIP_COLUMNS, TRIP_KEY
from pedalhouse.session import estimate_task_count
from pedalhouse.sinks.committed_trips import CommittedTrips
from pedalhouse.sinks.tables import Table
from pedalhouse.sinks.trip_table import TripTable, departure_months
from pedalhouse.storage import (
    materialize,
    materialize_and_measure,
    materialize_partitions,
    scratch_scope,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Entry counts by outcome for a merge or upsert. The four counts sum to the input row count."""

    inserted: int
    updated: int
    ignored: int
    rejected: int


def monthly_batches(entries: DataFrame) -> dict[int, DataFrame]:
    """Split entries into batches keyed by load month (e.g. 202405), in ascending order."""
    return materialize_partitions(entries, month_key("loaded_at"), "monthly-batches")


def append_monthly_loads(entries: DataFrame, table: TripTable) -> dict[int, int]:
    """Append all entries with ``loaded_at`` in monthly batches; return row counts per month."""
    trips = entries.select(*TRIP_COLUMNS, "loaded_at")
    table.prepare_for(trips)
    row_counts = {}
    with scratch_scope(table.spark):
        for month, batch in monthly_batches(trips).items():
            row_counts[month] = table.append(batch)
            log.info(
                "Appended %d trips of load %d to %s",
                row_counts[month],
                month,
                table.name,
            )
    return row_counts


def merge_new_trips(entries: DataFrame, table: TripTable) -> MergeReport:
    """Insert the earliest complete entry of each trip not already in the table.

    Incomplete entries are written to ``<table>_quarantine``. Reruns are idempotent for both tables.
    """
    n_accepted, n_rejected, months = _quarantine_incomplete_entries(entries, table)
    earliest_entries = first_per_key(
        entries.filter(is_complete()), TRIP_KEY, ARRIVAL_ORDER
    )
    n_inserted = table.append(
        table.not_stored(earliest_entries.select(*TRIP_COLUMNS), months)
    )
    report = MergeReport(
        n_inserted, updated=0, ignored=n_accepted - n_inserted, rejected=n_rejected
    )
    log.info("Merged into %s: %s", table.name, report)
    return report


def upsert_corrections(entries: DataFrame, table: TripTable) -> MergeReport:
    """Upsert the latest complete entry of each trip, including its ``loaded_at``.

    Incomplete entries are written to ``<table>_quarantine``. An interrupted run is safe to retry.
    """
    n_accepted, n_rejected, months = _quarantine_incomplete_entries(entries, table)
    latest_entries = last_per_key(
        entries.filter(is_complete()), TRIP_KEY, ARRIVAL_ORDER
    )
    with scratch_scope(table.spark):
        corrections, metrics = materialize_and_measure(
            latest_entries.select(*TRIP_COLUMNS, "loaded_at"),
            "corrections",
            keys=F.count("*"),
        )
        n_inserted = table.not_stored(corrections, months).count()
        table.replace_trips(corrections, months)
    report = MergeReport(
        n_inserted,
        metrics["keys"] - n_inserted,
        n_accepted - metrics["keys"],
        n_rejected,
    )
    log.info("Upserted into %s: %s", table.name, report)
    return report


def repair_double_loads(trips: DataFrame, target: TripTable) -> DataFrame:
    """Deduplicate ``trips`` into ``target``; return the distinct rows with their ``copies`` count.

    The number of duplicates removed per source file is written to the table ``<target>_removed``.
    """
    distinct_trips = materialize(
        trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies")), "distinct-trips"
    )
    n_written = target.replace_all(distinct_trips.drop("copies"))
    duplicate_counts = distinct_trips.groupBy("source_file").agg(
        F.sum(col("copies") - 1).alias("rows_removed")
    )
    report_table = Table(target.spark, f"{target.name}_removed")
    report_table.replace(duplicate_counts)
    log.info(
        "Kept %d trips in %s; see %s for the rest",
        n_written,
        target.name,
        report_table.name,
    )
    return distinct_trips


def diff_reissued_files(
    existing_trips: DataFrame, reissued_trips: DataFrame
) -> DataFrame:
    """Return the trips ``added``, ``removed`` or ``changed`` in source files common to both inputs.

    The inputs are unioned and counted, first per distinct row and then per trip key. A trip differs
    if any version of it appears in only one input; a change in duplicate count alone is ignored.
    """
    old_files, new_files = (
        df.select("source_file").distinct() for df in (existing_trips, reissued_trips)
    )
    shared_files = materialize(
        old_files.join(new_files, "source_file"), "reissued-files"
    )
    is_new = col("is_new")
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    version_counts = (
        existing_trips.select(*TRIP_COLUMNS, lit(False).alias("is_new"))
        .unionByName(reissued_trips.select(*TRIP_COLUMNS, lit(True).alias("is_new")))
        .join(shared_files, "source_file", "left_semi")
        .groupBy(*TRIP_COLUMNS)
        .agg(count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows"))
    )
    change_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    return (
        version_counts.groupBy("source_file", *TRIP_KEY)
        .agg(
            bool_or((old_rows == 0) | (new_rows == 0)).alias("differs"),
            F.sum(old_rows).alias("old_rows"),
            F.sum(new_rows).alias("new_rows"),
        )
        .filter("differs")
        .select(
            "source_file", *TRIP_KEY, change_type.alias("change"), old_rows, new_rows
        )
    )


def totals_by_file(trips: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Summarize rows, distinct trips, distance and last departure per source file to audit a write.

    ``expected_rows`` only sets the partition count, and avoids an extra scan to count ``trips``.
    """
    n_partitions = estimate_task_count(
        trips.sparkSession, trips.count() if expected_rows is None else expected_rows
    )
    totals = trips.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.sum("covered_distance_m").alias("total_distance_m"),
        F.max("departure").alias("last_departure"),
    )
    # Co-locate keys by station and day so that the shuffle data compresses much better.
    partition_cols = "source_file", "departure_station", "day"
    key_counts = (
        trips.select("source_file", to_date("departure").alias("day"), *TRIP_KEY)
        .repartition(n_partitions, *partition_cols)
        .distinct()
        .groupBy("source_file")
        .agg(F.count("*").alias("n_keys"))
    )
    return null_safe_join(totals, key_counts, ["source_file"], "inner").select(
        "source_file", "n_rows", "n_keys", "total_distance_m", "last_departure"
    )


def totals_by_month(table: CommittedTrips) -> DataFrame:
    """Summarize files, rows, distinct rows and distance per departure month to audit compaction."""
    month_cols = month_key("departure").alias("month_key"), month_start(
        "departure"
    ).alias("month")
    distance_m = col("covered_distance_m").cast("double") * col("copies")
    return (
        table.counted()
        .groupBy(*month_cols)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("distinct_rows"),
            F.sum(distance_m).alias("total_distance_m"),
        )
        .join(table.files(), "month_key")
        .select("month", "n_files", "n_rows", "distinct_rows", "total_distance_m")
    )


def _quarantine_incomplete_entries(
    entries: DataFrame, table: TripTable
) -> tuple[int, int, list[int]]:
    """Quarantine incomplete entries, skipping any that are already quarantined.

    Returns the complete and incomplete entry counts, and the departure months of complete entries.
    """
    rejected_entries = entries.filter(~is_complete()).withColumn(
        "reason", missing_value_reason()
    )
    quarantine = Table(table.spark, f"{table.name}_quarantine")
    if quarantine.exists():
        rejected_entries = anti_join(rejected_entries, quarantine.read(), ARRIVAL_ORDER)
    quarantine.append(rejected_entries)

    summary_rows = (
        entries.groupBy(is_complete()).agg(F.count("*"), departure_months()).collect()
    )
    stats = {complete: (count, months) for complete, count, months in summary_rows}
    (n_accepted, months), (n_rejected, _) = (
        stats.get(complete, (0, [])) for complete in (True, False)
    )
    return n_accepted, n_rejected, months
