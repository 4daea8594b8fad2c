"""Extract trip exports into staging, then validate and load them into the trip table."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from pedalhouse.errors import NoExportsError
from pedalhouse.functions.times import month_key, timestamp_ntz_lit
from pedalhouse.ingest.conform import (
    deduplicate_trips,
    is_complete,
    require_whole_numbers,
    cast_core_columns,
)
from pedalhouse.schemas import CORE_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from pedalhouse.session import balance_scans_by_bytes
from pedalhouse.sinks.committed_trips import CommittedTrips
from pedalhouse.sinks.staging import Staging
from pedalhouse.sinks.tables import Table
from pedalhouse.sinks.trip_table import TripTable, departure_months
from pedalhouse.sources.exports import Exports, read_exports
from pedalhouse.sources.headers import DEFAULT_RULES, HeaderRules
from pedalhouse.sources.manifest import list_exports
from pedalhouse.storage import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TripLoadReport:
    """Row counts by outcome, null counts per column before validation, and skipped files.

    ``skipped_files`` holds errors for only the first few files; ``n_skipped_files`` is the total.
    """

    rows_read: int
    duplicates: int
    incomplete: int
    loaded: int
    null_counts: dict[str, int]
    n_skipped_files: int = 0
    skipped_files: dict[str, str] = field(default_factory=dict)


def load_trip_exports(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    staging_dir: str | None = None,
    rules: HeaderRules = DEFAULT_RULES,
    time_layouts: Sequence[str] = (),
    strict: bool = False,
    replace_files: bool = False,
    commit_as: str | None = None,
    report_table: str | None = None,
    loaded_at: datetime | None = None,
) -> TripLoadReport:
    """Load the exports in ``folder`` into the trip table ``table``, creating it if absent.

    Unreadable files are skipped and logged; ``NoExportsError`` is raised if no rows are read.

    Args:
        staging_dir: directory for the typed, deduplicated rows. Defaults to a temporary one.
        rules: the header aliases to accept.
        time_layouts: additional timestamp formats, such as ``d/M/yyyy H:mm``.
        strict: fail on a fractional bike id or duration instead of storing null.
        replace_files: overwrite existing rows from the same source files, making reruns idempotent.
        commit_as: commit name for an atomic, exactly-once load into a ``CommittedTrips`` table.
        report_table: table to append each file's status to.
        loaded_at: timestamp to record in a ``loaded_at`` column.
    """
    if replace_files and commit_as:
        raise ValueError(
            "A load can replace files or be committed under a name, not both"
        )
    with scratch_scope(spark), balance_scans_by_bytes(spark):
        staging = Staging(
            spark, staging_dir or create_scratch_folder(spark, "staging"), "trips"
        )
        exports = read_export_folder(spark, folder, rules)
        report = stage_rows(
            exports.rows, staging, time_layouts=time_layouts, strict=strict
        )
        trips = _filter_complete_trips(staging.read())
        if loaded_at:
            trips = trips.withColumn("loaded_at", timestamp_ntz_lit(loaded_at))
        if replace_files:
            TripTable(spark, table, layout="file").replace_files(trips)
        elif commit_as:
            CommittedTrips(spark, table).append(trips, commit_as)
        else:
            TripTable(spark, table).append(trips)
        if report_table:
            Table(spark, report_table).append(exports.report)
    report = replace(
        report, n_skipped_files=exports.n_skipped, skipped_files=exports.first_skipped
    )
    log.info("Loaded %s into %s: %s", folder, table, report)
    return report


def read_export_folder(
    spark: SparkSession, folder: str, rules: HeaderRules = DEFAULT_RULES
) -> Exports:
    """Return the readable exports in ``folder``; raise ``NoExportsError`` if there are no rows."""
    exports = read_exports(list_exports(spark, folder), rules)
    if not exports.n_rows:
        raise NoExportsError(f"No export in {folder} gives any rows")
    return exports


def stage_rows(
    export_rows: DataFrame,
    staging: Staging,
    *,
    time_layouts: Sequence[str] = (),
    strict: bool = False,
) -> TripLoadReport:
    """Cast export rows and stage the first row per trip, collecting metrics during the write."""
    if strict:
        require_whole_numbers(export_rows)
    observation = Observation()
    staging.write(
        deduplicate_trips(cast_core_columns(export_rows, time_layouts)).observe(
            observation,
            zeroifnull(F.sum("copies")).alias("read"),
            count("*").alias("unique"),
            count_if(is_complete()).alias("complete"),
            *[count(name).alias(name) for name in CORE_COLUMNS],
        )
    )
    metrics = observation.get
    return TripLoadReport(
        rows_read=metrics["read"],
        duplicates=metrics["read"] - metrics["unique"],
        incomplete=metrics["unique"] - metrics["complete"],
        loaded=metrics["complete"],
        null_counts={name: metrics["unique"] - metrics[name] for name in CORE_COLUMNS},
    )


def resumable_load(
    read_rows: Callable[[], DataFrame], staging: Staging, table: str, commits: int = 4
) -> Iterator[str]:
    """Load export rows in steps, yielding a progress message after each step is persisted.

    The load can be interrupted at any point and resumed by calling this again. Completed staging
    output is reused without calling ``read_rows``. Trips are appended by departure month in up to
    ``commits`` batches, each skipping trips already loaded from the same source files. The table
    therefore acts as its own checkpoint, even after a partial append.
    """
    if not staging.is_finished():
        stage_rows(read_rows(), staging)
        yield f"staged the rows in {staging.folder}"

    target = TripTable(staging.spark, table)
    trips = _filter_complete_trips(staging.read())
    all_months = sorted(trips.agg(departure_months()).first()[0])
    months_per_commit = max(ceil(len(all_months) / commits), 1)
    for offset in range(0, max(len(all_months), 1), months_per_commit):
        months = all_months[offset : offset + months_per_commit]
        batch = trips.filter(month_key("departure").isin(months))
        new_trips = target.not_stored(batch, months, [*TRIP_KEY, "source_file"])
        yield f"appended {target.append(new_trips)} trips to {table}"


def _filter_complete_trips(staged_trips: DataFrame) -> DataFrame:
    return staged_trips.filter(is_complete()).select(*TRIP_COLUMNS)
