"""Load the station table from the feed by append, replace or upsert."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from pedalhouse.errors import NoUsableSnapshotError
from pedalhouse.geo.history import merge_locations, materialize_station_locations
from pedalhouse.schemas import STATIONS
from pedalhouse.session import balance_scans_by_bytes
from pedalhouse.sinks.staging import Staging
from pedalhouse.sinks.tables import Table
from pedalhouse.sources.feed import (
    SNAPSHOT_ORDER,
    flatten_stations,
    parse_snapshots,
    get_usable_snapshots,
)
from pedalhouse.storage import (
    materialize,
    materialize_and_measure,
    create_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Number of recent snapshots to try before falling back to parsing the full history.
RECENT_SNAPSHOTS = 16


@dataclass(frozen=True)
class StationLoadReport:
    """Counts of appended rows, loaded snapshots, and rejected snapshots by status."""

    stations: int
    snapshots: int
    refused: dict[str, int]


def append_stations(
    feed: DataFrame, table: str, staging_dir: str | None = None
) -> StationLoadReport:
    """Append the stations from every usable snapshot, skipping unusable snapshots.

    Each snapshot is staged with its status, so rejected ones can be inspected in ``staging_dir``.
    """
    spark = feed.sparkSession
    with scratch_scope(spark), balance_scans_by_bytes(spark):
        staging = Staging(
            spark, staging_dir or create_scratch_folder(spark, "staging"), "snapshots"
        )
        staging.write(parse_snapshots(feed))
        snapshots = staging.read()
        status_counts = dict(snapshots.groupBy("status").count().collect())
        n_appended = Table(spark, table).append(flatten_stations(snapshots))
    report = StationLoadReport(n_appended, status_counts.pop("ok", 0), status_counts)
    log.log(
        logging.WARNING if report.refused else logging.INFO,
        "Loaded %s: %s",
        table,
        report,
    )
    return report


def replace_stations(feed: DataFrame, table: str) -> int:
    """Overwrite the table with the latest usable snapshot and return the row count.

    Raises ``NoUsableSnapshotError`` and leaves the table unchanged if no snapshot is usable.
    """
    spark = feed.sparkSession
    newest_first = [desc(name) for name in SNAPSHOT_ORDER]
    with scratch_scope(spark):
        for candidates in (feed.orderBy(*newest_first).limit(RECENT_SNAPSHOTS), feed):
            latest_snapshot = (
                get_usable_snapshots(candidates).orderBy(*newest_first).limit(1)
            )
            stations, metrics = materialize_and_measure(
                flatten_stations(latest_snapshot), "stations", rows=count("*")
            )
            if metrics["rows"]:
                return Table(spark, table).replace(stations)
    raise NoUsableSnapshotError(f"No snapshot is usable, so {table} stays as it is")


def upsert_stations(feed: DataFrame, table: str) -> DataFrame:
    """Upsert one current location per station name; return all rows with their ``action``."""
    target = Table(feed.sparkSession, table)
    target.prepare(STATIONS)
    merged = materialize(
        merge_locations(target.read(), materialize_station_locations(feed)), "stations"
    )
    target.replace(merged.drop("action"))
    return merged
