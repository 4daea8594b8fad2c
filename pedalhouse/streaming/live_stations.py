"""Build a station change log from a stream of feed snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from pedalhouse.geo.history import detect_location_changes, extract_station_locations
from pedalhouse.sinks.tables import Table
from pedalhouse.sources.feed import SNAPSHOT_ORDER
from pedalhouse.streaming.running import MicroBatch, for_each_batch


def station_changes(feed: DataFrame, table: str) -> DataStreamWriter:
    """Append to ``table`` the stations added, moved or removed in each valid snapshot.

    Batches must arrive in snapshot order. Each saves the latest valid snapshot to
    ``<table>_latest`` as the baseline for the next. Both tables are partitioned by batch, so a
    replayed batch reads the same baseline and overwrites its earlier output.
    """
    changes_table = Table(feed.sparkSession, table, ("batch_id",))
    latest_table = Table(feed.sparkSession, f"{table}_latest", ("batch_id",))

    def write_batch(batch: MicroBatch) -> None:
        latest_table.prepare(batch.stamp(batch.rows).schema)
        baseline = latest_table.read_partitions([batch.number - 1]).drop("batch_id")
        snapshots = baseline.unionByName(batch.rows)
        changes = detect_location_changes(snapshots).join(
            baseline, "snapshot_id", "left_anti"
        )
        changes_table.replace_partitions(batch.stamp(changes.drop("position")))
        latest_snapshot = snapshots.orderBy(*map(desc, SNAPSHOT_ORDER)).limit(1)
        latest_table.replace_partitions(batch.stamp(latest_snapshot))

    return for_each_batch(extract_station_locations(feed), write_batch)
