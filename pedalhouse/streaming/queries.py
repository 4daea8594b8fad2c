"""Replay a folder of Parquet datasets through the streaming jobs.

The input arrives in several batches, with a stop and a restart after each. Every function returns
its job's output table as of the last batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pedalhouse.sinks.tables import Table, new_table_name
from pedalhouse.sources.datasets import read_dataset
from pedalhouse.sources.file_copies import unpack_files
from pedalhouse.storage import create_scratch_folder, scratch_scope
from pedalhouse.streaming import live_counts, live_loads, live_stations
from pedalhouse.streaming.running import catch_up, replay, split_by_arrival


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table, loaded incrementally as exports arrive in a landing folder."""
    table = new_table_name(spark, "raw_bike_trips")
    export_files = read_dataset(spark, data_dir, "export_files")
    with scratch_scope(spark):
        landing_dir = create_scratch_folder(spark, "inbox")
        checkpoint = create_scratch_folder(spark, "checkpoint")
        writer = live_loads.build_export_ingest_writer(spark, landing_dir, table)
        for batch in split_by_arrival(export_files, "delivered_at"):
            unpack_files(batch, landing_dir)
            catch_up(spark, {checkpoint: writer})
    return _read_without_partition_column(spark, table)


def stream_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming trips, deduplicated across batches."""
    table = new_table_name(spark, "unique_trips")
    _replay_trip_loads(spark, data_dir, partial(live_loads.unique_trips, table=table))
    return _read_without_partition_column(spark, table)


def stream_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures per station and hour, including late-arriving trips."""
    table = new_table_name(spark, "station_departures")
    stations = read_dataset(spark, data_dir, "stations")
    job = partial(live_counts.station_departures, stations=stations, table=table)
    _replay_trip_loads(spark, data_dir, job)
    return _read_without_partition_column(spark, table)


def stream_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return system-wide demand, active stations and electric share per hour."""
    table = new_table_name(spark, "hourly_patterns")
    _replay_trip_loads(
        spark, data_dir, partial(live_counts.hourly_patterns, table=table)
    )
    return _read_without_partition_column(spark, table)


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest undirected routes in sliding three-hour windows."""
    table = new_table_name(spark, "top_routes")
    _replay_trip_loads(spark, data_dir, partial(live_counts.top_routes, table=table))
    return _read_without_partition_column(spark, table)


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's last known station, from trips that arrive out of order."""
    table = new_table_name(spark, "bike_positions")
    _replay_trip_loads(
        spark, data_dir, partial(live_counts.bike_positions, table=table)
    )
    return _read_without_partition_column(spark, table)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late trip counts per hour, and write late trips to a side table."""
    table = new_table_name(spark, "closing_counts")
    counts_job = partial(live_counts.closing_counts, table=table)
    late_trips_job = partial(live_counts.late_trips, table=f"{table}_late_trips")
    _replay_trip_loads(spark, data_dir, counts_job, late_trips_job)
    return _read_without_partition_column(spark, table)


def stream_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of the stations added, moved or removed in each feed snapshot."""
    table = new_table_name(spark, "station_changes")
    feed = read_dataset(spark, data_dir, "station_feed")
    replay(feed, "fetched_at", [partial(live_stations.station_changes, table=table)])
    return _read_without_partition_column(spark, table)


def _replay_trip_loads(
    spark: SparkSession, data_dir: str, *jobs: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay(read_dataset(spark, data_dir, "trip_loads"), "loaded_at", jobs)


def _read_without_partition_column(spark: SparkSession, table: str) -> DataFrame:
    """Read the table and drop its partition column."""
    return Table(spark, table).read().drop("month_key", "batch_id")
