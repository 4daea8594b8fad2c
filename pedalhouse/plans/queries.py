"""Jobs that run against a folder of Parquet datasets.

The input folder is never modified. Each job writes to a new database in the session's shared
folder, then reads back and returns the result.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalhouse.plans import model_build, station_load, trip_load, trip_upkeep
from pedalhouse.plans.end_to_end import load_and_publish
from pedalhouse.plans.model_build import Sources
from pedalhouse.plans.station_counts import StationCounts
from pedalhouse.schemas import TRIP_COLUMNS
from pedalhouse.sinks.committed_trips import CommittedTrips
from pedalhouse.sinks.staging import Staging
from pedalhouse.sinks.tables import Table, create_unique_database, new_table_name
from pedalhouse.sinks.trip_table import Layout, TripTable
from pedalhouse.sources.datasets import read_dataset, register_datasets, unpack_exports
from pedalhouse.sources.headers import DEFAULT_RULES
from pedalhouse.storage import materialize, create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


def ingest_trip_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived exports and return the conformed, deduplicated, typed, complete trips."""
    table = new_table_name(spark, "raw_bike_trips")
    with scratch_scope(spark):
        trip_load.load_trip_exports(spark, unpack_exports(spark, data_dir), table)
    return TripTable(spark, table).read()


def ingest_with_user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip table, also accepting the "Return stn" header and day-first timestamps."""
    table = new_table_name(spark, "raw_bike_trips")
    with scratch_scope(spark):
        trip_load.load_trip_exports(
            spark,
            unpack_exports(spark, data_dir),
            table,
            rules=DEFAULT_RULES.with_headers({"Return stn": "return_station"}),
            time_layouts=["d/M/yyyy H:mm"],
            report_table=f"{table}_files",
        )
    return TripTable(spark, table).read()


def resume_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after staging and again halfway, resume it, and return the trip table."""
    table = new_table_name(spark, "raw_bike_trips")
    with scratch_scope(spark):
        staging = Staging(spark, create_scratch_folder(spark, "staging"), "trips")
        read_rows = partial(read_dataset, spark, data_dir, "export_rows")
        start_load = partial(
            trip_load.resumable_load, read_rows, staging, table, commits=2
        )
        log.info("The first run %s and stopped", next(start_load()))
        log.info("The second run %s and stopped", next(start_load()))
        log.info("The last run %s", ", ".join(start_load()))
    return TripTable(spark, table).read()


def ingest_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every usable feed snapshot to the station table and return the table."""
    table = new_table_name(spark, "stations")
    station_load.append_stations(read_dataset(spark, data_dir, "station_feed"), table)
    return spark.table(table)


def replace_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the station table with the latest usable feed snapshot and return the table."""
    table = new_table_name(spark, "stations")
    station_load.replace_stations(read_dataset(spark, data_dir, "station_feed"), table)
    return spark.table(table)


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the station table and return one current location per station name."""
    table = new_table_name(spark, "stations")
    Table(spark, table).append(read_dataset(spark, data_dir, "stations"))
    return station_load.upsert_stations(
        read_dataset(spark, data_dir, "station_feed"), table
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``stg_bike_trips``: valid trips with calendar columns and coordinates."""
    model_build.publish_views(spark, _register_sources(spark, data_dir), ["staging"])
    return spark.table("stg_bike_trips")


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``int_departures``: departures per station and hour."""
    model_build.publish_views(
        spark, _register_sources(spark, data_dir), ["intermediate"]
    )
    return spark.table("int_departures")


def station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``int_arrivals``: arrivals per station and hour."""
    model_build.publish_views(
        spark, _register_sources(spark, data_dir), ["intermediate"]
    )
    return spark.table("int_arrivals")


def publish_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all views, and count their rows, trips and stations by month."""
    model_build.publish_views(spark, _register_sources(spark, data_dir))
    return model_build.reconcile_views(spark).drop("located_trips")


def publish_lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish persistent views once; reconcile them in new sessions before and after two loads."""
    sources = Sources(create_unique_database(spark, "lasting_views"))
    trip_table = TripTable(spark, sources.trip_table)

    def reconcile_in_new_session(phase: str) -> DataFrame:
        summary = model_build.reconcile_views(spark.newSession(), sources.database)
        return materialize(summary.select(lit(phase).alias("phase"), "*"), phase, spark)

    trip_table.append(read_dataset(spark, data_dir, "raw_bike_trips"))
    Table(spark, sources.station_table).append(
        read_dataset(spark, data_dir, "stations")
    )
    model_build.publish_views(spark, sources, database=sources.database)
    summaries = [reconcile_in_new_session("published")]
    trip_table.append(read_dataset(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS))
    summaries.append(reconcile_in_new_session("trips_loaded"))
    feed = read_dataset(spark, data_dir, "station_feed")
    station_load.replace_stations(feed, sources.station_table)
    summaries.append(reconcile_in_new_session("stations_replaced"))
    return reduce(DataFrame.union, summaries)


def publish_mart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts as tables, and count their rows and trips by month."""
    database = create_unique_database(spark, "marts")
    model_build.publish_marts(read_dataset(spark, data_dir, "raw_bike_trips"), database)
    return model_build.reconcile_marts(spark, database)


def exports_to_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build geocoded hourly departures end to end from the export files and the station feed."""
    sources = Sources(create_unique_database(spark, "end_to_end"))
    with scratch_scope(spark):
        feed = read_dataset(spark, data_dir, "station_feed")
        load_and_publish(unpack_exports(spark, data_dir), feed, sources)
    return spark.table("int_departures")


def append_trip_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all incoming entries with their load timestamps and return the trip table."""
    table = _create_trip_table(spark, data_dir)
    trip_upkeep.append_monthly_loads(read_dataset(spark, data_dir, "trip_loads"), table)
    return table.read()


def commit_trip_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-file totals visible to readers during an append and a rebuild.

    Each write is interrupted before its commit and then rerun, with totals taken at both points.
    """
    table = CommittedTrips(spark, new_table_name(spark, "raw_bike_trips"))
    n_rows = table.append(
        read_dataset(spark, data_dir, "raw_bike_trips"), "history", as_dealt=True
    )
    new_trips = read_dataset(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)

    def snapshot_totals(operation: str, outcome: str, expected_rows: int) -> DataFrame:
        labels = lit(operation).alias("operation"), lit(outcome).alias("outcome")
        totals = trip_upkeep.totals_by_file(table.read(), expected_rows)
        return materialize(totals.select(*labels, "*"), outcome)

    table.stage(new_trips, "arrivals", as_dealt=True)
    snapshots = [snapshot_totals("append", "stopped", n_rows)]
    n_rows += table.append(new_trips, "arrivals", as_dealt=True)
    snapshots.append(snapshot_totals("append", "finished", n_rows))
    distinct_trips = table.counted().drop("copies")
    table.stage(distinct_trips, "rebuild", as_dealt=True)
    snapshots.append(snapshot_totals("replace", "stopped", n_rows))
    n_rows = table.replace(distinct_trips, "rebuild", as_dealt=True)
    snapshots.append(snapshot_totals("replace", "finished", n_rows))
    return reduce(DataFrame.union, snapshots)


def compact_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly loads, compact the trip table, and return file and row counts per month."""
    table = CommittedTrips(spark, new_table_name(spark, "raw_bike_trips"))
    table.append(read_dataset(spark, data_dir, "raw_bike_trips"), "history")
    entries = read_dataset(spark, data_dir, "trip_loads")
    with scratch_scope(spark):
        for month, batch in trip_upkeep.monthly_batches(entries).items():
            table.append(batch.select(*TRIP_COLUMNS), f"load-{month}")
    table.compact()
    return trip_upkeep.totals_by_month(table)


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rows of each source file in the incoming entries and return the trip table."""
    table = _create_trip_table(spark, data_dir, layout="file")
    table.replace_files(
        read_dataset(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    )
    return table.read()


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the earliest entry of each trip not yet in the trip table and return the table."""
    table = _create_trip_table(spark, data_dir)
    trip_upkeep.merge_new_trips(read_dataset(spark, data_dir, "trip_loads"), table)
    return table.read()


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest entry of each trip and return the trip table."""
    table = _create_trip_table(spark, data_dir)
    trip_upkeep.upsert_corrections(read_dataset(spark, data_dir, "trip_loads"), table)
    return table.read()


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip table and return each distinct row with its occurrence count."""
    target = TripTable(spark, new_table_name(spark, "raw_bike_trips"))
    existing_trips = read_dataset(spark, data_dir, "raw_bike_trips")
    return trip_upkeep.repair_double_loads(existing_trips, target)


def reissued_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that reissued exports would add, remove or change in the trip table."""
    return trip_upkeep.diff_reissued_files(
        read_dataset(spark, data_dir, "raw_bike_trips"),
        read_dataset(spark, data_dir, "trip_loads"),
    )


def refresh_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the station-hour counts in monthly batches and return the result."""
    counts = StationCounts(spark, new_table_name(spark, "station_hours"))
    counts.add(read_dataset(spark, data_dir, "raw_bike_trips"), batch_id=0)
    entries = read_dataset(spark, data_dir, "trip_loads")
    with scratch_scope(spark):
        for month, batch in trip_upkeep.monthly_batches(entries).items():
            counts.add(batch, batch_id=month)
    return counts.read()


def _register_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(register_datasets(spark, data_dir, Sources.trips, Sources.stations))


def _create_trip_table(
    spark: SparkSession, data_dir: str, layout: Layout = "month"
) -> TripTable:
    table = TripTable(spark, new_table_name(spark, "raw_bike_trips"), layout)
    table.append(read_dataset(spark, data_dir, "raw_bike_trips"))
    return table
