"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pedalhouse.errors import NoUsableSnapshotError, PedalhouseError
from pedalhouse.functions.cells import layout_rewrite
from pedalhouse.geo.documents import write_map_documents
from pedalhouse.models.staging import get_valid_trips
from pedalhouse.models.views import VIEW_LAYERS
from pedalhouse.plans import model_build, station_load, trip_load
from pedalhouse.plans.model_build import Sources
from pedalhouse.schemas import CORE_COLUMNS
from pedalhouse.session import build_session
from pedalhouse.sinks.committed_trips import (
    DEFAULT_FILE_BYTES,
    CommittedTrips,
    valid_write_name,
)
from pedalhouse.sinks.jdbc import append_jdbc
from pedalhouse.sinks.tables import ensure_database
from pedalhouse.sinks.trip_table import TripTable
from pedalhouse.sources.feed import fetch_snapshot, read_saved_responses
from pedalhouse.sources.headers import DEFAULT_RULES
from pedalhouse.sources.jdbc import JdbcTable
from pedalhouse.streaming import live_loads, running

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "sources",
    "ingest",
    "models",
    "quality",
    "geo",
    "analytics",
    "streaming",
    "network",
    "learning",
)

# Read credentials from environment variables to keep them out of process listings.
JDBC_CREDENTIALS = {
    "user": "PEDALHOUSE_JDBC_USER",
    "password": "PEDALHOUSE_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status.

    If no session is provided, create one backed by the Hive metastore so tables persist across runs.
    """
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pedalhouse").setLevel(logging.INFO)
    spark_conf = {"spark.sql.catalogImplementation": "hive", **dict(options.conf)}
    try:
        options.run(spark or build_session(options.master, spark_conf), options)
    except (PedalhouseError, AnalysisException, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = [
        import_module(f"pedalhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def _load_trips(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of CSV and Excel exports into the trip table."""
    trip_load.load_trip_exports(
        spark,
        options.folder,
        _targets(spark, options).trip_table,
        staging_dir=options.staging_dir,
        strict=options.strict,
        replace_files=options.replace_files,
        commit_as=options.commit_as,
        report_table=options.report_table,
        **_input_rules(options),
    )


def _watch_trips(spark: SparkSession, options: Namespace) -> None:
    """Load exports into the trip table as they land in a folder."""
    table = _targets(spark, options).trip_table
    writer = live_loads.build_export_ingest_writer(
        spark, options.folder, table, **_input_rules(options)
    )
    if options.once:
        running.catch_up(spark, {options.checkpoint: writer})
    else:
        writer = writer.trigger(processingTime=f"{options.every} seconds")
        running.start(spark, writer, options.checkpoint).awaitTermination()


def _compact_trips(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a trip table that was loaded with --commit-as."""
    months = CommittedTrips(spark, _targets(spark, options).trip_table).compact(
        options.file_bytes
    )
    log.info("Rewrote %d months: %s", len(months), months)


def _load_stations(spark: SparkSession, options: Namespace) -> None:
    """Load the station feed into the station table."""
    is_url = options.source.startswith(("http://", "https://"))
    feed = (fetch_snapshot if is_url else read_saved_responses)(spark, options.source)
    table = _targets(spark, options).station_table
    if options.mode == "replace":
        station_load.replace_stations(feed, table)
    elif options.mode == "upsert":
        station_load.upsert_stations(feed, table).groupBy("action").count().show()
    elif not station_load.append_stations(feed, table).snapshots:
        raise NoUsableSnapshotError(f"No response from {options.source} is usable")


def _publish_views(spark: SparkSession, options: Namespace) -> None:
    """Keep the staging and intermediate views in the catalog, for any later session to query."""
    layers = [options.layer] if options.layer else VIEW_LAYERS
    database = options.into or options.database
    model_build.publish_views(
        spark, _targets(spark, options), layers, database=database
    )


def _build_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the three mart tables from the trip table."""
    trips = spark.table(_sources(spark, options).trip_table)
    model_build.publish_marts(trips, options.into or options.database)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the tables and the views stg_bike_trips, int_departures and int_arrivals."""
    model_build.publish_views(spark, _sources(spark, options))
    _write_or_show(spark.sql(options.statement), options.output)


def _export_tables(spark: SparkSession, options: Namespace) -> None:
    """Append tables to the tables of the same names in a SQL database."""
    for table in options.tables:
        source = f"{options.database}.{table}"
        target = _jdbc_table(options, table)
        df = (
            TripTable(spark, source).read()
            if table == options.trip_table
            else spark.table(source)
        )
        log.info("Wrote %d rows to %s", append_jdbc(df, target), target.qualified_name)


def _export_map(spark: SparkSession, options: Namespace) -> None:
    """Write a GeoJSON document for every hour, in place of an earlier export in the folder."""
    tables = _targets(spark, options)
    trips = get_valid_trips(spark.table(tables.trip_table))
    write_map_documents(trips, spark.table(tables.station_table), options.folder)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet datasets."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _list_queries() -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _input_rules(options: Namespace) -> dict:
    rules = DEFAULT_RULES.with_headers(dict(options.header))
    return {"rules": rules, "time_layouts": options.time_layout}


def _sources(spark: SparkSession, options: Namespace) -> Sources:
    if not options.jdbc_url:
        return Sources(options.database, options.trip_table, options.station_table)
    trip_table = _jdbc_table(options, options.trip_table)
    return model_build.jdbc_sources(spark, trip_table, options.station_table)


def _targets(spark: SparkSession, options: Namespace) -> Sources:
    ensure_database(spark, options.database)
    return Sources(options.database, options.trip_table, options.station_table)


def _jdbc_table(options: Namespace, table: str) -> JdbcTable:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in JDBC_CREDENTIALS.items()
        if env_var in os.environ
    }
    return JdbcTable(options.jdbc_url, options.jdbc_schema, table, credentials)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _parse_header_mapping(text: str) -> tuple[str, str]:
    header, separator, column = text.rpartition("=")
    if not separator or column not in CORE_COLUMNS:
        raise ArgumentTypeError(
            f"{text!r} is not HEADER=COLUMN with one of {CORE_COLUMNS}"
        )
    return header, column


def _make_validated_type(validator: Callable[[str], object]) -> Callable[[str], str]:
    def validate_argument(text: str) -> str:
        try:
            validator(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error
        return text

    return validate_argument


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pedalhouse", description="Bike-share trip analytics on Spark."
    )
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--database", default="default", help="the database of both tables"
    )
    parser.add_argument("--trip-table", default=Sources.trips)
    parser.add_argument("--station-table", default=Sources.stations)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    output_help = (
        "write the result to this new Parquet folder instead of showing its start"
    )

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load-trips", _load_trips)
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--staging-dir", help="keep the typed, unique rows in this folder"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on a fractional id or duration"
    )
    load_parser.add_argument(
        "--report-table", help="append each file's verdict and dropped headers here"
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--replace-files", action="store_true", help="replace each file's old rows"
    )
    mode_group.add_argument(
        "--commit-as",
        type=_make_validated_type(valid_write_name),
        help="load all or nothing, once per name",
    )

    watch_parser = add_command("watch-trips", _watch_trips)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder to resume from"
    )
    watch_parser.add_argument(
        "--every", type=int, default=60, help="seconds between looks at the folder"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when all files are loaded"
    )

    for ingest_parser in (load_parser, watch_parser):
        add_rule = partial(ingest_parser.add_argument, action="append", default=[])
        add_rule(
            "--header",
            type=_parse_header_mapping,
            metavar="HEADER=COLUMN",
            help="accept one more header",
        )
        add_rule(
            "--time-layout",
            type=_make_validated_type(layout_rewrite),
            help="such as 'd/M/yyyy H:mm'",
        )

    compact_parser = add_command("compact-trips", _compact_trips)
    compact_parser.add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="target size"
    )

    stations_parser = add_command("load-stations", _load_stations)
    stations_parser.add_argument(
        "source", help="the feed's URL, or a folder of saved *.json responses"
    )
    stations_parser.add_argument(
        "--mode", choices=["append", "replace", "upsert"], default="append"
    )

    views_parser = add_command("publish-views", _publish_views)
    views_parser.add_argument("--layer", choices=VIEW_LAYERS, help="only this layer")
    views_parser.add_argument("--into", help="another database for the views")

    marts_parser = add_command("build-marts", _build_marts)
    marts_parser.add_argument("--into", help="another database for the marts")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", help=output_help)

    export_parser = add_command("export", _export_tables)
    export_parser.add_argument("jdbc_url")
    export_parser.add_argument("tables", nargs="+")

    for jdbc_source_parser in (marts_parser, sql_parser):
        jdbc_source_parser.add_argument(
            "--jdbc-url", help="read trips and stations from this SQL database"
        )
    for jdbc_parser in (marts_parser, sql_parser, export_parser):
        jdbc_parser.add_argument("--jdbc-schema", default="public")

    add_command("export-map", _export_map).add_argument("folder")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help=output_help)

    add_command("queries", _list_queries)
    return parser
