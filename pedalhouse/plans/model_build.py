"""Publish the models: staging and intermediate layers as views, marts as materialized tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from pedalhouse.errors import ModelBuildError
from pedalhouse.functions.times import month_start
from pedalhouse.models import intermediate, marts, staging
from pedalhouse.models.views import VIEW_LAYERS, build_layer_queries
from pedalhouse.sinks.tables import (
    Table,
    define_view,
    ensure_database,
    quote_table_name,
)
from pedalhouse.sources.jdbc import JdbcTable, read_jdbc
from pedalhouse.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

# Trip count expression for each model; the staging view has one row per trip.
_TRIP_COUNTS = {
    "stg_bike_trips": "1",
    "int_departures": "departures",
    "int_arrivals": "arrivals",
    "hourly_patterns": "total_departures",
    "popular_routes": "trip_count",
    "station_activity": "departures",
}
# Station column, hour column and coordinate column prefix for each view.
_VIEW_KEYS = {
    "stg_bike_trips": ("departure_station", "departed_hour", "departure"),
    "int_departures": ("station", "departed_hour", "departure"),
    "int_arrivals": ("station", "arrived_hour", "arrival"),
}


@dataclass(frozen=True)
class Sources:
    """Catalog names of the two source tables. Uses the current database if none is given."""

    database: str | None = None
    trips: str = "raw_bike_trips"
    stations: str = "stations"

    @property
    def trip_table(self) -> str:
        return self._qualified(self.trips)

    @property
    def station_table(self) -> str:
        return self._qualified(self.stations)

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table


def jdbc_sources(
    spark: SparkSession, trips: JdbcTable, stations: str = "stations"
) -> Sources:
    """Register the trip and station tables of a JDBC database as temporary source views."""
    sources = Sources(trips="warehouse_trips", stations="warehouse_stations")
    read_jdbc(spark, trips, split_by="departure").createOrReplaceTempView(sources.trips)
    read_jdbc(spark, replace(trips, table=stations)).createOrReplaceTempView(
        sources.stations
    )
    return sources


def publish_views(
    spark: SparkSession,
    sources: Sources,
    layers: Sequence[str] = VIEW_LAYERS,
    retry_delay_sec: float = 0,
    database: str | None = None,
) -> None:
    """Create or replace the views of ``layers``, staging first. The views reflect later loads.

    Views are persistent if ``database`` is given, and session-scoped temporary views otherwise.
    A failed layer is retried once; a second failure raises ``ModelBuildError``.
    """
    if unknown := set(layers) - set(VIEW_LAYERS):
        raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {VIEW_LAYERS}")
    for layer in sorted(layers, key=VIEW_LAYERS.index):
        for is_retry in (False, True):
            try:
                _publish_layer(spark, sources, layer, database)
                break
            except (PySparkException, Py4JJavaError) as error:
                if is_retry:
                    raise ModelBuildError(
                        f"The {layer} layer failed twice: {error}"
                    ) from error
                log.warning(
                    "The %s layer failed and will be tried again: %s", layer, error
                )
                sleep(retry_delay_sec)


def reconcile_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Count rows, trips, stations and geocoded trips per view and month; trip totals must match."""

    def aggregate_by_station_month(view: str) -> DataFrame:
        station_col, hour_col, prefix = _VIEW_KEYS[view]
        trip_count = expr(_TRIP_COUNTS[view])
        is_geocoded = (
            col(f"{prefix}_longitude").isNotNull()
            & col(f"{prefix}_latitude").isNotNull()
        )
        return (
            spark.table(f"{database}.{view}" if database else view)
            .groupBy(
                col(station_col).alias("station"), month_start(hour_col).alias("month")
            )
            .agg(
                lit(view).alias("view_name"),
                count("*").alias("n_rows"),
                F.sum(trip_count).alias("trips"),
                F.sum(when(is_geocoded, trip_count).otherwise(0)).alias(
                    "located_trips"
                ),
            )
        )

    return (
        reduce(DataFrame.unionByName, map(aggregate_by_station_month, _VIEW_KEYS))
        .groupBy("view_name", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("trips").alias("trips"),
            count("*").alias("n_stations"),
            F.sum("located_trips").alias("located_trips"),
        )
    )


def publish_marts(raw_trips: DataFrame, database: str) -> dict[str, int]:
    """Rebuild the three mart tables in ``database`` from raw trips and return their row counts.

    The marts are independent, so they are written concurrently.
    """
    spark = raw_trips.sparkSession
    trips = staging.get_valid_trips(raw_trips)
    ensure_database(spark, database)

    def write_mart(mart: str, df: DataFrame) -> int:
        return _get_mart_table(spark, database, mart).replace(
            df, sort_by=marts.MART_SORT_COLUMNS[mart]
        )

    def write_routes(mart: str, flows: DataFrame) -> int:
        # A scratch scope only tracks folders created by its own thread.
        with scratch_scope(spark):
            flows = materialize(flows, "route-flows")
            routes = marts.popular_routes(flows, ordered=False, store_ranks=True)
            # Equivalent to ordering by hourly rank, but reuses Spark's existing sort order.
            sort_order = "departed_hour", desc("trip_count")
            return _get_mart_table(spark, database, mart).replace(
                routes, sort_order, as_dealt=True
            )

    with scratch_scope(spark), ThreadPoolExecutor() as pool:
        futures = {}

        def submit_write(
            mart: str, df: DataFrame, writer: Callable[..., int] = write_mart
        ) -> None:
            futures[mart] = pool.submit(
                inheritable_thread_target(spark)(writer), mart, df
            )

        submit_write("popular_routes", intermediate.route_flows(trips), write_routes)
        station_hours = materialize(intermediate.station_hours(trips), "station-hours")
        submit_write("station_activity", marts.station_activity(station_hours))
        submit_write("hourly_patterns", marts.hourly_patterns(station_hours))
        row_counts = {mart: future.result() for mart, future in futures.items()}
    log.info("Rebuilt the marts in %s: %s", database, row_counts)
    return row_counts


def reconcile_marts(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, trip count and first and last hour per mart table and month."""

    def summarize_mart(mart: str) -> DataFrame:
        hour_col = marts.MART_SORT_COLUMNS[mart][0]
        return (
            _get_mart_table(spark, database, mart)
            .read()
            .groupBy(lit(mart).alias("mart"), "year", "month_of_year")
            .agg(
                count("*").alias("n_rows"),
                F.sum(_TRIP_COUNTS[mart]).alias("trips"),
                F.min(hour_col).alias("first_hour"),
                F.max(hour_col).alias("last_hour"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_mart, marts.MART_SORT_COLUMNS))


def _publish_layer(
    spark: SparkSession, sources: Sources, layer: str, database: str | None
) -> None:
    has_month_key = "month_key" in spark.table(sources.trip_table).columns
    tables = quote_table_name(sources.trip_table), quote_table_name(
        sources.station_table
    )
    views = build_layer_queries(layer, *tables, by_month=has_month_key)
    if database:
        ensure_database(spark, database)
    for name, query in views.items():
        if database:
            define_view(spark, f"{database}.{name}", query)
        else:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    log.info("Published the %s layer: %s", layer, ", ".join(views))


def _get_mart_table(spark: SparkSession, database: str, mart: str) -> Table:
    return Table(spark, f"{database}.{mart}", ("year", "month_of_year"))
