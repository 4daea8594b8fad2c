"""Streaming aggregations over trip records.

Spark keeps the aggregates in checkpointed state and emits the rows that each batch updates. These
are cumulative values rather than deltas, so upserts are idempotent when a batch is replayed after
a restart. There is no watermark: trips arrive weeks late and must still be counted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_add,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pedalhouse.functions.measures import percent
from pedalhouse.functions.stations import normalize_route
from pedalhouse.functions.times import hour_start, month_key
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.models.staging import get_station_locations, get_valid_trips
from pedalhouse.operators.ranking import top_ranked
from pedalhouse.schemas import ARRIVAL_ORDER
from pedalhouse.session import estimate_task_count
from pedalhouse.sinks.tables import Table, define_view, quote_table_name
from pedalhouse.streaming.running import MicroBatch, for_each_batch

DEFAULT_GRACE_PERIOD = timedelta(hours=24)


def station_departures(
    entries: DataFrame, stations: DataFrame, table: str
) -> DataStreamWriter:
    """Aggregate departures per station and hour, enriched with the station's location."""
    target = Table(entries.sparkSession, table, ("month_key",))
    key_columns = ["station", "departed_hour"]
    totals = (
        get_valid_trips(entries)
        .groupBy(
            col("departure_station").alias("station"),
            hour_start("departed_at").alias("departed_hour"),
        )
        .agg(
            count("*").alias("departures"),
            avg("duration_sec").alias("avg_departure_duration_sec"),
            avg("distance_m").alias("avg_departure_distance_m"),
            count_if("is_electric").alias("electric_departures"),
        )
        .withColumn("month_key", month_key("departed_hour"))
    )
    columns = [
        *key_columns,
        "longitude",
        "latitude",
        *totals.drop(*key_columns).columns,
    ]

    def write_batch(batch: MicroBatch) -> None:
        enriched = batch.rows.join(get_station_locations(stations), "station", "left")
        target.upsert(enriched.select(*columns), key_columns, batch.partitions)

    return for_each_batch(totals, write_batch, "month_key")


def hourly_patterns(entries: DataFrame, table: str) -> DataStreamWriter:
    """Aggregate system-wide demand, active stations and electric share per hour.

    Streaming aggregations do not support exact distinct counts. Per-station totals are therefore
    stored in ``<table>_by_station``, and each batch rolls up the affected months from that table.
    """
    target = Table(entries.sparkSession, table, ("month_key",))
    by_station = Table(entries.sparkSession, f"{table}_by_station", ("month_key",))
    is_departure = col("is_departure")
    totals = (
        build_station_events(get_valid_trips(entries))
        .groupBy("station", hour_start("time").alias("activity_hour"))
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
            count_if(is_departure & col("is_electric")).alias("electric"),
        )
        .withColumn("month_key", month_key("activity_hour"))
    )

    def write_batch(batch: MicroBatch) -> None:
        by_station.upsert(batch.rows, ["station", "activity_hour"], batch.partitions)
        target.replace_partitions(
            by_station.read_partitions(batch.partitions)
            .groupBy("activity_hour", "month_key")
            .agg(
                F.sum("departures").alias("total_departures"),
                F.sum("arrivals").alias("total_arrivals"),
                count("*").alias("active_stations"),
                percent(F.sum("electric"), F.sum("departures")).alias("electric_pct"),
            )
        )

    return for_each_batch(totals, write_batch, "month_key")


def top_routes(
    entries: DataFrame, table: str, window_hours: int = 3, n: int = 3
) -> DataStreamWriter:
    """Rank the ``n`` busiest undirected routes, including ties, in windows that slide hourly.

    The state and ``<table>_by_hour`` hold one count per route and hour, from which each batch
    recomputes the affected windows. Counts never decrease, so a route can enter the top ``n`` only
    when its own count changes. Ranking the previous top routes together with the top updated
    routes therefore gives an exact result.

    Hourly counts are repartitioned by route before being exploded into windows, with the number of
    partitions scaled to the row count. Busy routes cause no skew, as each has one row per hour.
    """
    target = Table(entries.sparkSession, table, ("month_key",))
    by_hour = Table(entries.sparkSession, f"{table}_by_hour", ("month_key",))
    route_columns = ["station_a", "station_b"]
    key_columns = ["window_start", *route_columns]
    totals = (
        get_valid_trips(entries)
        .groupBy(
            hour_start("departed_at").alias("hour"),
            *normalize_route("departure_station", "return_station"),
        )
        .agg(count("*").alias("trip_count"))
        .withColumn("month_key", month_key("hour"))
    )

    def explode_windows(counts: DataFrame) -> DataFrame:
        shifted = counts.withColumn("shift", explode(lit(list(range(window_hours)))))
        return shifted.withColumn(
            "window_start", timestamp_add("HOUR", -col("shift"), "hour")
        )

    def write_batch(batch: MicroBatch) -> None:
        by_hour.upsert(batch.rows, ["hour", *route_columns], batch.partitions)
        last_hour = timestamp_add("HOUR", lit(window_hours - 1), "window_start")
        months = explode_windows(batch.rows.select("hour").distinct()).agg(
            collect_set(month_key("window_start")), collect_set(month_key(last_hour))
        )
        start_months, end_months = months.first()
        stored = by_hour.read_partitions({*start_months, *end_months}).select(
            "hour", *route_columns, "trip_count"
        )
        changed_keys = batch.rows.select(
            "hour", *route_columns, lit(True).alias("is_changed")
        )
        hourly_counts = stored.unionByName(changed_keys, allowMissingColumns=True)
        num_partitions = estimate_task_count(
            entries.sparkSession, hourly_counts.count() * window_hours
        )
        updated_counts = (
            explode_windows(hourly_counts.repartition(num_partitions, *route_columns))
            .groupBy(*key_columns)
            .agg(
                F.sum("trip_count").alias("trip_count"),
                bool_or("is_changed").alias("rose"),
            )
            .filter("rose")
        )
        top_updated = top_ranked(
            updated_counts, ["window_start"], "trip_count", n, "route_rank"
        )
        candidates = top_updated.select(*key_columns, "trip_count")
        if target.exists():
            previous_top = target.read_partitions(start_months).select(
                *candidates.columns
            )
            latest_count = F.max("trip_count").alias("trip_count")
            candidates = (
                previous_top.union(candidates).groupBy(*key_columns).agg(latest_count)
            )
        ranked = top_ranked(candidates, ["window_start"], "trip_count", n, "route_rank")
        target.replace_partitions(
            ranked.withColumn("month_key", month_key("window_start"))
        )

    return for_each_batch(totals, write_batch, "month_key")


def bike_positions(
    entries: DataFrame, table: str, compact_every: int = 50
) -> DataStreamWriter:
    """Track the return station of each bike's latest trip, even if records arrive out of order.

    Each batch appends only the updated bikes to ``<table>_log``, and ``table`` is a view of the
    latest row per bike. Every ``compact_every`` batches, the log is compacted to those rows.
    """
    spark = entries.sparkSession
    changelog = Table(spark, f"{table}_log", ("generation",))
    latest_trip = F.max(
        struct("departed_at", *ARRIVAL_ORDER, "returned_at", "return_station")
    )
    positions = (
        get_valid_trips(entries)
        .filter(col("bike_id").isNotNull())
        .groupBy(col("bike_id").alias("bike"))
        .agg(
            latest_trip["return_station"].alias("station"),
            latest_trip["departed_at"].alias("last_departure"),
            latest_trip["returned_at"].alias("last_return"),
            count("*").alias("n_entries"),
        )
    )
    changelog.prepare(positions.withColumn("generation", lit(0)).schema)
    latest_exprs = ", ".join(
        f"max_by({name}, n_entries) AS {name}" for name in positions.columns[1:]
    )
    define_view(
        spark,
        table,
        f"SELECT bike, {latest_exprs} FROM {quote_table_name(changelog.name)} GROUP BY bike",
    )

    def write_batch(batch: MicroBatch) -> None:
        generation, batches_since_compaction = divmod(batch.number, compact_every)
        rows = (
            batch.rows
            if batches_since_compaction
            else batch.rows.unionByName(spark.table(table))
        )
        changelog.append(rows.withColumn("generation", lit(generation)))
        if not batches_since_compaction:
            changelog.drop_partitions(
                [key for key in changelog.partitions() if key != (str(generation),)]
            )

    return for_each_batch(positions, write_batch)


def closing_counts(
    entries: DataFrame, table: str, grace: timedelta = DEFAULT_GRACE_PERIOD
) -> DataStreamWriter:
    """Count on-time and late-arriving trips per departure hour.

    A trip is late if it is loaded more than ``grace`` after that hour ends. Lateness is based on
    ``loaded_at`` rather than a watermark, so it does not depend on batch boundaries.
    """
    is_late = _is_late(grace)
    totals = (
        get_valid_trips(entries)
        .groupBy(hour_start("departed_at").alias("departed_hour"))
        .agg(
            count_if(~is_late).alias("on_time_trips"),
            count_if(is_late).alias("late_trips"),
            F.max(when(is_late, col("loaded_at"))).alias("last_late_at"),
        )
        .withColumn("month_key", month_key("departed_hour"))
    )
    target = Table(entries.sparkSession, table, ("month_key",))

    def write_batch(batch: MicroBatch) -> None:
        target.upsert(batch.rows, ["departed_hour"], batch.partitions)

    return for_each_batch(totals, write_batch, "month_key")


def late_trips(
    entries: DataFrame, table: str, grace: timedelta = DEFAULT_GRACE_PERIOD
) -> DataStreamWriter:
    """Write the trips that ``closing_counts`` counts as late to a table partitioned by batch."""
    target = Table(entries.sparkSession, table, ("batch_id",))
    late_records = get_valid_trips(entries).filter(_is_late(grace))
    return for_each_batch(
        late_records, lambda batch: target.replace_partitions(batch.stamp(batch.rows))
    )


def _is_late(grace: timedelta) -> Column:
    return col("loaded_at") - hour_start("departed_at") > lit(
        timedelta(hours=1) + grace
    )
