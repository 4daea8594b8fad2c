"""Station analytics: daily flow imbalance, idle periods and demand anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    first,
    greatest,
    hour,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    to_date,
    when,
)

from pedalhouse.functions.times import day_number, seconds_between
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.operators.balances import aggregate_events_to_spans, merge_spans
from pedalhouse.operators.frames import sliding_total


def compute_station_daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute daily net flow per station and the bikes and free docks required at midnight."""
    event_spans = aggregate_events_to_spans(
        build_station_events(trips), ["station"], "time", rises=~col("is_departure")
    ).withColumns({"day": to_date("start"), "hour": hour("start")})
    daily_spans = merge_spans(
        merge_spans(event_spans, ["station", "day", "hour"]), ["station", "day"]
    )
    return daily_spans.select(
        "station",
        "day",
        col("falls").alias("departures"),
        col("rises").alias("arrivals"),
        (col("rises") - col("falls")).alias("net_flow"),
        greatest(-col("low"), lit(0)).alias("bikes_needed"),
        greatest(col("high"), lit(0)).alias("docks_needed"),
    )


def station_idle_spells(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Find periods of at least ``min_days`` days with no departures or arrivals at a station.

    A period still open at the latest departure in the dataset has a null ``idle_until``. Qualifying
    gaps cannot fall within one day, so only each station's first and last daily events are compared.
    """
    daily_bounds = (
        build_station_events(trips)
        .groupBy("station", to_date("time"))
        .agg(F.min("time").alias("first_event"), F.max("time").alias("idle_from"))
    )
    next_event = lead("first_event").over(
        Window.partitionBy("station").orderBy("first_event")
    )
    idle_end = coalesce("idle_until", trips.agg(F.max("departed_at")).scalar())
    return (
        daily_bounds.select("station", "idle_from", next_event.alias("idle_until"))
        .withColumn("idle_hours", seconds_between(col("idle_from"), idle_end) / 3600)
        .filter(col("idle_hours") >= 24 * min_days)
    )


def detect_station_demand_anomalies(
    trips: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when a station's departure count is an outlier against its rolling baseline.

    Days without departures count as 0. The z-score check compares squared integers, so rounding
    never flags a count that is exactly on the threshold.
    """
    day = col("day")
    departures = col("departures")
    station_window = Window.partitionBy("station").orderBy("day")
    active_days = (
        trips.groupBy(
            col("departure_station").alias("station"),
            day_number("departed_at").alias("day"),
        )
        .agg(F.count("*").alias("departures"))
        .withColumns(
            {
                "first_day": first(day).over(station_window),
                "next_day": lead(day).over(station_window),
            }
        )
    )

    # Limit zero-filling: an idle day can only be anomalous if its baseline includes an active day.
    last_day = trips.agg(day_number(F.max("departed_at"))).scalar()
    idle_days = least(coalesce(col("next_day") - 1, last_day) - day, lit(baseline_days))
    offset = col("offset")
    daily_counts = (
        active_days.withColumn("idle_days", idle_days)
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .withColumns(
            {
                "day": day + offset,
                "departures": when(offset == 0, departures).otherwise(0),
            }
        )
    )

    baseline_frame = (station_window.rangeBetween, -baseline_days, -1)
    count = departures.cast("decimal(13, 0)")
    total = col("total").cast("decimal(15, 0)")
    scaled_deviation = baseline_days * count - total
    scaled_variance = baseline_days * col("squares") - total * total
    is_anomaly = scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance
    return (
        daily_counts.withColumns(
            {
                "total": sliding_total(F.sum(departures), *baseline_frame),
                "squares": sliding_total(F.sum(count * count), *baseline_frame),
            }
        )
        .filter(
            (day >= col("first_day") + baseline_days)
            & (scaled_variance > 0)
            & is_anomaly
        )
        .select(
            "station",
            date_from_unix_date(day).alias("day"),
            departures,
            (col("total") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            (scaled_deviation / sqrt(scaled_variance)).alias("z_score"),
        )
    )
