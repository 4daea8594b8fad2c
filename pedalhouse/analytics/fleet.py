"""Per-bike reports: staff relocations, usage sessions and mileage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    dayofmonth,
    floor,
    greatest,
    lit,
)

from pedalhouse.functions.times import (
    epoch_seconds,
    hour_start,
    month_start,
    seconds_between,
)
from pedalhouse.operators.ranking import with_rank
from pedalhouse.operators.sequences import with_previous
from pedalhouse.storage import materialize


def detect_bike_relocations(trips: DataFrame) -> DataFrame:
    """Infer staff relocations where a bike's departure and previous return stations differ."""
    rides = trips.filter(col("bike_id").isNotNull()).select(
        "bike_id", "departed_at", "returned_at", "departure_station", "return_station"
    )
    order = [
        "departed_at",
        asc_nulls_last("returned_at"),
        "departure_station",
        "return_station",
    ]
    rides_with_previous = with_previous(
        rides.distinct(),
        ["bike_id"],
        slice_by=hour_start("departed_at"),
        order=order,
        columns=["returned_at", "return_station"],
    )
    left_at = col("left_at")
    next_departure = col("next_departure")
    return (
        rides_with_previous.select(
            col("bike_id").alias("bike"),
            col("previous.return_station").alias("from_station"),
            col("departure_station").alias("to_station"),
            col("previous.returned_at").alias("left_at"),
            col("departed_at").alias("next_departure"),
        )
        .filter(
            (left_at <= next_departure) & (col("from_station") != col("to_station"))
        )
        .withColumn("idle_sec", seconds_between(left_at, next_departure))
    )


def sessionize_bike_trips(
    raw_trips: DataFrame, max_pause: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Group each bike's raw trips into sessions with inactivity gaps of at most ``max_pause``.

    Trips departing in the same time bucket always share a session, as buckets are shorter than
    ``max_pause``. Pre-aggregating them limits each bike's window to one row per bucket, even for
    skewed bike ids. A trip with no return after its departure ends at its departure time.
    """
    bucket_seconds = max_pause.total_seconds() // 2
    if bucket_seconds < 1:
        raise ValueError("max_pause must be at least two seconds")
    buckets = (
        raw_trips.dropna(subset=["bike", "departure"])
        .select("bike", "departure", "return")
        .distinct()
        .groupBy("bike", floor(epoch_seconds(col("departure")) / bucket_seconds))
        .agg(
            F.min("departure").alias("started_at"),
            F.max(greatest("departure", "return")).alias("ended_at"),
            count("*").alias("trips"),
        )
    )
    bike_window = Window.partitionBy("bike").orderBy("started_at")
    latest_end = F.max("ended_at").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("after_break").over(
        bike_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        buckets.withColumn(
            "after_break", col("started_at") - latest_end > lit(max_pause)
        )
        .withColumn("session", session_id)
        .groupBy("bike", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("trips").alias("trips"),
        )
        .drop("session")
    )


def compute_bike_monthly_usage(trips: DataFrame) -> DataFrame:
    """Compute each bike's monthly usage, cumulative mileage and monthly rank by trip count."""

    def sum_positive(measure: str) -> Column:
        return F.sum(greatest(measure, lit(0.0)))

    day_bit = call_function("shiftleft", lit(1), dayofmonth("departed_at") - 1)
    monthly_totals = (
        trips.filter(col("bike_id").isNotNull())
        .groupBy(
            col("bike_id").alias("bike"), month_start("departed_at").alias("month")
        )
        .agg(
            count("*").alias("trips"),
            bit_count(bit_or(day_bit)).cast("long").alias("active_days"),
            sum_positive("duration_sec").alias("ridden_sec"),
            sum_positive("distance_m").alias("ridden_m"),
        )
    )
    odometer = F.sum("ridden_m").over(Window.partitionBy("bike").orderBy("month"))
    usage = materialize(
        monthly_totals.withColumn("odometer_m", odometer), "bike-months"
    )
    return with_rank(usage, ["month"], "trips", "wear_rank")
