"""Forecast hourly departures per station over a one-week horizon."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from pedalhouse.functions.times import (
    EPOCH,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    day_number,
    timestamp_ntz_lit,
)
from pedalhouse.storage import materialize_and_measure

# Epoch day 0 (1970-01-01) was a Thursday, so these values modulo 7 are Saturday and Sunday.
_WEEKEND_REMAINDERS = (2, 3)


def forecast_station_demand(
    trips: DataFrame, half_life_days: float = 21.0, smoothing: float = 4.0
) -> DataFrame:
    """Return predicted and actual departures for the last week, training on earlier trips.

    A *slot* is an hour of day on either a weekday or a weekend. Each forecast is the product of:

    1. The system-wide baseline for the slot, exponentially weighted over all training days with
       a half-life of ``half_life_days``.
    2. The station's share of all departures.
    3. The station's ratio of observed to expected departures in the slot. ``smoothing`` is added
       to both counts, so low-volume stations shrink towards the system-wide pattern.
    """
    hour = col("hour")
    hourly_counts, day_range = materialize_and_measure(
        trips.groupBy(
            col("departure_station").alias("station"),
            (day_number("departed_at") * HOURS_PER_DAY + F.hour("departed_at")).alias(
                "hour"
            ),
        ).agg(count("*").alias("departures")),
        "hourly-departures",
        first_day=zeroifnull(floor(F.min(hour) / HOURS_PER_DAY)),
        last_day=zeroifnull(floor(F.max(hour) / HOURS_PER_DAY)),
    )
    test_start = (day_range["last_day"] + 1) * HOURS_PER_DAY - HOURS_PER_WEEK
    training_hours = range(day_range["first_day"] * HOURS_PER_DAY, test_start)
    baseline = _compute_baseline_departures(
        hourly_counts, training_hours, half_life_days * HOURS_PER_DAY
    )

    slot_counts, totals = materialize_and_measure(
        hourly_counts.filter(hour < test_start)
        .groupBy("station", _hour_slot(hour).alias("slot"))
        .agg(F.sum("departures").alias("seen")),
        "slot-departures",
        departures=F.sum("seen"),
    )
    station_shares = slot_counts.groupBy("station").agg(
        (F.sum("seen") / totals["departures"]).alias("share")
    )
    slot_totals = slot_counts.groupBy("slot").agg(
        F.sum("seen").alias("seen_everywhere")
    )

    share = col("share")
    lift = (col("seen") + smoothing) / (share * col("seen_everywhere") + smoothing)
    test_hours = sequence(lit(test_start), lit(test_start + HOURS_PER_WEEK - 1))
    return (
        station_shares.withColumn("hour", explode(test_hours))
        .withColumn("slot", _hour_slot(hour))
        .join(slot_totals, "slot", "left")
        .join(baseline, "slot", "left")
        .join(slot_counts, ["station", "slot"], "left")
        .join(hourly_counts.filter(hour >= test_start), ["station", "hour"], "left")
        .fillna(0)
        .select(
            "station",
            timestamp_add("HOUR", hour, timestamp_ntz_lit(EPOCH)).alias(
                "forecast_hour"
            ),
            col("departures").alias("actual_departures"),
            (col("usual") * share * lift).alias("predicted_departures"),
        )
    )


def _hour_slot(hour: Column) -> Column:
    """Map an epoch hour to its slot: 0-23 on weekdays, 24-47 on weekends."""
    is_weekend = pmod(floor(hour / HOURS_PER_DAY), lit(7)).isin(*_WEEKEND_REMAINDERS)
    return is_weekend.cast("int") * HOURS_PER_DAY + pmod(hour, lit(HOURS_PER_DAY))


def _compute_baseline_departures(
    hourly_counts: DataFrame, hours: range, half_life_hours: float
) -> DataFrame:
    """Compute ``usual``, the exponentially weighted mean of system-wide departures per ``slot``.

    Outliers are capped before averaging. If ``hours`` covers only weekdays or only weekends, the
    missing day type falls back to the other.
    """
    hour, departures, weight = map(col, ("hour", "departures", "weight"))
    totals = hourly_counts.groupBy("hour").agg(F.sum("departures").alias("departures"))
    # Scale the weights because percentile() requires integer frequencies.
    weighted_median = percentile(departures, 0.5, ceil(weight * 1e9)).over(
        Window.partitionBy("slot")
    )
    hour_of_day = pmod(hour, lit(HOURS_PER_DAY)).alias("hour_of_day")

    def weighted_mean(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, weight * departures)), F.sum(when(condition, weight))
        )

    weekday = weighted_mean(col("slot") < HOURS_PER_DAY)
    weekend = weighted_mean(col("slot") >= HOURS_PER_DAY)
    return (
        hourly_counts.sparkSession.range(hours.start, hours.stop)
        .toDF("hour")
        .join(totals, "hour", "left")
        .fillna(0)
        .withColumns(
            {
                "slot": _hour_slot(hour),
                "weight": F.pow(0.5, (hours.stop - hour) / half_life_hours),
            }
        )
        .withColumn("departures", least(departures, 3 * weighted_median + 3))
        .groupBy(hour_of_day)
        .agg(
            array(coalesce(weekday, weekend), coalesce(weekend, weekday)).alias("means")
        )
        .select("hour_of_day", posexplode("means").alias("kind", "usual"))
        .select(
            (col("kind") * HOURS_PER_DAY + col("hour_of_day")).alias("slot"), "usual"
        )
    )
