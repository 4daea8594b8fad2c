"""Intermediate layer: hourly aggregates of valid trips by station or route.

Each model uses the hour as its only time grouping key and derives the other calendar columns after
aggregating, which keeps shuffled rows narrow. Hours with no activity have no row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, stack, when

from pedalhouse.functions.stations import route_key, normalize_route
from pedalhouse.functions.times import calendar_parts, day_start, hour_start


def trip_ends(trips: DataFrame) -> DataFrame:
    """Unpivot trips to one row per endpoint, adding ``station``, ``time`` and ``is_departure``."""
    departure = ("departure_station", "departed_at", lit(True))
    arrival = ("return_station", "returned_at", lit(False))
    return trips.select(
        "*",
        stack(lit(2), *departure, *arrival).alias("station", "time", "is_departure"),
    )


def build_station_events(trips: DataFrame) -> DataFrame:
    """Return trip endpoints that have a timestamp; a null return time yields no arrival event."""
    return trip_ends(trips).filter(col("time").isNotNull())


def station_hours(trips: DataFrame) -> DataFrame:
    """Aggregate departures and arrivals by station and hour in one scan and one shuffle."""
    is_departure = col("is_departure")

    def avg_if(condition: Column, measure: str) -> Column:
        return avg(when(condition, col(measure)))

    counts = (
        build_station_events(trips)
        .groupBy("station", hour_start("time").alias("activity_hour"))
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
            count("*").alias("total_activity"),
            avg_if(is_departure, "duration_sec").alias("avg_departure_duration_sec"),
            avg_if(is_departure, "distance_m").alias("avg_departure_distance_m"),
            avg_if(~is_departure, "duration_sec").alias("avg_arrival_duration_sec"),
            avg_if(~is_departure, "distance_m").alias("avg_arrival_distance_m"),
            count_if(is_departure & col("is_electric")).alias("electric_departures"),
        )
    )
    station, hour, *measures = counts.columns
    return counts.select(
        station,
        hour,
        day_start(hour).alias("activity_date"),
        *calendar_parts(hour),
        *measures,
    )


def route_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips by undirected route and departure hour; round trips form their own routes."""
    counts = trips.groupBy(
        *normalize_route("departure_station", "return_station"),
        hour_start("departed_at").alias("departed_hour"),
    ).agg(
        count("*").alias("trip_count"),
        avg("duration_sec").alias("avg_duration_sec"),
        avg("distance_m").alias("avg_distance_m"),
        count_if("is_electric").alias("electric_trips"),
    )
    station_a, station_b, hour, *measures = counts.columns
    route_key_col, *calendar_cols = route_hour_derived_columns()
    return counts.select(
        station_a, station_b, route_key_col, hour, *calendar_cols, *measures
    )


def route_hour_derived_columns() -> list[Column]:
    """Return the ``route_flows`` columns that are derived from its grouping key."""
    return [
        route_key("station_a", "station_b").alias("route_key"),
        day_start("departed_hour").alias("departed_date"),
        *calendar_parts("departed_hour"),
    ]
