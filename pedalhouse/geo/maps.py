"""Map layers: flow lines, animation frames for a typical week and a heatmap grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
)

from pedalhouse.functions.stations import great_circle_m, normalize_route
from pedalhouse.functions.times import HOURS_PER_DAY, day_of_week, month_start
from pedalhouse.models.intermediate import build_station_events
from pedalhouse.models.staging import get_station_locations


def build_route_flow_lines(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return monthly trip counts per direction and the great-circle distance of each route.

    Round trips and routes with missing station coordinates are excluded.
    """
    origin = col("departure_station")
    destination = col("return_station")
    locations = get_station_locations(stations)
    coordinates = ("longitude_a", "latitude_a", "longitude_b", "latitude_b")
    return (
        trips.groupBy(
            month_start("departed_at").alias("month"),
            *normalize_route(origin, destination)
        )
        .agg(
            count_if(origin < destination).alias("a_to_b"),
            count_if(origin > destination).alias("b_to_a"),
        )
        .withColumn("trip_count", col("a_to_b") + col("b_to_a"))
        .filter(col("trip_count") > 0)
        .join(locations.toDF("station_a", "longitude_a", "latitude_a"), "station_a")
        .join(locations.toDF("station_b", "longitude_b", "latitude_b"), "station_b")
        .select(
            "month",
            "station_a",
            "station_b",
            *coordinates,
            "a_to_b",
            "b_to_a",
            "trip_count"
        )
        .withColumn("straight_m", great_circle_m(*coordinates))
    )


def station_week_frames(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return activity per geocoded station for all 168 hours of the week, zero-filling gaps.

    ``trips_per_hour`` is averaged over all occurrences of that weekday in the dataset's date range.
    """
    events = build_station_events(trips)
    join_keys = ["station", "day_of_week", "hour_of_day"]
    counts = events.groupBy(
        "station",
        day_of_week("time").alias("day_of_week"),
        hour("time").alias("hour_of_day"),
    ).agg(
        count_if("is_departure").alias("departures"),
        count_if(~col("is_departure")).alias("arrivals"),
    )
    frames = (
        get_station_locations(stations)
        .withColumn("day_of_week", explode(sequence(lit(0), lit(6))))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
    )

    earliest = least("departed_at", "returned_at")
    latest = greatest("departed_at", "returned_at")
    time_range = trips.agg(
        struct(F.min(earliest).alias("start"), F.max(latest).alias("end"))
    ).scalar()
    start = col("history.start")
    end = col("history.end")
    weekday_offset = pmod(col("day_of_week") - day_of_week(start), lit(7))
    n_dates = floor((datediff(end, start) - weekday_offset) / 7) + 1
    activity = col("departures") + col("arrivals")
    return (
        frames.join(counts, join_keys, "left")
        .fillna(0, ["departures", "arrivals"])
        .withColumn("history", time_range)
        .withColumn("trips_per_hour", try_divide(activity, n_dates))
        .drop("history")
    )


def compute_map_cell_demand(
    trips: DataFrame,
    stations: DataFrame,
    cells_per_degree: Sequence[int] = (16, 64, 256),
) -> DataFrame:
    """Count daily departures per grid cell at each zoom level.

    Stations without coordinates are grouped into a null cell.
    """
    daily_counts = trips.groupBy(
        col("departure_station").alias("station"), to_date("departed_at").alias("day")
    ).agg(count("*").alias("departures"), count_if("is_electric").alias("electric"))
    cell_x, cell_y = (
        floor(col(axis).cast("double") * col("cells_per_degree"))
        for axis in ("longitude", "latitude")
    )
    return (
        daily_counts.join(get_station_locations(stations), "station", "left")
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            "cells_per_degree", cell_x.alias("cell_x"), cell_y.alias("cell_y"), "day"
        )
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("electric").alias("electric_departures"),
            count("*").alias("active_stations"),
        )
    )
