"""Reports on route popularity and trip duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    max_by,
    to_date,
    try_divide,
    when,
)

from pedalhouse.functions.stations import route_key
from pedalhouse.operators.quantiles import exact_quantiles
from pedalhouse.operators.ranking import top_ranked
from pedalhouse.storage import materialize

DIRECTED_ROUTE = ["departure_station", "return_station"]


def get_top_routes_per_hour(route_flows: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` busiest undirected routes per hour, including ties."""
    route_cols = ("station_a", "station_b", "route_key")
    counts = route_flows.select("departed_hour", *route_cols, "trip_count")
    return top_ranked(counts, ["departed_hour"], "trip_count", n, "hourly_rank")


def get_top_routes_per_day(route_flows: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` busiest undirected routes per day, with their peak hour and trip share."""
    flows = route_flows.withColumn("day", to_date("departed_hour"))
    busiest_hour_sort_key = col("trip_count") * 100 - col("hour_of_day")
    daily_route_counts = flows.groupBy("day", "station_a", "station_b").agg(
        F.sum("trip_count").alias("trip_count"),
        max_by("hour_of_day", busiest_hour_sort_key).alias("busiest_hour"),
    )
    daily_totals = flows.groupBy("day").agg(F.sum("trip_count").alias("day_trips"))
    return (
        top_ranked(daily_route_counts, ["day"], "trip_count", n, "day_rank")
        .join(daily_totals, "day")
        .select(
            "day",
            "station_a",
            "station_b",
            route_key("station_a", "station_b").alias("route_key"),
            "trip_count",
            "day_rank",
            "busiest_hour",
            (col("trip_count") / col("day_trips")).alias("day_share"),
        )
    )


def build_directed_route_matrix(trips: DataFrame) -> DataFrame:
    """Build an origin-destination matrix of trip counts, origin shares and reverse trip counts."""
    count = col("trips")
    origin_window = Window.partitionBy("departure_station")
    pair_window = Window.partitionBy(least(*DIRECTED_ROUTE), greatest(*DIRECTED_ROUTE))
    is_round_trip = col("departure_station") == col("return_station")
    reverse_trips = when(is_round_trip, count).otherwise(
        F.sum(count).over(pair_window) - count
    )
    route_stats = exact_quantiles(
        trips,
        DIRECTED_ROUTE,
        "duration_sec",
        {"median_duration_sec": 0.5},
        trips=F.count("*"),
        metres=F.sum("distance_m"),
        measured_trips=F.count("distance_m"),
    )
    return route_stats.select(
        *DIRECTED_ROUTE,
        count,
        (count / F.sum(count).over(origin_window)).alias("origin_share"),
        reverse_trips.alias("reverse_trips"),
        "median_duration_sec",
        try_divide("metres", "measured_trips").alias("avg_distance_m"),
    )


def detect_route_duration_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return trips with durations over ``iqr_multiplier`` IQRs outside their route's quartiles.

    Routes with fewer than ``min_trips`` non-null durations have no baseline and are skipped.
    """
    quartiles = exact_quantiles(
        trips, DIRECTED_ROUTE, "duration_sec", {"q1_sec": 0.25, "q3_sec": 0.75}
    )
    baselines = materialize(
        quartiles.filter(col("n_values") >= min_trips), "route-quartiles"
    )
    duration = col("duration_sec")
    q1 = col("q1_sec")
    q3 = col("q3_sec")
    margin = iqr_multiplier * (q3 - q1)
    side = when(duration > q3 + margin, "long").when(duration < q1 - margin, "short")
    return (
        trips.join(baselines, DIRECTED_ROUTE)
        .select(
            "departed_at",
            "bike_id",
            *DIRECTED_ROUTE,
            duration,
            q1,
            q3,
            side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )
