"""Spark SQL definitions of the staging and intermediate views, for registration in a catalog."""

from pedalhouse.functions.stations import (
    PLACEHOLDER_NAMES,
    STATION_CODE,
    STATION_CODE_LENGTH,
)
from pedalhouse.models.staging import COLUMN_RENAMES, TRIP_ENDS, TRIP_FACT_COLUMNS
from pedalhouse.schemas import TRIPS

VIEW_LAYERS = ("staging", "intermediate")


def build_layer_queries(
    layer: str, trips: str, stations: str, *, by_month: bool
) -> dict[str, str]:
    """Return the SQL for each view in ``layer``, given the quoted trip and station table names.

    Set ``by_month`` if the trip table is partitioned by month. The views then derive the departure
    year and month from the partition key, so filters on them allow partition pruning.
    """
    valid_trips_query = _valid_trips_sql(trips, by_month)
    if layer == "staging":
        return {"stg_bike_trips": _staged_trips_sql(valid_trips_query, stations)}
    return {
        "int_departures": _station_counts_sql(
            valid_trips_query, stations, departures=True
        ),
        "int_arrivals": _station_counts_sql(
            valid_trips_query, stations, departures=False
        ),
    }


def _valid_trips_sql(trips: str, by_month: bool) -> str:
    """Build SQL equivalent to ``staging.get_valid_trips``, plus each endpoint's year and month."""
    exprs = {field.name: f"`{field.name}`" for field in TRIPS}
    float_cols = [field.name for field in TRIPS if field.dataType.typeName() == "float"]
    exprs |= {name: f"double({name})" for name in float_cols}
    exprs["electric_bike"] = "coalesce(electric_bike, false)"
    for end in TRIP_ENDS:
        name = f"{end}_station"
        has_code = f"left({name}, {STATION_CODE_LENGTH}) RLIKE r'{STATION_CODE}'"
        exprs[name] = (
            f"if({has_code}, substr({name}, {STATION_CODE_LENGTH + 1}), {name})"
        )
        exprs |= {f"{end}_month": f"month(`{end}`)", f"{end}_year": f"year(`{end}`)"}
    if by_month:
        exprs |= {
            "departure_month": "month_key % 100",
            "departure_year": "int(month_key DIV 100)",
        }
    columns = ", ".join(
        f"{expr} AS {COLUMN_RENAMES.get(col, col)}" for col, expr in exprs.items()
    )
    return f"""
        SELECT {columns} FROM {trips}
        WHERE departure IS NOT NULL
            AND departure_station NOT IN {PLACEHOLDER_NAMES}
            AND return_station NOT IN {PLACEHOLDER_NAMES}
    """


def _staged_trips_sql(valid_trips_query: str, stations: str) -> str:
    """Build SQL adding calendar columns and coordinates; duplicate station names fan out trips."""
    return f"""
        SELECT {", ".join(TRIP_FACT_COLUMNS)},
            {_hour_start_sql("departed_at")} AS departed_hour,
            {_day_start_sql("departed_at")} AS departed_date,
            dayofweek(departed_at) - 1 AS departed_day_of_week,
            hour(departed_at) AS departure_hour, departure_month, departure_year,
            {_hour_start_sql("returned_at")} AS returned_hour_trun,
            {_day_start_sql("returned_at")} AS returned_day_trun,
            dayofweek(returned_at) - 1 AS returned_day_of_week,
            hour(returned_at) AS return_hour, return_month, return_year,
            source_file,
            origin.longitude AS departure_longitude, origin.latitude AS departure_latitude,
            goal.longitude AS return_longitude, goal.latitude AS return_latitude
        FROM ({valid_trips_query})
        LEFT JOIN {stations} AS origin ON origin.station = departure_station
        LEFT JOIN {stations} AS goal ON goal.station = return_station
    """


def _station_counts_sql(valid_trips_query: str, stations: str, departures: bool) -> str:
    """Build SQL that aggregates staged departures or arrivals by station, coordinates and hour.

    After k loads of the station table, the staging joins fan each trip out to k * k rows. This
    query gets the same counts and averages without generating those rows, by weighting each trip
    by the join matches of its opposite endpoint and each count by those of its own station.
    Coordinates are joined after aggregation, when even a busy station has only one row per hour.
    """
    end, other_end = TRIP_ENDS if departures else reversed(TRIP_ENDS)
    event, time_prefix = (
        ("departure", "departed") if departures else ("arrival", "arrived")
    )
    return f"""
        WITH places AS (
            SELECT station, longitude, latitude, count(*) AS matches FROM {stations} GROUP BY ALL
        ), names AS (
            SELECT station, count(*) AS matches FROM {stations} GROUP BY ALL
        ), weighed AS (
            SELECT trips.*, coalesce(matches, 1) AS weight
            FROM ({valid_trips_query}) AS trips LEFT JOIN names ON station = {other_end}_station
        ), counts AS (
            SELECT {end}_station, {end}_month, {end}_year,
                {_hour_start_sql(COLUMN_RENAMES[end])} AS clock_hour,
                sum(weight) AS trips, sum(if(is_electric, weight, 0)) AS electric,
                {_weighted_mean_sql("duration_sec")} AS mean_duration,
                {_weighted_mean_sql("distance_m")} AS mean_distance
            FROM weighed GROUP BY ALL
        )
        SELECT {end}_station AS station, longitude AS {event}_longitude,
            latitude AS {event}_latitude, clock_hour AS {time_prefix}_hour,
            {_day_start_sql("clock_hour")} AS {time_prefix}_date, hour(clock_hour) AS {event}_hour,
            dayofweek(clock_hour) - 1 AS {time_prefix}_day_of_week, {end}_month AS {event}_month,
            {end}_year AS {event}_year, trips * coalesce(matches, 1) AS {event}s,
            mean_duration AS avg_{event}_duration_sec, mean_distance AS avg_{event}_distance_m
            {", electric * coalesce(matches, 1) AS electric_departures" if departures else ""}
        FROM counts LEFT JOIN places ON station = {end}_station
    """


def _weighted_mean_sql(measure: str) -> str:
    return f"try_divide(sum({measure} * weight), sum(if({measure} IS NULL, 0, weight)))"


def _day_start_sql(time_col: str) -> str:
    return f"cast(date({time_col}) AS timestamp_ntz)"


def _hour_start_sql(time_col: str) -> str:
    return f"timestampadd(HOUR, hour({time_col}), {_day_start_sql(time_col)})"
