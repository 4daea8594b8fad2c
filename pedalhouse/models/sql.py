"""Reference DuckDB queries that compute each model's expected output from the source tables."""

VALID_TRIPS = r"""
SELECT * REPLACE (
    coalesce(electric_bike, false) AS electric_bike,
    regexp_replace(departure_station, '^[0-9]{4}[ \t\n\v\f\r]', '') AS departure_station,
    regexp_replace(return_station, '^[0-9]{4}[ \t\n\v\f\r]', '') AS return_station,
    covered_distance_m::DOUBLE AS covered_distance_m,
    duration_sec::DOUBLE AS duration_sec)
FROM source
WHERE departure IS NOT NULL
  AND departure_station NOT IN ('', 'nan') AND return_station NOT IN ('', 'nan')
"""

STATION_LOCATIONS = """
SELECT DISTINCT ON (station) station, longitude, latitude FROM stations
WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
ORDER BY station, longitude, latitude
"""


def over_trips(query: str, source: str = "raw_bike_trips") -> str:
    """Wrap ``query`` with CTEs for the valid ``trips``, ``events`` and ``routes`` of ``source``."""
    return f"""
    WITH source AS (FROM {source}),
    trips AS ({VALID_TRIPS}),
    events AS (
        SELECT *, departure_station AS station, departure AS time, true AS departs FROM trips
        UNION ALL
        SELECT *, return_station, "return", false FROM trips WHERE "return" IS NOT NULL),
    routes AS (
        SELECT *, least(departure_station, return_station) AS station_a,
            greatest(departure_station, return_station) AS station_b,
            station_a || ' <-> ' || station_b AS route_key
        FROM trips)
    FROM ({query})
    """


def _calendar_columns_sql(time_col: str) -> str:
    return f"""hour({time_col})::INT AS hour_of_day, dayofweek({time_col})::INT AS day_of_week,
        month({time_col})::INT AS month_of_year, year({time_col})::INT AS year"""


ELECTRIC_PCT = """
(20000 * count(*) FILTER (departs AND electric_bike) + count(*) FILTER (departs))
    // (2 * nullif(count(*) FILTER (departs), 0)) / 100.0
"""

_STAGED_COLUMNS = """
departure AS departed_at, "return" AS returned_at, bike AS bike_id,
coalesce(electric_bike, false) AS is_electric, departure_station, return_station, membership_type,
covered_distance_m::DOUBLE AS distance_m, duration_sec::DOUBLE AS duration_sec,
departure_temperature_c::DOUBLE AS departure_temp_c, return_temperature_c::DOUBLE AS return_temp_c,
stopover_duration_sec::DOUBLE AS stopover_duration_sec,
number_of_stopovers::DOUBLE AS number_of_stopovers,
date_trunc('hour', departure) AS departed_hour, departure::DATE::TIMESTAMP AS departed_date,
dayofweek(departure)::INT AS departed_day_of_week, hour(departure)::INT AS departure_hour,
month(departure)::INT AS departure_month, year(departure)::INT AS departure_year,
date_trunc('hour', "return") AS returned_hour_trun, "return"::DATE::TIMESTAMP AS returned_day_trun,
dayofweek("return")::INT AS returned_day_of_week, hour("return")::INT AS return_hour,
month("return")::INT AS return_month, year("return")::INT AS return_year, source_file
"""

STAGE_TRIPS = over_trips(f"""
SELECT {_STAGED_COLUMNS}, a.longitude AS departure_longitude, a.latitude AS departure_latitude,
    b.longitude AS return_longitude, b.latitude AS return_latitude
FROM trips
LEFT JOIN stations a ON a.station = departure_station
LEFT JOIN stations b ON b.station = return_station
""")


def _parse_epoch_sql(column: str) -> str:
    prefix = f'left("{column}", 10)'
    return rf"""CASE
        WHEN regexp_full_match({prefix}, '\d+')
        THEN make_timestamp(TRY_CAST({prefix} AS BIGINT) * 1000000)
        WHEN regexp_full_match({prefix}, '\d\d\d\d-\d\d-\d\d')
        THEN TRY_CAST({prefix} AS TIMESTAMP) END AS "{column}" """


STAGE_EPOCH_TRIPS = f"""
SELECT {_STAGED_COLUMNS}, loaded_at
FROM (
    SELECT * REPLACE ({_parse_epoch_sql("departure")}, {_parse_epoch_sql("return")}) FROM epoch_trips
    WHERE departure IS NOT NULL AND departure_station IS NOT NULL AND return_station IS NOT NULL)
"""

STATION_DEPARTURES = f"""
SELECT departure_station AS station, departure_longitude, departure_latitude, departed_hour,
    departed_date, departure_hour, departed_day_of_week, departure_month, departure_year,
    count(*) AS departures, avg(duration_sec) AS avg_departure_duration_sec,
    avg(distance_m) AS avg_departure_distance_m,
    count(*) FILTER (is_electric) AS electric_departures
FROM ({STAGE_TRIPS}) GROUP BY ALL
"""

STATION_ARRIVALS = f"""
SELECT return_station AS station, return_longitude AS arrival_longitude,
    return_latitude AS arrival_latitude, date_trunc('hour', returned_at) AS arrived_hour,
    returned_at::DATE::TIMESTAMP AS arrived_date, hour(returned_at)::INT AS arrival_hour,
    dayofweek(returned_at)::INT AS arrived_day_of_week, month(returned_at)::INT AS arrival_month,
    year(returned_at)::INT AS arrival_year, count(*) AS arrivals,
    avg(duration_sec) AS avg_arrival_duration_sec, avg(distance_m) AS avg_arrival_distance_m
FROM ({STAGE_TRIPS}) GROUP BY ALL
"""

STATION_HOURS = over_trips(f"""
SELECT station, date_trunc('hour', time) AS activity_hour, time::DATE::TIMESTAMP AS activity_date,
    {_calendar_columns_sql("time")},
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    count(*) AS total_activity,
    avg(duration_sec) FILTER (departs) AS avg_departure_duration_sec,
    avg(covered_distance_m) FILTER (departs) AS avg_departure_distance_m,
    avg(duration_sec) FILTER (NOT departs) AS avg_arrival_duration_sec,
    avg(covered_distance_m) FILTER (NOT departs) AS avg_arrival_distance_m,
    count(*) FILTER (departs AND electric_bike) AS electric_departures
FROM events GROUP BY ALL
""")

ROUTE_FLOWS = over_trips(f"""
SELECT station_a, station_b, route_key, date_trunc('hour', departure) AS departed_hour,
    departure::DATE::TIMESTAMP AS departed_date, {_calendar_columns_sql("departure")},
    count(*) AS trip_count, avg(duration_sec) AS avg_duration_sec,
    avg(covered_distance_m) AS avg_distance_m, count(*) FILTER (electric_bike) AS electric_trips
FROM routes GROUP BY ALL
""")

HOURLY_PATTERNS = over_trips(f"""
WITH means AS (
    SELECT activity_hour, avg(avg_departure_duration_sec) AS seconds,
        avg(avg_departure_distance_m) AS metres
    FROM ({STATION_HOURS}) GROUP BY ALL)
SELECT activity_hour AS departed_hour, time::DATE::TIMESTAMP AS departed_date, {_calendar_columns_sql("time")},
    count(*) FILTER (departs) AS total_departures, count(*) FILTER (NOT departs) AS total_arrivals,
    count(*) AS total_activity, max(seconds) AS avg_duration_sec, max(metres) AS avg_distance_m,
    count(*) FILTER (departs AND electric_bike) AS electric_departures,
    count(DISTINCT station) AS active_stations, {ELECTRIC_PCT} AS electric_pct
FROM events JOIN means ON activity_hour = date_trunc('hour', time) GROUP BY ALL
""")

HOURLY_PATTERNS_WEIGHTED = over_trips("""
SELECT departed_hour, count(*) AS total_departures, avg(seconds) AS avg_duration_sec,
    avg(metres) AS avg_distance_m
FROM (
    SELECT date_trunc('hour', departure) AS departed_hour, avg(duration_sec) OVER own AS seconds,
        avg(covered_distance_m) OVER own AS metres
    FROM trips WINDOW own AS (PARTITION BY departure_station, date_trunc('hour', departure)))
GROUP BY ALL
""")

POPULAR_ROUTES = f"""
SELECT *, (rank() OVER in_hour)::INT AS hourly_rank, (rank() OVER in_day)::INT AS daily_rank
FROM ({ROUTE_FLOWS})
WINDOW in_hour AS (PARTITION BY departed_hour ORDER BY trip_count DESC),
    in_day AS (PARTITION BY departed_date ORDER BY trip_count DESC)
"""

STATION_HOUR_PROFILE = over_trips("""
SELECT station, hour(time)::INT AS hour_of_day, count(*) AS total_hourly_activity,
    (rank() OVER (PARTITION BY station ORDER BY count(*) DESC))::INT AS hour_rank,
    hour_rank = 1 AS is_peak, count(*) / sum(count(*)) OVER (PARTITION BY station) AS activity_share
FROM events GROUP BY station, hour_of_day
""")

STATION_PEAK_HOURS = f"""
SELECT station, hour_of_day AS peak_hour, total_hourly_activity AS peak_hour_activity
FROM ({STATION_HOUR_PROFILE}) WHERE is_peak
"""

STATION_ACTIVITY = f"""
SELECT hours.*, total_activity AS trips_per_hour, peak_hour, peak_hour_activity,
    avg(total_activity) OVER (same_hour ROWS 6 PRECEDING) AS rolling_7d_avg_activity,
    avg(total_activity) OVER (any_hour ROWS 29 PRECEDING) AS rolling_30d_avg_activity
FROM ({STATION_HOURS}) hours JOIN ({STATION_PEAK_HOURS}) USING (station)
WINDOW same_hour AS (PARTITION BY station, hour_of_day ORDER BY activity_hour, peak_hour),
    any_hour AS (PARTITION BY station ORDER BY activity_hour, peak_hour)
"""

STATION_TRENDS_BY_DAYS = f"""
SELECT station, activity_hour, total_activity, peak_hour,
    avg(total_activity) OVER (same_hour RANGE INTERVAL 6 DAY PRECEDING) AS rolling_7d_avg_activity,
    avg(total_activity) OVER (any_hour RANGE INTERVAL 29 DAY PRECEDING) AS rolling_30d_avg_activity
FROM ({STATION_HOURS})
JOIN (SELECT station, min(peak_hour) AS peak_hour FROM ({STATION_PEAK_HOURS}) GROUP BY ALL)
    USING (station)
WINDOW same_hour AS (PARTITION BY station, hour_of_day ORDER BY activity_date),
    any_hour AS (PARTITION BY station ORDER BY activity_date)
"""
