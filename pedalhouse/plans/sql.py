"""Reference DuckDB queries that compute the jobs' expected output from the source tables."""

from pedalhouse.ingest.sql import DEDUPE_EXPORT_ROWS
from pedalhouse.models import sql as models
from pedalhouse.schemas import TRIP_COLUMNS
from pedalhouse.sources.sql import LISTED_STATIONS, SNAPSHOT_STATION_LOCATIONS

IS_COMPLETE = """
departure IS NOT NULL AND departure_station IS NOT NULL AND return_station IS NOT NULL
"""

_TRIP_COLUMNS_SQL = ", ".join(f'"{name}"' for name in TRIP_COLUMNS)
_TRIP_JOIN_CONDITION = """
stored.departure = entry.departure AND stored.departure_station = entry.departure_station
AND stored.bike IS NOT DISTINCT FROM entry.bike
"""

RESUME_TRIP_LOAD = (
    f"SELECT {_TRIP_COLUMNS_SQL} FROM ({DEDUPE_EXPORT_ROWS}) WHERE {IS_COMPLETE}"
)

INGEST_STATION_FEED = f"SELECT station, longitude, latitude FROM ({LISTED_STATIONS})"

REPLACE_STATIONS = f"{INGEST_STATION_FEED} QUALIFY position = max(position) OVER ()"

UPSERT_STATIONS = f"""
WITH known AS (
    FROM (SELECT DISTINCT station FROM stations WHERE station IS NOT NULL)
    LEFT JOIN ({models.STATION_LOCATIONS}) USING (station)),
latest AS (SELECT DISTINCT ON (station) * FROM ({SNAPSHOT_STATION_LOCATIONS}) ORDER BY position DESC)
SELECT station, coalesce(latest.longitude, known.longitude) AS longitude,
    coalesce(latest.latitude, known.latitude) AS latitude, fetched_at AS last_seen_at,
    CASE WHEN known.station IS NULL THEN 'inserted'
        WHEN latest.station IS NULL
            OR latest.longitude = known.longitude AND latest.latitude = known.latitude THEN 'kept'
        ELSE 'updated' END AS action
FROM known FULL JOIN latest USING (station)
"""

_VIEW_TOTALS = f"""
SELECT view_name, date_trunc('month', hour)::DATE AS month, count(*) AS n_rows,
    sum(trips)::BIGINT AS trips, count(DISTINCT station) AS n_stations,
    sum(if(coordinates IS NULL, 0, trips))::BIGINT AS located_trips
FROM (
    SELECT 'stg_bike_trips', departure_station, departed_hour, 1,
        departure_longitude + departure_latitude FROM ({models.STAGE_TRIPS})
    UNION ALL
    SELECT 'int_departures', station, departed_hour, departures,
        departure_longitude + departure_latitude FROM ({models.STATION_DEPARTURES})
    UNION ALL
    SELECT 'int_arrivals', station, arrived_hour, arrivals,
        arrival_longitude + arrival_latitude FROM ({models.STATION_ARRIVALS})
) AS views(view_name, station, hour, trips, coordinates)
GROUP BY ALL
"""

PUBLISH_MODEL_VIEWS = f"SELECT * EXCLUDE (located_trips) FROM ({_VIEW_TOTALS})"

_TRIPS_WITH_NEW_LOADS = (
    f"FROM main.raw_bike_trips UNION ALL SELECT {_TRIP_COLUMNS_SQL} FROM trip_loads"
)

PUBLISH_LASTING_VIEWS = f"""
SELECT 'published' AS phase, * FROM ({_VIEW_TOTALS})
UNION ALL
SELECT 'trips_loaded', * FROM (WITH raw_bike_trips AS ({_TRIPS_WITH_NEW_LOADS}) {_VIEW_TOTALS})
UNION ALL
SELECT 'stations_replaced', * FROM (
    WITH raw_bike_trips AS ({_TRIPS_WITH_NEW_LOADS}), stations AS ({REPLACE_STATIONS}) {_VIEW_TOTALS})
"""

COMMIT_TRIP_WRITES = f"""
SELECT operation, outcome, source_file, count(*) AS n_rows,
    count(DISTINCT (departure, bike, departure_station)) AS n_keys,
    sum(covered_distance_m::DOUBLE) AS total_distance_m, max(departure) AS last_departure
FROM (
    SELECT 'append' AS operation, 'stopped' AS outcome, * FROM raw_bike_trips
    UNION ALL SELECT 'append', 'finished', * FROM ({_TRIPS_WITH_NEW_LOADS})
    UNION ALL SELECT 'replace', 'stopped', * FROM ({_TRIPS_WITH_NEW_LOADS})
    UNION ALL SELECT DISTINCT 'replace', 'finished', * FROM ({_TRIPS_WITH_NEW_LOADS}))
GROUP BY ALL
"""

# Assumes every month is smaller than the target file size.
COMPACT_TRIP_TABLE = f"""
SELECT date_trunc('month', departure)::DATE AS month, 1::BIGINT AS n_files, count(*) AS n_rows,
    count(DISTINCT ({_TRIP_COLUMNS_SQL})) AS distinct_rows, sum(covered_distance_m::DOUBLE) AS total_distance_m
FROM ({_TRIPS_WITH_NEW_LOADS}) GROUP BY ALL
"""

PUBLISH_MART_TABLES = f"""
SELECT mart, year(hour)::INT AS year, month(hour)::INT AS month_of_year, count(*) AS n_rows,
    sum(trips)::BIGINT AS trips, min(hour) AS first_hour, max(hour) AS last_hour
FROM (
    SELECT 'hourly_patterns', departed_hour, total_departures FROM ({models.HOURLY_PATTERNS})
    UNION ALL
    SELECT 'popular_routes', departed_hour, trip_count FROM ({models.POPULAR_ROUTES})
    UNION ALL
    SELECT 'station_activity', activity_hour, departures FROM ({models.STATION_ACTIVITY})
) AS marts(mart, hour, trips)
GROUP BY ALL
"""

EXPORT_TRIPS_TO_WAREHOUSE = "SELECT * FROM raw_bike_trips"

APPEND_TRIP_LOADS = f"""
SELECT {_TRIP_COLUMNS_SQL}, loaded_at FROM trip_loads UNION ALL SELECT *, NULL FROM raw_bike_trips
"""

REPLACE_REISSUED_FILES = f"""
SELECT {_TRIP_COLUMNS_SQL} FROM trip_loads
UNION ALL
SELECT * FROM raw_bike_trips WHERE source_file NOT IN (SELECT source_file FROM trip_loads)
"""

MERGE_NEW_TRIPS = f"""
WITH entry AS (
    SELECT DISTINCT ON (departure, bike, departure_station) {_TRIP_COLUMNS_SQL} FROM trip_loads
    WHERE {IS_COMPLETE} ORDER BY loaded_at, entry_id)
SELECT * FROM raw_bike_trips
UNION ALL
SELECT * FROM entry ANTI JOIN raw_bike_trips stored ON {_TRIP_JOIN_CONDITION}
"""

UPSERT_TRIP_CORRECTIONS = f"""
WITH entry AS (
    SELECT DISTINCT ON (departure, bike, departure_station) {_TRIP_COLUMNS_SQL}, loaded_at FROM trip_loads
    WHERE {IS_COMPLETE} ORDER BY loaded_at DESC, entry_id DESC)
SELECT * FROM entry
UNION ALL
SELECT *, NULL FROM raw_bike_trips stored ANTI JOIN entry ON {_TRIP_JOIN_CONDITION}
"""

REPAIR_DOUBLE_LOADS = "SELECT *, count(*) AS copies FROM raw_bike_trips GROUP BY ALL"

REISSUED_FILE_DIFF = f"""
WITH entries AS (SELECT {_TRIP_COLUMNS_SQL} FROM trip_loads),
differing AS (
    SELECT DISTINCT source_file, departure, bike, departure_station
    FROM ((FROM raw_bike_trips EXCEPT FROM entries) UNION (FROM entries EXCEPT FROM raw_bike_trips))
    WHERE source_file IN (
        SELECT source_file FROM entries INTERSECT SELECT source_file FROM raw_bike_trips)),
sides AS (SELECT *, true AS is_old FROM raw_bike_trips UNION ALL SELECT *, false FROM entries)
SELECT d.*,
    CASE WHEN bool_and(is_old) THEN 'removed' WHEN bool_or(is_old) THEN 'changed'
        ELSE 'added' END AS change,
    count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
FROM differing d JOIN sides s ON s.source_file = d.source_file
    AND s.departure IS NOT DISTINCT FROM d.departure AND s.bike IS NOT DISTINCT FROM d.bike
    AND s.departure_station IS NOT DISTINCT FROM d.departure_station
GROUP BY ALL
"""

REFRESH_STATION_HOURS = models.over_trips(
    """
    SELECT station, date_trunc('hour', time) AS activity_hour,
        count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
        count(*) AS total_activity,
        avg(duration_sec) FILTER (departs) AS avg_departure_duration_sec,
        count(*) FILTER (departs AND electric_bike) AS electric_departures
    FROM events GROUP BY ALL
    """,
    source=f"({APPEND_TRIP_LOADS})",
)
