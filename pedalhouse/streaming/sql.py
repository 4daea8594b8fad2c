"""DuckDB batch queries equivalent to the final output of each streaming job."""

from functools import partial

from pedalhouse.models.sql import ELECTRIC_PCT, STATION_LOCATIONS, over_trips
from pedalhouse.plans.sql import IS_COMPLETE
from pedalhouse.sources.sql import SNAPSHOT_STATION_LOCATIONS, USABLE_SNAPSHOTS

_over_trip_loads = partial(over_trips, source="trip_loads")

STREAM_UNIQUE_TRIPS = f"""
SELECT * FROM (
    SELECT DISTINCT ON (departure, bike, departure_station) * FROM trip_loads
    ORDER BY loaded_at, entry_id)
WHERE {IS_COMPLETE}
"""

STREAM_STATION_DEPARTURES = _over_trip_loads(f"""
SELECT departure_station AS station, date_trunc('hour', departure) AS departed_hour, longitude,
    latitude, count(*) AS departures, avg(duration_sec) AS avg_departure_duration_sec,
    avg(covered_distance_m) AS avg_departure_distance_m,
    count(*) FILTER (electric_bike) AS electric_departures
FROM trips LEFT JOIN ({STATION_LOCATIONS}) places ON places.station = departure_station
GROUP BY ALL
""")

STREAM_HOURLY_PATTERNS = _over_trip_loads(f"""
SELECT date_trunc('hour', time) AS activity_hour, count(*) FILTER (departs) AS total_departures,
    count(*) FILTER (NOT departs) AS total_arrivals, count(DISTINCT station) AS active_stations,
    {ELECTRIC_PCT} AS electric_pct
FROM events GROUP BY ALL
""")

STREAM_TOP_ROUTES = _over_trip_loads("""
SELECT *, (rank() OVER (PARTITION BY window_start ORDER BY trip_count DESC))::INT AS route_rank
FROM (
    SELECT date_trunc('hour', departure) - to_hours(back) AS window_start, station_a, station_b,
        count(*) AS trip_count
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM routes) GROUP BY ALL)
QUALIFY route_rank <= 3
""")

STREAM_BIKE_POSITIONS = _over_trip_loads("""
SELECT DISTINCT ON (bike) bike, return_station AS station, departure AS last_departure,
    "return" AS last_return, count(*) OVER (PARTITION BY bike) AS n_entries
FROM trips WHERE bike IS NOT NULL ORDER BY departure DESC, loaded_at DESC, entry_id DESC
""")

STREAM_LATE_TRIPS = _over_trip_loads("""
SELECT departed_hour, count(*) FILTER (NOT late) AS on_time_trips,
    count(*) FILTER (late) AS late_trips, max(loaded_at) FILTER (late) AS last_late_at
FROM (
    SELECT loaded_at, date_trunc('hour', departure) AS departed_hour,
        loaded_at > departed_hour + INTERVAL 25 HOUR AS late
    FROM trips)
GROUP BY ALL
""")

STREAM_STATION_CHANGES = f"""
WITH now AS (SELECT position, station, longitude, latitude FROM ({SNAPSHOT_STATION_LOCATIONS})),
before AS (SELECT * REPLACE (position + 1 AS position) FROM now)
SELECT snapshot_id, fetched_at, station,
    CASE WHEN before.longitude IS NULL THEN 'added' WHEN now.longitude IS NULL THEN 'removed'
        ELSE 'moved' END AS change,
    now.longitude, now.latitude
FROM now FULL JOIN before USING (position, station) JOIN ({USABLE_SNAPSHOTS}) USING (position)
WHERE (now.longitude = before.longitude AND now.latitude = before.latitude) IS NOT TRUE
"""
