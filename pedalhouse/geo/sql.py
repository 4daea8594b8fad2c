"""DuckDB reference SQL for station history and map layer queries over the source tables."""

from pedalhouse.models.sql import (
    ROUTE_FLOWS,
    STATION_HOURS,
    STATION_LOCATIONS,
    over_trips,
)
from pedalhouse.sources.sql import SNAPSHOT_STATION_LOCATIONS, USABLE_SNAPSHOTS

STATION_LOCATION_HISTORY = f"""
WITH runs AS (
    SELECT station, longitude, latitude, min(fetched_at) AS valid_from,
        max(position) AS last_position, count(*) AS n_snapshots
    FROM (
        SELECT *, position - row_number() OVER (
            PARTITION BY station, longitude, latitude ORDER BY position) AS run
        FROM ({SNAPSHOT_STATION_LOCATIONS}))
    GROUP BY station, longitude, latitude, run)
SELECT station, (row_number() OVER (PARTITION BY station ORDER BY last_position))::INT AS version,
    longitude, latitude, valid_from, fetched_at AS valid_to, n_snapshots
FROM runs LEFT JOIN ({USABLE_SNAPSHOTS}) ON position = last_position + 1
"""

_GEOCODED_TRIP_COLUMNS = """
departure AS departed_at, "return" AS returned_at, bike AS bike_id, departure_station,
return_station, source_file, a.longitude AS departure_longitude, a.latitude AS departure_latitude,
b.longitude AS return_longitude, b.latitude AS return_latitude
"""

GEOCODE_TRIPS_UNIQUE = over_trips(f"""
WITH places AS ({STATION_LOCATIONS})
SELECT {_GEOCODED_TRIP_COLUMNS} FROM trips
LEFT JOIN places a ON a.station = departure_station
LEFT JOIN places b ON b.station = return_station
""")

GEOCODE_TRIPS_AS_OF = over_trips(f"""
WITH places AS (
    SELECT DISTINCT ON (station, fetched_at) * FROM ({SNAPSHOT_STATION_LOCATIONS}) ORDER BY position DESC)
SELECT {_GEOCODED_TRIP_COLUMNS} FROM trips
ASOF LEFT JOIN places a ON a.station = departure_station AND a.fetched_at <= departure
ASOF LEFT JOIN places b ON b.station = return_station AND b.fetched_at <= "return"
""")

ROUTE_FLOW_LINES = over_trips(f"""
WITH places AS (
    SELECT *, radians(longitude::DOUBLE) AS x, radians(latitude::DOUBLE) AS y
    FROM ({STATION_LOCATIONS}))
SELECT date_trunc('month', departure)::DATE AS month, station_a, station_b,
    a.longitude AS longitude_a, a.latitude AS latitude_a,
    b.longitude AS longitude_b, b.latitude AS latitude_b,
    count(*) FILTER (departure_station = station_a) AS a_to_b,
    count(*) FILTER (departure_station = station_b) AS b_to_a, count(*) AS trip_count,
    2 * 6371000 * asin(sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2)) AS straight_m
FROM routes JOIN places a ON a.station = station_a JOIN places b ON b.station = station_b
WHERE station_a <> station_b GROUP BY ALL
""")

STATION_WEEK_FRAMES = over_trips(f"""
WITH dates AS (
    SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY)) AS date
    FROM events),
weekdays AS (SELECT dayofweek(date) AS day_of_week, count(*) AS n_dates FROM dates GROUP BY ALL),
frames AS (
    SELECT *, (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day
    FROM (SELECT *, unnest(range(168)) AS slot FROM ({STATION_LOCATIONS})))
SELECT f.station, f.day_of_week, hour_of_day, longitude, latitude,
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    count(departs) / max(n_dates) AS trips_per_hour
FROM frames f LEFT JOIN weekdays USING (day_of_week)
LEFT JOIN events e ON e.station = f.station AND dayofweek(time) * 24 + hour(time) = slot
GROUP BY ALL
""")

MAP_CELL_DEMAND = over_trips(f"""
SELECT cells_per_degree, floor(longitude::DOUBLE * cells_per_degree)::BIGINT AS cell_x,
    floor(latitude::DOUBLE * cells_per_degree)::BIGINT AS cell_y, departure::DATE AS day,
    count(*) AS departures, count(*) FILTER (electric_bike) AS electric_departures,
    count(DISTINCT departure_station) AS active_stations
FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM trips)
LEFT JOIN ({STATION_LOCATIONS}) ON station = departure_station GROUP BY ALL
""")

EXPORT_MAP_DOCUMENTS = f"""
WITH places AS ({STATION_LOCATIONS}),
features AS (
    SELECT activity_hour, 'Point' AS geometry_type, station AS name, total_activity AS trips,
        longitude, latitude, NULL::FLOAT AS end_longitude, NULL::FLOAT AS end_latitude,
        [station] AS ends
    FROM ({STATION_HOURS}) JOIN places USING (station)
    UNION ALL
    SELECT departed_hour, 'LineString', route_key, trip_count,
        a.longitude, a.latitude, b.longitude, b.latitude, [station_a, station_b]
    FROM ({ROUTE_FLOWS})
    JOIN places a ON a.station = station_a JOIN places b ON b.station = station_b
    WHERE station_a <> station_b)
SELECT activity_hour,
    (row_number() OVER (
        PARTITION BY activity_hour ORDER BY geometry_type DESC, trips DESC, ends
    ))::INT AS feature_no,
    * EXCLUDE (activity_hour, ends)
FROM features
"""
