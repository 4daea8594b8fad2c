"""DuckDB reference queries for the data quality checks, run against the source tables."""

from pedalhouse.models.sql import over_trips

STAGING_REJECTS = """
SELECT *, CASE WHEN departure IS NULL THEN 'no_departure'
    WHEN coalesce(departure_station, '') IN ('', 'nan') THEN 'bad_departure_station'
    WHEN coalesce(return_station, '') IN ('', 'nan') THEN 'bad_return_station' END AS reason
FROM raw_bike_trips WHERE reason IS NOT NULL
"""

TRIP_QUALITY_CHECKS = """
SELECT source_file, check_name, count(fails) AS tested, count(*) FILTER (fails) AS failed
FROM (
    SELECT source_file, "return" < departure AS return_before_departure,
        duration_sec <= 0 AS duration_not_positive,
        abs(duration_sec - (epoch_us("return") - epoch_us(departure)) / 1e6) > 120
            AS duration_mismatch,
        covered_distance_m < 0 AS negative_distance,
        CASE WHEN covered_distance_m IS NOT NULL
            THEN duration_sec > 0 AND covered_distance_m > 15 * duration_sec::DOUBLE END AS too_fast
    FROM raw_bike_trips
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (
    return_before_departure, duration_not_positive, duration_mismatch, negative_distance, too_fast))
GROUP BY ALL
"""

OVERLAPPING_BIKE_TRIPS = """
WITH rides AS (
    SELECT DISTINCT bike, departure, "return" FROM raw_bike_trips WHERE "return" > departure)
SELECT a.bike, a.departure AS first_departure, a."return" AS first_return,
    b.departure AS second_departure, b."return" AS second_return,
    (epoch_us(least(a."return", b."return")) - epoch_us(b.departure)) / 1e6 AS overlap_sec
FROM rides a JOIN rides b
    ON a.bike = b.bike AND a.departure <= b.departure AND b.departure < a."return"
WHERE a.departure < b.departure OR a."return" < b."return"
"""

GEOCODE_MATCH_REPORT = over_trips("""
WITH mentions(station, kind, place) AS (
    SELECT departure_station, 'departure', NULL FROM trips
    UNION ALL
    SELECT return_station, 'return', NULL FROM trips
    UNION ALL
    SELECT station, 'row', CASE WHEN longitude + latitude IS NOT NULL THEN [longitude, latitude] END
    FROM stations WHERE station IS NOT NULL)
SELECT station, count(*) FILTER (kind = 'departure') AS departures,
    count(*) FILTER (kind = 'return') AS returns, count(*) FILTER (kind = 'row') AS station_rows,
    count(DISTINCT place) AS locations,
    CASE WHEN station_rows = 0 THEN 'unmatched' WHEN departures + returns = 0 THEN 'unused'
        WHEN station_rows > 1 THEN 'repeated' WHEN locations = 0 THEN 'no_coordinates'
        ELSE 'ok' END AS status
FROM mentions GROUP BY station
""")
