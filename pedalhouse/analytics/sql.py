"""Reference implementations of the reports in DuckDB SQL over the source tables.

The ``EXACT_`` queries provide the ground truth for validating the approximate reports.
"""

from pedalhouse.models.sql import POPULAR_ROUTES, ROUTE_FLOWS, over_trips

TOP_ROUTES_PER_HOUR = f"""
SELECT departed_hour, station_a, station_b, route_key, trip_count, hourly_rank
FROM ({POPULAR_ROUTES}) WHERE hourly_rank <= 3
"""

TOP_ROUTES_PER_DAY = f"""
SELECT day, station_a, station_b, route_key, trips AS trip_count,
    (rank() OVER (PARTITION BY day ORDER BY trips DESC))::INT AS day_rank, busiest_hour,
    trips / sum(trips) OVER (PARTITION BY day) AS day_share
FROM (
    SELECT departed_date::DATE AS day, station_a, station_b, route_key,
        sum(trip_count)::BIGINT AS trips,
        first(hour_of_day ORDER BY trip_count DESC, hour_of_day) AS busiest_hour
    FROM ({ROUTE_FLOWS}) GROUP BY ALL)
QUALIFY day_rank <= 3
"""

DIRECTED_ROUTE_MATRIX = over_trips("""
WITH pairs AS (
    SELECT departure_station, return_station, count(*) AS trips,
        quantile_cont(duration_sec, 0.5) AS seconds, avg(covered_distance_m) AS metres
    FROM trips GROUP BY ALL)
SELECT p.departure_station, p.return_station, p.trips,
    p.trips / sum(p.trips) OVER (PARTITION BY p.departure_station) AS origin_share,
    coalesce(back.trips, 0) AS reverse_trips, p.seconds AS median_duration_sec,
    p.metres AS avg_distance_m
FROM pairs p LEFT JOIN pairs back
    ON back.departure_station = p.return_station AND back.return_station = p.departure_station
""")

ROUTE_DURATION_OUTLIERS = over_trips("""
SELECT departure AS departed_at, bike AS bike_id, departure_station, return_station, duration_sec,
    q1_sec, q3_sec, CASE WHEN duration_sec > q3_sec THEN 'long' ELSE 'short' END AS side
FROM trips JOIN (
    SELECT departure_station, return_station, quantile_cont(duration_sec, 0.25) AS q1_sec,
        quantile_cont(duration_sec, 0.75) AS q3_sec
    FROM trips GROUP BY ALL HAVING count(duration_sec) >= 8
) USING (departure_station, return_station)
WHERE greatest(duration_sec - q3_sec, q1_sec - duration_sec) > 1.5 * (q3_sec - q1_sec)
""")

MEMBERSHIP_CUBE = over_trips("""
SELECT grouping(month, membership_type, electric_bike)::INT AS level, month, membership_type,
    electric_bike AS is_electric, count(*) AS trips,
    count(*) FILTER (number_of_stopovers > 0) AS stopover_trips,
    avg(duration_sec) AS avg_duration_sec, sum(covered_distance_m) AS total_distance_m
FROM (SELECT *, date_trunc('month', departure)::DATE AS month FROM trips)
GROUP BY CUBE (month, membership_type, electric_bike) HAVING count(*) > 0
""")

DEMAND_BY_TEMPERATURE = over_trips("""
SELECT (floor(median_c / 5) * 5)::INT AS band_c, dayofweek(day) IN (0, 6) AS is_weekend,
    count(DISTINCT day) AS n_days, count(*) AS trips, count(*) / n_days AS trips_per_day,
    avg(duration_sec) AS avg_duration_sec
FROM trips JOIN (
    SELECT departure::DATE AS day, quantile_cont(departure_temperature_c::DOUBLE, 0.5) AS median_c
    FROM trips GROUP BY ALL
) ON day = departure::DATE
GROUP BY band_c, is_weekend
""")

PEAK_TRIPS_IN_PROGRESS = over_trips("""
WITH steps(time, step) AS (
    SELECT time, if(departs, 1, -1) FROM events WHERE "return" > departure
    UNION ALL
    SELECT date_trunc('hour', departure), 0 FROM trips)
SELECT date_trunc('hour', time) AS hour_start, count(*) FILTER (step = 1) AS departures,
    max(under_way)::BIGINT AS peak_trips, first(time ORDER BY under_way DESC, time) AS peak_at
FROM (SELECT *, sum(step) OVER (ORDER BY time) AS under_way FROM steps)
GROUP BY ALL HAVING departures > 0
""")

STATION_DAILY_IMBALANCE = over_trips("""
SELECT station, time::DATE AS day, count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals, arrivals - departures AS net_flow,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (
    SELECT *, sum(if(departs, -1, 1)) OVER (PARTITION BY station, time::DATE ORDER BY time)
        AS balance
    FROM events)
GROUP BY station, day
""")

STATION_IDLE_SPELLS = over_trips("""
SELECT *, (epoch_us(coalesce(idle_until, (SELECT max(departure) FROM trips)))
    - epoch_us(idle_from)) / 3600e6 AS idle_hours
FROM (
    SELECT station, time AS idle_from,
        lead(time) OVER (PARTITION BY station ORDER BY time) AS idle_until
    FROM (SELECT DISTINCT station, time FROM events))
WHERE idle_hours >= 72
""")

STATION_DEMAND_ANOMALIES = over_trips("""
WITH calendar AS (
    SELECT station, unnest(generate_series(
        first_day, (SELECT max(departure)::DATE FROM trips), INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT departure_station AS station, min(departure)::DATE AS first_day
        FROM trips GROUP BY ALL)),
days AS (
    SELECT station, day, count(departure) AS departures
    FROM calendar LEFT JOIN trips ON departure_station = station AND departure::DATE = day
    GROUP BY ALL)
SELECT *, avg(departures) OVER past AS baseline_mean,
    stddev_pop(departures) OVER past AS baseline_sd,
    (departures - baseline_mean) / baseline_sd AS z_score
FROM days
WINDOW past AS (PARTITION BY station ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 28 AND min(departures) OVER past < max(departures) OVER past
    AND (28 * departures - sum(departures) OVER past) ** 2
        > 9 * (28 * sum(departures ** 2) OVER past - (sum(departures) OVER past) ** 2)
""")

BIKE_RELOCATIONS = over_trips("""
SELECT bike, lag(return_station) OVER rides AS from_station, departure_station AS to_station,
    lag("return") OVER rides AS left_at, departure AS next_departure,
    (epoch_us(departure) - epoch_us(left_at)) / 1e6 AS idle_sec
FROM (
    SELECT DISTINCT bike, departure, "return", departure_station, return_station
    FROM trips WHERE bike IS NOT NULL)
WINDOW rides AS (
    PARTITION BY bike ORDER BY departure, "return" NULLS LAST, departure_station, return_station)
QUALIFY left_at <= departure AND from_station <> to_station
""")

BIKE_SESSIONS = """
WITH rides AS (
    SELECT DISTINCT bike, departure, "return", greatest(departure, "return") AS ends
    FROM raw_bike_trips WHERE bike IS NOT NULL AND departure IS NOT NULL),
breaks AS (
    SELECT *, departure > INTERVAL 15 MINUTE + max(ends) OVER (PARTITION BY bike
        ORDER BY departure, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM rides)
SELECT bike, min(departure) AS started_at, max(ends) AS ended_at, count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike ORDER BY departure) AS session
    FROM breaks)
GROUP BY bike, session
"""

BIKE_MONTHLY_USAGE = over_trips("""
SELECT *, sum(ridden_m) OVER (PARTITION BY bike ORDER BY month) AS odometer_m,
    (rank() OVER (PARTITION BY month ORDER BY trips DESC))::INT AS wear_rank
FROM (
    SELECT bike, date_trunc('month', departure)::DATE AS month, count(*) AS trips,
        count(DISTINCT departure::DATE) AS active_days,
        coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0) AS ridden_sec,
        coalesce(sum(covered_distance_m) FILTER (covered_distance_m > 0), 0) AS ridden_m
    FROM trips WHERE bike IS NOT NULL GROUP BY ALL)
""")

EXACT_ACTIVE_COUNTS = over_trips("""
SELECT ['day', 'month', NULL, 'all'][grouping(month, day) + 1] AS grain,
    coalesce(day, month) AS period_start, count(*) // 2 AS trips,
    count(DISTINCT bike) AS active_bikes, count(DISTINCT station) AS active_stations,
    count(DISTINCT [station_a, station_b]) AS active_routes
FROM (
    SELECT *, departure::DATE AS day, date_trunc('month', departure)::DATE AS month,
        unnest([station_a, station_b]) AS station
    FROM routes)
GROUP BY ROLLUP (month, day) HAVING count(*) > 0
""")

EXACT_ROLLING_BIKES = over_trips("""
SELECT DISTINCT departure_station AS station, departure::DATE AS day,
    count(*) OVER (days RANGE CURRENT ROW) AS departures,
    count(DISTINCT bike) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS bikes_7d,
    count(DISTINCT bike) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS bikes_30d
FROM trips WHERE bike IS NOT NULL
WINDOW days AS (PARTITION BY departure_station ORDER BY departure::DATE)
""")

APPROX_FREQUENT_ROUTES = over_trips("""
SELECT station_a, station_b, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM routes GROUP BY station_a, station_b QUALIFY estimated_trips >= 0.0015 * total_trips
""")

DETECT_GROUP_RIDES = over_trips("""
WITH RECURSIVE rides AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY departure, "return", bike) AS id
    FROM (
        SELECT DISTINCT departure_station, return_station, departure, "return", bike FROM trips
        WHERE bike IS NOT NULL AND "return" > departure)),
companions AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM rides a JOIN rides b USING (departure_station, return_station)
    WHERE a.bike <> b.bike AND abs(epoch_us(a.departure) - epoch_us(b.departure)) <= 180000000
        AND abs(epoch_us(a."return") - epoch_us(b."return")) <= 180000000),
reached(id, party) AS (
    SELECT id, id FROM companions UNION SELECT other, party FROM reached JOIN companions USING (id))
SELECT departure_station, return_station, arg_min(departure, id) AS first_departure,
    arg_min("return", id) AS first_return, arg_min(bike, id) AS first_bike,
    max("return") AS last_return, count(*) AS n_rides, count(DISTINCT bike) AS n_bikes
FROM rides JOIN (SELECT id, min(party) AS party FROM reached GROUP BY id) USING (id)
GROUP BY departure_station, return_station, party
""")
