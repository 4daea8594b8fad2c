"""Monthly connected components as recursive DuckDB SQL over the source tables."""

from pedalhouse.models.sql import over_trips

ROUTE_NETWORK_COMPONENTS = over_trips("""
WITH RECURSIVE links AS (
    SELECT DISTINCT date_trunc('month', departure)::DATE AS month,
        unnest([station_a, station_b]) AS station, unnest([station_b, station_a]) AS other
    FROM routes),
reached(month, station, origin) AS (
    SELECT month, station, station FROM links GROUP BY ALL HAVING station <= min(other)
    UNION
    SELECT month, other, origin FROM reached JOIN links USING (month, station) WHERE origin < other)
SELECT month, station, min(origin) AS component,
    count(*) OVER (PARTITION BY month, min(origin)) AS component_size
FROM reached GROUP BY month, station
""")
