"""DuckDB SQL equivalents of the export manifest and feed parsing, run on the source tables."""

from pedalhouse.ingest.sql import FILE_ORDER

EXPORT_MANIFEST = rf"""
SELECT source_file, split_part(source_file, '.', -1) AS file_format,
    regexp_extract(source_file, '([^_]*)\.[^.]*$', 1) AS period, size_bytes,
    row_number() OVER (ORDER BY {FILE_ORDER}) AS load_order
FROM (SELECT file_name AS source_file, octet_length(content) AS size_bytes FROM export_files)
WHERE regexp_full_match(source_file, '[^.].*\.(csv|xlsx|xls)')
"""

_PARSED_SNAPSHOTS = """
SELECT snapshot_id, fetched_at, http_status, json_valid(body) AS is_json,
    CASE WHEN http_status IN (200, 304)
        THEN json_extract(TRY_CAST(body AS JSON), '$.data.stations[*]') END AS elements
FROM station_feed
"""

VALIDATE_STATION_FEED = f"""
SELECT snapshot_id, fetched_at,
    CASE WHEN http_status NOT IN (200, 304) THEN 'bad_status'
        WHEN is_json IS NOT TRUE THEN 'bad_json' WHEN n_stations IS NULL THEN 'no_stations'
        WHEN n_bad > 0 THEN 'bad_station' ELSE 'ok' END AS status,
    n_stations, n_bad
FROM (
    SELECT *, nullif(len(elements), 0) AS n_stations,
        n_stations - len([e FOR e IN elements IF json_type(e, '$.label') = 'VARCHAR'
            AND json_type(e, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            AND json_type(e, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')])
            AS n_bad
    FROM ({_PARSED_SNAPSHOTS}))
"""

USABLE_SNAPSHOTS = f"""
SELECT snapshot_id, fetched_at, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS position
FROM ({VALIDATE_STATION_FEED}) WHERE status = 'ok'
"""

LISTED_STATIONS = f"""
SELECT snapshot_id, fetched_at, position, element ->> '$.label' AS station,
    (element ->> '$.coordinates[0]')::DOUBLE::FLOAT AS longitude,
    (element ->> '$.coordinates[1]')::DOUBLE::FLOAT AS latitude
FROM ({USABLE_SNAPSHOTS})
JOIN (SELECT snapshot_id, unnest(elements) AS element FROM ({_PARSED_SNAPSHOTS})) USING (snapshot_id)
"""

SNAPSHOT_STATION_LOCATIONS = f"""
SELECT DISTINCT ON (snapshot_id, station) * FROM ({LISTED_STATIONS})
WHERE longitude IS NOT NULL AND latitude IS NOT NULL ORDER BY longitude, latitude
"""
