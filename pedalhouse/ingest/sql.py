"""DuckDB reference SQL for the ingestion steps over ``export_rows``."""

from pedalhouse.functions.cells import MISSING_TOKENS
from pedalhouse.schemas import CORE_COLUMNS

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _text(column: str) -> str:
    whitespace = r"[\p{Z}\t-\r\x85]+"
    return f"""CASE WHEN "{column}" NOT IN {MISSING_TOKENS}
        THEN regexp_replace("{column}", '^{whitespace}|{whitespace}$', '', 'g') END"""


def _time(column: str) -> str:
    quoted_column = f'"{column}"'
    time_pattern = r"([01]?\d|2[0-3]):\d\d"
    return rf"""CASE
        WHEN regexp_full_match({quoted_column}, '\d{{4}}-\d\d-\d\d[ T]{time_pattern}(:\d\d(\.\d{{1,6}})?)?')
        THEN TRY_CAST({quoted_column} AS TIMESTAMP)
        WHEN regexp_full_match({quoted_column}, '\d\d?/\d\d?/(\d\d)?\d\d {time_pattern}(:\d\d)?')
        THEN try_strptime(regexp_replace({quoted_column}, '/(\d\d) ', '/20\1 '),
            ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) END"""


def _number_sql(column: str) -> str:
    return f"if(regexp_full_match({column}, '{_NUMBER}'), TRY_CAST({column} AS DOUBLE), NULL)"


def _whole_number_sql(column: str) -> str:
    return f"CASE WHEN {_number_sql(column)} % 1 = 0 THEN {column} END"


FILE_ORDER = r"""
split_part(regexp_replace(source_file, '\.[^.]*$', ''), '_', -1),
source_file NOT LIKE '%.csv', source_file NOT LIKE '%.xlsx', source_file
"""

TYPE_EXPORT_ROWS = f"""
SELECT * REPLACE (
    {_time("departure")} AS departure,
    {_time("return")} AS "return",
    TRY_CAST({_whole_number_sql("bike")} AS BIGINT) AS bike,
    (lower(electric_bike) IN ('true', 't', 'yes', 'y') OR {_number_sql("electric_bike")} <> 0) IS TRUE
        AS electric_bike,
    {_number_sql("covered_distance_m")}::FLOAT AS covered_distance_m,
    {_whole_number_sql("duration_sec")}::DOUBLE::FLOAT AS duration_sec,
    {_number_sql("departure_temperature_c")}::FLOAT AS departure_temperature_c,
    {_number_sql("return_temperature_c")}::FLOAT AS return_temperature_c,
    {_number_sql("stopover_duration_sec")}::FLOAT AS stopover_duration_sec,
    {_number_sql("number_of_stopovers")}::FLOAT AS number_of_stopovers)
FROM (
    SELECT source_file, row_no, {", ".join(f'{_text(name)} AS "{name}"' for name in CORE_COLUMNS)}
    FROM export_rows)
"""

_RANKED_ROWS = f"""
SELECT *, row_number() OVER trip AS copy_no, count(*) OVER trip AS copies,
    first(source_file) OVER trip AS first_file, first(row_no) OVER trip AS first_row_no,
    first(complete) OVER trip AS first_is_complete
FROM (
    SELECT *, departure IS NOT NULL AND departure_station IS NOT NULL
        AND return_station IS NOT NULL AS complete
    FROM ({TYPE_EXPORT_ROWS}))
WINDOW trip AS (PARTITION BY departure, bike, departure_station ORDER BY {FILE_ORDER}, row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

DEDUPE_EXPORT_ROWS = f"""
SELECT * EXCLUDE (complete, copy_no, first_file, first_row_no, first_is_complete)
FROM ({_RANKED_ROWS}) WHERE copy_no = 1
"""

EXPORT_NULL_PROFILE = f"WITH kept AS MATERIALIZED ({DEDUPE_EXPORT_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (kept."{name}" IS NULL) AS null_count,
        count(*) FILTER (kept."{name}" IS NULL AND export_rows."{name}" NOT IN {MISSING_TOKENS})
            AS unparsed_count
    FROM kept JOIN export_rows USING (source_file, row_no)
    """ for name in CORE_COLUMNS
)

INGEST_AUDIT = f"""
SELECT source_file, count(*) AS rows_read, count(*) FILTER (copy_no > 1) AS duplicates,
    count(*) FILTER (copy_no = 1 AND NOT complete) AS incomplete,
    count(*) FILTER (copy_no = 1 AND complete) AS loaded
FROM ({_RANKED_ROWS}) GROUP BY ROLLUP (source_file)
"""

QUARANTINE_EXPORT_ROWS = f"""
SELECT source_file, row_no,
    CASE WHEN copy_no > 1 THEN 'duplicate' WHEN departure IS NULL THEN 'no_departure'
        WHEN departure_station IS NULL THEN 'no_departure_station'
        ELSE 'no_return_station' END AS reason,
    CASE WHEN copy_no > 1 THEN first_file END AS kept_file,
    CASE WHEN copy_no > 1 THEN first_row_no END AS kept_row_no,
    complete AND NOT first_is_complete AS hidden
FROM ({_RANKED_ROWS}) WHERE copy_no > 1 OR NOT complete
"""

CHECK_WHOLE_NUMBERS = f"""
SELECT source_file, row_no, column_name, cell
FROM (
    SELECT *, {_text("cell")} AS text
    FROM (UNPIVOT export_rows ON bike, duration_sec INTO NAME column_name VALUE cell))
WHERE {_number_sql("text")} % 1 <> 0
"""
