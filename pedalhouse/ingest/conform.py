"""Cast, deduplicate and validate export rows (``source_file``, ``row_no``, 13 string columns)."""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from pedalhouse.errors import FractionalValueError
from pedalhouse.functions.cells import (
    clean_text,
    coerce_boolean,
    coerce_float,
    coerce_integer,
    coerce_timestamp,
    coerce_whole_float,
    is_whole,
)
from pedalhouse.functions.file_names import load_order
from pedalhouse.operators.copies import first_per_key
from pedalhouse.schemas import REQUIRED_COLUMNS, TRIP_KEY

WHOLE_NUMBER_COLUMNS = ("bike", "duration_sec")

# Type coercion function for each core column except the two timestamps.
_COERCIONS = {
    "bike": coerce_integer,
    "electric_bike": coerce_boolean,
    "departure_station": clean_text,
    "return_station": clean_text,
    "membership_type": clean_text,
    "covered_distance_m": coerce_float,
    "duration_sec": coerce_whole_float,
    "departure_temperature_c": coerce_float,
    "return_temperature_c": coerce_float,
    "stopover_duration_sec": coerce_float,
    "number_of_stopovers": coerce_float,
}


def cast_core_columns(raw_df: DataFrame, time_layouts: Sequence[str] = ()) -> DataFrame:
    """Cast the core columns to the trip schema, leaving other columns unchanged.

    Unparseable values become null. ``time_layouts`` lists fallback timestamp formats, such as
    ``d/M/yyyy H:mm``, to try when default parsing fails.
    """
    return raw_df.withColumns(
        _build_cast_expressions(raw_df.sparkSession, tuple(time_layouts))
    )


@lru_cache(maxsize=2)
def _build_cast_expressions(
    _session: SparkSession, time_layouts: tuple[str, ...]
) -> dict[str, Column]:
    """Build the cast expressions, cached per session because this takes thousands of JVM calls."""
    timestamp_casts = {
        name: coerce_timestamp(col(name), time_layouts)
        for name in ("departure", "return")
    }
    return timestamp_casts | {
        name: coerce(col(name)) for name, coerce in _COERCIONS.items()
    }


def row_precedence() -> list[Column]:
    """Return the sort keys for deduplication: file load order, then row number."""
    return [*load_order("source_file"), col("row_no")]


def deduplicate_trips(typed_df: DataFrame) -> DataFrame:
    """Keep the first row per trip key and add its occurrence count as ``copies``.

    Keys are compared after casting, so equal timestamps match regardless of source format.
    Incomplete rows are included: an incomplete first row takes precedence over a complete duplicate.
    """
    return first_per_key(typed_df, TRIP_KEY, row_precedence(), copies=count("*"))


def is_complete() -> Column:
    """Return whether all required columns of a typed row are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in REQUIRED_COLUMNS])


def missing_value_reason() -> Column:
    """Return ``no_<column>`` for the first null required column, or null for a complete row."""
    return coalesce(
        *[when(col(name).isNull(), f"no_{name}") for name in REQUIRED_COLUMNS]
    )


def find_fractional_cells(raw_df: DataFrame) -> DataFrame:
    """Return the raw bike IDs and durations that are numeric but not whole numbers."""
    unpivoted_df = raw_df.unpivot(
        ["source_file", "row_no"], WHOLE_NUMBER_COLUMNS, "column_name", "cell"
    )
    cell = col("cell")
    return unpivoted_df.filter(
        (cell.contains(".") | cell.contains("-")) & ~is_whole(cell)
    )


def require_whole_numbers(raw_df: DataFrame) -> None:
    """Raise ``FractionalValueError`` with one example if any bike ID or duration is fractional."""
    violation = find_fractional_cells(raw_df).first()
    if violation:
        raise FractionalValueError(
            f"{violation.source_file}, row {violation.row_no}:"
            f" {violation.column_name} must be a whole number, not {violation.cell!r}"
        )
