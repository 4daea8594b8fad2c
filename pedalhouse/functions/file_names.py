"""Derive an export's format, period and load order from its file name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    left,
    length,
    lit,
    substring_index,
    when,
)

EXPORT_FORMATS = ("csv", "xlsx", "xls")


def file_format(name: Column | str) -> Column:
    """Return the last extension without its dot, or an empty string if there is none."""
    return when(contains(name, lit(".")), substring_index(name, ".", -1)).otherwise("")


def file_period(name: Column | str) -> Column:
    """Extract the period after the last ``_`` in the file stem, such as ``2024-01`` or ``2023``."""
    extension_length = length(file_format(name)) + contains(name, lit(".")).cast("int")
    return substring_index(left(name, length(name) - extension_length), "_", -1)


def format_rank(name: Column | str) -> Column:
    """Return the load priority within a period: CSV first, then xlsx, then all other formats."""
    extension = file_format(name)
    return when(extension == "csv", 0).when(extension == "xlsx", 1).otherwise(2)


def load_order(name: str) -> list[Column]:
    """Return the sort keys: period (as text, so ``2023`` precedes ``2023-07``), format and name."""
    return [file_period(name), format_rank(name), col(name)]
