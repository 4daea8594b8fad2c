"""Handle schema drift by mapping export headers to canonical columns.

Headers are stored as one array per file, so a single query plan handles any number of layouts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    size,
    transform,
    when,
)

from pedalhouse.functions.cells import WHITE_SPACE, missing_to_null, trim_white_space
from pedalhouse.schemas import CORE_COLUMNS

# Lowercase header aliases seen in exports, in addition to each column's canonical name.
HEADER_ALIASES = {
    "electric_bike": ("electric", "electric bike"),
    "departure_station": ("departure station",),
    "return_station": ("return station",),
    "membership_type": ("membership type", "formula"),
    "covered_distance_m": ("covered distance (m)",),
    "duration_sec": ("duration (sec.)",),
    "departure_temperature_c": (
        "departure temperature (c)",
        "departure temperature (°c)",
    ),
    "return_temperature_c": ("return temperature (c)", "return temperature (°c)"),
    "stopover_duration_sec": ("stopover duration", "stopover duration (sec.)"),
    "number_of_stopovers": ("number of stopovers", "number of bike stopovers"),
}

# String defaults for missing columns; all others default to null. Exports that predate electric
# bikes have no electric_bike column.
MISSING_COLUMN_DEFAULTS = {"electric_bike": "false"}

DRIFT_TYPES = ("dropped", "defaulted", "merged")


@dataclass(frozen=True)
class HeaderRules:
    """The columns to read from exports, with their header aliases and default values."""

    columns: Sequence[str] = CORE_COLUMNS
    spellings: Mapping[str, Sequence[str]] = field(default_factory=HEADER_ALIASES.copy)
    defaults: Mapping[str, str] = field(default_factory=MISSING_COLUMN_DEFAULTS.copy)

    def with_headers(self, header_mapping: Mapping[str, str]) -> Self:
        """Return a copy with extra header-to-column mappings, which override existing ones."""
        if unknown := set(header_mapping.values()) - set(self.columns):
            raise ValueError(
                f"Unknown columns {sorted(unknown)}; choose from {self.columns}"
            )
        overrides = {
            raw.strip(WHITE_SPACE).lower(): name for raw, name in header_mapping.items()
        }
        header_to_column = self.column_of_header() | overrides
        aliases = {
            column: [
                header
                for header, target in header_to_column.items()
                if target == column
            ]
            for column in self.columns
        }
        return replace(self, spellings=aliases)

    def column_of_header(self) -> dict[str, str]:
        """Return a mapping from each accepted lowercase header to its canonical column."""
        return {column.lower(): column for column in self.columns} | {
            alias.lower(): column
            for column in self.columns
            for alias in self.spellings.get(column, ())
        }


DEFAULT_RULES = HeaderRules()


def match_headers(files: DataFrame, rules: HeaderRules) -> DataFrame:
    """Trim and lowercase each file's ``header`` and match it to the canonical columns.

    Adds ``places``, the cell indexes for each column, and three arrays of names: ``dropped``
    (unknown headers), ``defaulted`` (missing columns) and ``merged`` (columns matching several
    headers). All except ``places`` are null when the header is null.
    """
    mapping = rules.column_of_header()
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    columns = lit(list(rules.columns))

    def normalize_header(cell: Column) -> Column:
        return lower(trim_white_space(coalesce(cell, lit(""))))

    def find_positions(column: Column) -> Column:
        return array_compact(
            transform("mapped", lambda name, i: when(name == column, i))
        )

    match_columns = {
        "places": transform(columns, find_positions),
        "dropped": F.filter("header", lambda name: lookup[name].isNull()),
        "defaulted": array_except(columns, "mapped"),
        "merged": F.filter("mapped", lambda column: size(find_positions(column)) > 1),
    }
    return (
        files.withColumn("header", transform("header", normalize_header))
        .withColumn("mapped", transform("header", lambda name: lookup[name]))
        .withColumns(match_columns)
        .drop("mapped")
    )


def conform_records(
    records: DataFrame, blocks: DataFrame, rules: HeaderRules
) -> DataFrame:
    """Number the data records and map their ``cells`` to string columns using ``places``.

    Missing-value tokens become null. If several headers map to one column, the first non-null
    value is used. Records with no match in ``blocks`` are dropped. The join key includes the
    block so that large files are distributed across partitions.
    """
    defaults = lit([rules.defaults.get(column) for column in rules.columns]).cast(
        "array<string>"
    )

    def coalesce_cell(acc: Column, position: Column) -> Column:
        return coalesce(acc, missing_to_null(get("cells", position)))

    def resolve_value(positions: Column, index: Column) -> Column:
        return aggregate(
            positions, when(size(positions) == 0, defaults[index]), coalesce_cell
        )

    columns = [
        get("values", index).alias(column) for index, column in enumerate(rules.columns)
    ]
    join_keys = ["source_file", "block"]
    return (
        records.join(blocks.select(*join_keys, "records_before", "places"), join_keys)
        .withColumn("row_no", col("records_before") + col("place"))
        .filter(col("row_no") > 0)
        .withColumn("values", transform("places", resolve_value))
        .select("source_file", "row_no", *columns)
    )


def report_header_drift(files: DataFrame) -> DataFrame:
    """Unpivot the output of ``match_headers`` to one row per file, ``finding`` and ``name``."""
    return files.unpivot("source_file", DRIFT_TYPES, "finding", "names").select(
        "source_file", "finding", explode(array_distinct("names")).alias("name")
    )
