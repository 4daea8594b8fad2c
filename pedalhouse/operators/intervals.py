"""Find overlapping time intervals with an equi-join instead of comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, log, sequence

from pedalhouse.functions.times import epoch_seconds
from pedalhouse.operators.joins import tiled_join
from pedalhouse.storage import materialize

# Ratio between the bin sizes of consecutive grid levels.
GRID_RATIO = 512


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    bin_seconds: int = 900,
) -> DataFrame:
    """Return overlapping pairs of distinct non-empty intervals per key; ends are exclusive.

    The result has the keys and the two bounds prefixed by ``first_`` and ``second_``, with each
    pair ordered by start, then end.

    This is a binned range join. Two intervals overlap if the second starts inside the first, so
    the first is exploded into every bin it covers and the second is assigned only to its start
    bin. A pair is therefore compared once, and only if it is close in time. Very long intervals
    use a coarser grid, which caps the bins per interval at about ``GRID_RATIO`` and affects only
    their own key. Skewed bins are split across tasks.
    """
    start_sec = epoch_seconds(col(start_col))
    end_sec = epoch_seconds(col(end_col))
    n_base_bins = greatest((end_sec - start_sec) / bin_seconds, lit(1.0))
    distinct = (
        intervals.filter(col(end_col) > col(start_col))
        .select(*keys, start_col, end_col)
        .distinct()
    )
    distinct = materialize(
        distinct.withColumn("_grid", floor(log(float(GRID_RATIO), n_base_bins))),
        "intervals",
    )
    coarse_grids = distinct.filter(col("_grid") > 0).select(*keys, "_grid").distinct()
    replicated = distinct.withColumn("_grid", lit(0)).unionByName(
        distinct.drop("_grid").join(
            materialize(coarse_grids, "coarse-grids"), list(keys)
        )
    )

    def to_bin(seconds: Column) -> Column:
        return floor(seconds / (bin_seconds * F.pow(lit(GRID_RATIO), "_grid")))

    def alias_bounds(prefix: str) -> list[Column]:
        return [col(name).alias(f"{prefix}_{name}") for name in (start_col, end_col)]

    covered_bins = explode(sequence(to_bin(start_sec), to_bin(end_sec)))
    left = distinct.select(
        *keys, "_grid", covered_bins.alias("_cell"), *alias_bounds("first")
    )
    right = replicated.select(
        *keys, "_grid", to_bin(start_sec).alias("_cell"), *alias_bounds("second")
    )
    first_start = col(f"first_{start_col}")
    first_end = col(f"first_{end_col}")
    second_start = col(f"second_{start_col}")
    second_end = col(f"second_{end_col}")
    is_ordered = (first_start < second_start) | (
        (first_start == second_start) & (first_end < second_end)
    )
    return (
        tiled_join(left, right, [*keys, "_grid", "_cell"])
        .filter(is_ordered & (second_start < first_end))
        .drop("_grid", "_cell")
    )
