"""Sliding window aggregates at a constant cost per row.

Spark recomputes a sliding frame for every row, but updates an unbounded preceding frame
incrementally. For integers, the difference of two running totals equals the sliding total.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, zeroifnull

# The ``rowsBetween`` or ``rangeBetween`` method of an ordered window.
WindowFactory = Callable[[int, int], WindowSpec]


def sliding_total(
    aggregate: Column, window_factory: WindowFactory, start: int, end: int
) -> Column:
    """Return a sum or count over the frame ``window_factory(start, end)``, or 0 if it is empty."""
    total_through_end, total_before_start = (
        zeroifnull(aggregate.over(window_factory(Window.unboundedPreceding, bound)))
        for bound in (end, start - 1)
    )
    return total_through_end - total_before_start


def trailing_mean(
    value_col: str, window_factory: WindowFactory, window_size: int
) -> Column:
    """Average an integer column over the last ``window_size`` rows or range units, inclusive."""
    total, count = (
        sliding_total(agg_func(value_col), window_factory, 1 - window_size, 0)
        for agg_func in (F.sum, F.count)
    )
    return try_divide(total, count)
