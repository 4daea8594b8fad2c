"""Rank rows by a count in descending order. Ties share a rank and leave gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from pedalhouse.storage import materialize


def top_ranked(
    rows: DataFrame, group: Sequence[str], count: str, n: int, rank: str
) -> DataFrame:
    """Return each group's rows ranked in the top ``n``, adding the rank as column ``rank``.

    Spark applies the rank limit in every task before the shuffle, so large groups stay cheap.
    """
    window = Window.partitionBy(*group).orderBy(desc(count))
    return rows.withColumn(rank, F.rank().over(window)).filter(col(rank) <= n)


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    count: str,
    rank: str,
    *,
    store_ranks: bool = False
) -> DataFrame:
    """Rank every row within its non-null ``group``, adding the rank as column ``rank``.

    A window would sort a whole group in one task. Instead, only the distinct counts are ranked
    (fewer than sqrt(2N) for a group that sums to N) and the ranks are joined back. This reads
    ``rows`` twice. ``store_ranks`` materializes the ranks eagerly, so the planner knows their
    size and can broadcast them when they are small, avoiding a shuffle of ``rows``.
    """
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(desc(count))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = zeroifnull(F.sum("_rows").over(preceding_window))
    ranks = (
        rows.groupBy(*group, count)
        .agg(F.count("*").alias("_rows"))
        .withColumn(rank, (preceding_count + 1).cast("int"))
    )
    if store_ranks:
        ranks = materialize(ranks, "ranks")
    return rows.join(ranks, [*group, count]).select(*rows.columns, rank)
