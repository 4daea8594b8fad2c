"""Deduplicate rows by key.

These operators use aggregations rather than windows, so partial aggregation runs before the
shuffle and a key with millions of duplicates reaches its reducer as one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from pedalhouse.operators.joins import null_safe_join

# Maximum number of tasks across which a salted join can spread the duplicates of one key.
NUM_SALT_BUCKETS = 4096


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, plus any named aggregates; nulls compare equal."""
    return _deduplicate_by_key(df, keys, order, min_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any named aggregates; nulls compare equal."""
    return _deduplicate_by_key(df, keys, order, max_by, aggregates)


def with_first_occurrence(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Column
) -> DataFrame:
    """Add ``first_copy``: the ``payload`` of the key's first row, or null if the key is unique.

    The join is salted. The first occurrence is replicated only for the salts present in its key's
    rows, so hot keys are spread widely while rare keys add almost no overhead.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*order), lit(NUM_SALT_BUCKETS)))
    first_occurrences = (
        salted.groupBy(*keys)
        .agg(
            min_by(payload, struct(*order)).alias("first_copy"),
            count("*").alias("_copies"),
            collect_set("_salt").alias("_salts"),
        )
        .filter(col("_copies") > 1)
        .select(*keys, "first_copy", explode("_salts").alias("_salt"))
    )
    return null_safe_join(salted, first_occurrences, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_picked"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return deduplicated.select(*keys, "_picked.*", *aggregates).select(
        *df.columns, *aggregates
    )
