"""Joins on keys that may be null or skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pedalhouse.storage import materialize

_JOIN_ALIASES = ("_left", "_right")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join; the join keys appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose key is in ``right``, deduplicating the right keys first."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose key is not in ``right``, deduplicating the right keys first."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform an inner join that splits skewed keys into tiles of about ``tile_rows`` squared pairs.

    Both sides are salted. Each row is hashed to one bucket on its own side and replicated for every
    bucket on the other, so each pair matches exactly once. Both sides are read twice.
    """
    sides = dict(zip(_JOIN_ALIASES, (left, right), strict=True))
    tagged = [df.select(*keys, lit(side).alias("_side")) for side, df in sides.items()]
    bucket_counts = [
        ceil(count_if(col("_side") == side) / tile_rows).alias(side) for side in sides
    ]
    skewed_keys = DataFrame.union(*tagged).groupBy(*keys).agg(*bucket_counts)
    skewed_keys = materialize(
        skewed_keys.filter(col("_left") * col("_right") > 1), "crowded-keys"
    )

    def add_salts(this_side: str, other_side: str) -> DataFrame:
        return (
            sides[this_side]
            .join(skewed_keys, list(keys), "left")
            .fillna(1, _JOIN_ALIASES)
            .withColumn(this_side, pmod(xxhash64(*sides[this_side].columns), this_side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        )

    return (
        add_salts(*_JOIN_ALIASES)
        .join(add_salts(*reversed(_JOIN_ALIASES)), [*keys, *_JOIN_ALIASES])
        .drop(*_JOIN_ALIASES)
    )
