"""Pivotal dependent rounding (Deville and Tillé, 1998) over a reduction tree, in Spark SQL.

Each step pairs two undecided units and transfers probability mass between them until one is either
selected or rejected. The direction is randomised so that both inclusion probabilities are
preserved. The other unit carries the residual mass to the next step, and eventually up the tree.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pedalhouse.llm.corpus import eval_once
from pedalhouse.storage import materialize_and_measure

FAN_IN = 64


def sample_pivotal(
    units: DataFrame, group: str, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return the ``group`` and ``keys`` columns of the units selected by pivotal sampling.

    These columns must be non-null and uniquely identify a unit. Each unit also has a ``size``, an
    inclusion probability ``chance``, and ``group_units``, an upper bound on its group's unit count.
    Mass is ``size * chance``, and every step preserves its total. The last undecided unit in a
    group is rounded to the nearest outcome, so the selected size differs from the group's mass by
    at most half of one unit.

    Units are hashed into leaves of about ``FAN_IN`` units, and up to ``FAN_IN`` nodes share a
    parent, so no task has to collect an entire group. Random draws depend on the keys and ``seed``,
    never on the partitioning.
    """
    unit_hash = xxhash64(lit(seed), group, *keys)
    size = F.col("size").cast("double")
    undecided = units.filter((F.col("size") > 0) & (F.col("chance") > 0)).select(
        group,
        pmod(unit_hash, ceil(F.col("group_units") / FAN_IN)).alias("node"),
        struct(
            unit_hash.alias("ticket"),
            struct(*keys).alias("key"),
            size.alias("size"),
            (size * F.col("chance")).alias("mass"),
        ).alias("unit"),
    )

    selected: list[DataFrame] = []
    at_roots = False
    while not at_roots:
        sorted_units = sort_array(collect_list("unit"))
        outcome = eval_once(
            sorted_units, lambda col: _run_pivotal_round(col, level=len(selected))
        )
        nodes, metrics = materialize_and_measure(
            undecided.groupBy(group, "node").agg(outcome.alias("outcome")),
            "duels",
            last_node=F.max("node"),
        )
        selected.append(nodes.select(group, explode("outcome.taken").alias("key")))
        parent = floor(F.col("node") / FAN_IN)
        undecided = nodes.select(
            group, parent.alias("node"), F.col("outcome.holder").alias("unit")
        )
        at_roots = not metrics["last_node"]

    rounded_up = undecided.filter(2 * F.col("unit.mass") >= F.col("unit.size"))
    selected.append(rounded_up.select(group, "unit.key"))
    return reduce(DataFrame.union, selected).select(group, "key.*")


def _run_pivotal_round(units: Column, level: int) -> Column:
    """Reduce units pairwise to the selected keys (``taken``) and a residual unit (``holder``)."""

    def make_state(pivot: Column, mass: Column, selected: Column) -> Column:
        return struct(
            pivot.withField("mass", mass).alias("holder"), selected.alias("taken")
        )

    def merge_unit(acc: Column, unit: Column) -> Column:
        pivot, selected = acc["holder"], acc["taken"]
        mass = pivot["mass"] + unit["mass"]
        upper = least(pivot["size"], mass)
        lower = greatest(mass - unit["size"], lit(0.0))
        draw = shiftrightunsigned(xxhash64(lit(level), unit["ticket"]), 11) / 2.0**53

        def transfer_mass(dest: Column, src: Column) -> Column:
            if_selected = make_state(
                src, mass - dest["size"], array_append(selected, dest["key"])
            )
            return when(mass >= dest["size"], if_selected).otherwise(
                make_state(dest, mass, selected)
            )

        pivot_gains = draw * (upper - lower) < pivot["mass"] - lower
        return when(pivot_gains, transfer_mass(pivot, unit)).otherwise(
            transfer_mass(unit, pivot)
        )

    initial_state = make_state(units[0], units[0]["mass"], F.slice(units["key"], 1, 0))
    return aggregate(F.slice(units, 2, F.size(units)), initial_state, merge_unit)
