"""Mix sources to target weights by downsampling and upsampling whole documents.

All documents in a source have the same expected number of copies. Fractional copies are resolved
by dependent rounding, so each source meets its target to within half a document. No Python runs on
the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
)

from pedalhouse.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    doc_key,
    to_keyed_rows,
    null_to_empty,
)
from pedalhouse.llm.pivotal import sample_pivotal
from pedalhouse.storage import materialize

_SAMPLING_UNIT_KEY = ["source_key", *DOC_KEY]


@dataclass(frozen=True)
class MixBudget:
    """The output size as a fraction of the corpus, and the maximum number of epochs per source."""

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code-point order with nulls last.

    The window runs in a single task, but only over the distinct source names, not the documents.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return one row per input row, with the number of ``copies`` to include in the mix.

    ``size`` is the document's word count and ``taken`` is the total across its copies;
    ``source_size`` and ``target`` are word counts for its ``source``. The budget is allocated in
    proportion to each source's ``weight`` in ``weights``. A target is capped at ``max_repeats``
    times the source size, and the excess is redistributed. The result is deterministic and
    independent of partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. Null text has size 0, and copies of size-0 documents
    are rounded down. Rows with the same id (including null), source and text all count towards the
    size and are rounded as one unit. Empty input returns an empty result.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _copies(docs, weights, budget).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving all columns unchanged."""
    copy_counts = _copies(docs, weights, budget).filter(col("copies") > 0)
    copy_counts = materialize(
        copy_counts.select(*_SAMPLING_UNIT_KEY, "copies").distinct(), "copies"
    )
    return (
        to_keyed_rows(docs, _source_key())
        .join(copy_counts, _SAMPLING_UNIT_KEY)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit(":"), "source"), lit("")).alias("source_key")


def _copies(docs: DataFrame, weights: DataFrame, budget: MixBudget) -> DataFrame:
    word_count = regexp_count(null_to_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id", "source", _source_key(), *doc_key(), word_count.alias("size")
        ),
        "sizes",
    )
    sources = _compute_source_targets(sizes, weights, budget)

    base_copies = floor("rate")
    units = (
        sizes.groupBy(*_SAMPLING_UNIT_KEY)
        .agg(F.sum("size").alias("size"))
        .join(sources, "source_key")
        .withColumns(
            {"chance": col("rate") - base_copies, "group_units": col("n_rows")}
        )
    )
    extra_copies = sample_pivotal(units, "source_key", DOC_KEY, budget.seed)
    return (
        sizes.join(sources, "source_key")
        .join(extra_copies.withColumn("extra", lit(1)), _SAMPLING_UNIT_KEY, "left")
        .withColumn("copies", base_copies + coalesce("extra", lit(0)))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's ``target`` word count and sampling ``rate`` in copies per document."""
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_rows"))
        .join(weights, "source_key", "left")
        .fillna({"weight": 0.0}),
        "sources",
    )
    cap = col("source_size") * float(budget.max_repeats)
    target = least(
        cap, col("weight") * _solve_words_per_weight(sources, cap, budget.share)
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _solve_words_per_weight(sources: DataFrame, cap: Column, fraction: float) -> float:
    """Find the words per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining = fraction * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_level,) = sources.agg(try_divide(remaining, uncapped_weight)).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level
