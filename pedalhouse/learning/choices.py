"""Predict labels from their smoothed frequencies within each context (feature combination)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from pedalhouse.functions.measures import category_key
from pedalhouse.storage import materialize, materialize_and_measure


@dataclass(frozen=True)
class ChoiceModel:
    """A fitted frequency-based classifier; see ``fit_choice_model``."""

    context: Sequence[Column | str]
    by_context: DataFrame
    commonest: list[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``choices`` array of labels in descending order of probability.

        Unseen contexts fall back to the most frequent labels overall.
        """
        fallback = lit(self.commonest).cast("array<string>")
        return (
            df.withColumn("context", category_key(self.context))
            .join(self.by_context, "context", "left")
            .select(*df.columns, coalesce("choices", fallback).alias("choices"))
        )


def fit_choice_model(
    train_df: DataFrame,
    label_col: str,
    context: Sequence[Column | str],
    top_k: int,
    doubt: float,
) -> ChoiceModel:
    """Fit a model that predicts the ``top_k`` most likely labels per context.

    ``doubt`` is the smoothing strength: each context gets that many pseudo-counts, distributed by
    global label frequency, so sparse contexts shrink towards the prior. Only a context's observed
    labels and the global ``top_k`` can rank highest, which avoids scoring every context-label pair.
    """
    counts, metrics = materialize_and_measure(
        train_df.groupBy(
            category_key(context).alias("context"), col(label_col).alias("label")
        ).count(),
        "label-counts",
        total=F.sum("count"),
    )
    prior = doubt * F.sum("count") / metrics["total"]
    priors = counts.groupBy("label").agg(prior.alias("prior"))
    top_labels = [
        row.label for row in priors.orderBy(desc("prior"), "label").take(top_k)
    ]

    fallback_candidates = (
        counts.select("context")
        .distinct()
        .withColumn("label", explode(lit(top_labels).cast("array<string>")))
        .withColumn("count", lit(0))
    )
    rank_window = Window.partitionBy("context").orderBy(
        -(col("count") + col("prior")), "label"
    )
    choices_by_context = (
        counts.unionByName(fallback_candidates)
        .groupBy("context", "label")
        .agg(F.sum("count").alias("count"))
        .join(priors, "label")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .groupBy("context")
        .agg(
            sort_array(collect_list(struct("place", "label")))["label"].alias("choices")
        )
    )
    return ChoiceModel(context, materialize(choices_by_context, "choices"), top_labels)
