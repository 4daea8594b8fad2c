"""A robust additive model over categorical features, fitted by aggregation.

The prediction is an intercept plus one effect per grouping. Groupings are fitted sequentially, each
on the residuals of the previous ones. Effects are stored as DataFrames to support high-cardinality
features such as routes. Categories not seen in training have an effect of zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from pedalhouse.functions.measures import category_key
from pedalhouse.storage import materialize, materialize_and_measure


@dataclass(frozen=True)
class Grouping:
    """A set of features with one fitted effect per combination of values.

    Attributes:
        max_pull: Clipping threshold for residuals, which limits the influence of outliers.
        doubt: Pseudo-count of zero residuals per category, which shrinks the effects of rare
            categories towards 0.
    """

    features: Sequence[Column | str]
    max_pull: float
    doubt: float


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model; see ``fit_effects_model``."""

    base: float
    groupings: Sequence[Grouping]
    effects: Sequence[DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        keyed_df = df.select("*", *_grouping_keys(self.groupings))
        return _sum_effects(keyed_df, self.base, self.effects).select(
            *df.columns, "prediction"
        )


def fit_effects_model(
    train_df: DataFrame, target: Column, groupings: Sequence[Grouping]
) -> EffectsModel:
    """Fit an additive model to ``target``.

    The input is read once; each grouping then scans only the materialized target and hashed keys.
    """
    keyed_df, metrics = materialize_and_measure(
        train_df.select(target.alias("target"), *_grouping_keys(groupings)),
        "training",
        base=zeroifnull(avg("target")),
    )
    effects: list[DataFrame] = []
    for index, grouping in enumerate(groupings):
        residual = col("target") - col("prediction")
        clipped_residual = greatest(
            lit(-grouping.max_pull), least(lit(grouping.max_pull), residual)
        )
        effect_df = (
            _sum_effects(keyed_df, metrics["base"], effects)
            .groupBy(f"key_{index}")
            .agg(
                (F.sum(clipped_residual) / (count("*") + grouping.doubt)).alias(
                    f"effect_{index}"
                )
            )
        )
        effects.append(materialize(effect_df, "effects"))
    return EffectsModel(metrics["base"], groupings, effects)


def _grouping_keys(groupings: Sequence[Grouping]) -> list[Column]:
    return [
        category_key(grouping.features).alias(f"key_{index}")
        for index, grouping in enumerate(groupings)
    ]


def _sum_effects(
    keyed_df: DataFrame, intercept: float, effects: Sequence[DataFrame]
) -> DataFrame:
    prediction = lit(intercept)
    for index, effect_df in enumerate(effects):
        keyed_df = keyed_df.join(effect_df, f"key_{index}", "left")
        prediction += zeroifnull(f"effect_{index}")
    return keyed_df.withColumn("prediction", prediction)
