"""Quality filtering by weak supervision.

Each rule is a labeling function that votes on a document or abstains. A label model estimates rule
accuracies from the whole unlabeled corpus, and documents are filtered by their posterior
probability of being good. This prevents one noisy rule from rejecting a document that the reliable
rules accept. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, try_divide, when

from pedalhouse.llm.corpus import DOC_KEY, doc_key, null_to_empty, exclude_documents
from pedalhouse.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from pedalhouse.llm.text_signals import compute_text_signals
from pedalhouse.storage import materialize

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that detects one ``fault`` from the ratio of two text signals.

    It votes good inside the ``usual`` range and bad outside the wider ``tolerable`` range. It
    abstains in between, or when the denominator is zero.
    """

    name: str
    fault: str
    part: str
    whole: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    QualityRule(
        "symbols_per_word", "markup", "n_symbols", "n_words", (0, 0.05), (0, 0.25)
    ),
    QualityRule("marks_per_word", "markup", "n_marks", "n_words", (0, 0.35), (0, 0.6)),
    QualityRule(
        "share_of_marks", "markup", "n_marks", "word_chars", (0, 0.07), (0, 0.1)
    ),
    QualityRule(
        "mean_word_length", "markup", "word_chars", "n_words", (3.5, 7), (3, 10)
    ),
    QualityRule(
        "share_of_capitals", "shouting", "n_capitals", "word_chars", (0, 0.1), (0, 0.3)
    ),
    QualityRule(
        "exclamations_per_word",
        "shouting",
        "n_exclamations",
        "n_words",
        (0, 0.05),
        (0, 0.25),
    ),
    QualityRule(
        "vocabulary", "repetition", "n_distinct_words", "n_words", (0.3, 1), (0.15, 1)
    ),
    QualityRule(
        "repeated_phrases",
        "repetition",
        "n_repeat_words",
        "n_words",
        (0, 0.2),
        (0, 0.4),
    ),
    QualityRule(
        "repeated_lines", "repetition", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, the posterior threshold, and two hard limits that apply regardless of votes."""

    rules: Sequence[QualityRule] = DEFAULT_RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the base signals and the filter decision for each input row.

    ``base_failed`` flags texts that are too short or repetitive. The rest are ``kept`` if their
    posterior ``quality`` meets the policy's threshold. ``votes`` holds 1, -1 or 0 for each rule.

    Null text is treated as empty: its counts are 0, all rules abstain and it fails the hard limits.
    Texts are not truncated. Ids are passed through and may be null. Duplicate rows each contribute
    to the fit and get the same decision. Empty input returns an empty result.
    """
    return _compute_verdicts(docs, policy).drop(*DOC_KEY)


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, leaving all columns unchanged."""
    return exclude_documents(docs, _compute_verdicts(docs, policy).filter(~col("kept")))


def _compute_verdicts(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    with_signals = docs.select(
        "doc_id", *doc_key(), compute_text_signals(null_to_empty()).alias("signals")
    )
    signals = materialize(with_signals, "signals").select(
        "doc_id", *DOC_KEY, "signals.*"
    )

    with_votes = signals.withColumn(
        "votes", array(*[rule.vote() for rule in policy.rules])
    )
    model = fit_label_model(
        with_votes, col("votes"), [rule.fault for rule in policy.rules]
    )
    quality = model.posterior(col("votes"))
    base_failed = (col("n_words") < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * col("n_words")
    )
    votes = [
        col("votes")[index].alias(rule.name) for index, rule in enumerate(policy.rules)
    ]
    return with_votes.select(
        "doc_id",
        *DOC_KEY,
        *BASE_SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= policy.min_probability)).alias("kept"),
        quality.alias("quality"),
        struct(*votes).alias("votes"),
    )
