"""Estimate labeling function accuracies without ground truth (Dawid and Skene, 1979).

A vote is 1 for good, -1 for bad and 0 to abstain. A row is either good or has one of several fault
types, and each labeling function (voter) detects one type. Each fault has its own latent class: a
single bad class would fit only the most common fault and misclassify the others as good. Voters are
assumed conditionally independent given the class, and each has a separate accuracy per class.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from pedalhouse.errors import ConvergenceError

GOOD, BAD, ABSTAIN = 1, -1, 0

# Bounds the collected vote patterns to 3 ** MAX_VOTERS rows, regardless of input size.
MAX_VOTERS = 12

# The prior assumes that voters are mostly correct and rows mostly good. This breaks the symmetry
# between classes and stabilises the fit on small inputs. It counts as PRIOR_PSEUDOCOUNT rows.
PRIOR_ACCURACY = 0.8
PRIOR_PSEUDOCOUNT = 5.0

TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class LatentClass:
    """The good class or one fault class, with each voter's correct vote and accuracy."""

    right_votes: VotePattern
    prior_share: float
    share: float
    accuracies: tuple[float, ...]

    def vote_weights(self) -> list[dict[int, float]]:
        """Return each voter's log-likelihood for every possible vote, given this class."""
        return [
            {
                correct: math.log(accuracy),
                -correct: math.log(1 - accuracy),
                ABSTAIN: 0.0,
            }
            for correct, accuracy in zip(self.right_votes, self.accuracies, strict=True)
        ]

    def refitted(self, counts: Mapping[VotePattern, float], n_rows: int) -> Self:
        """Re-estimate this class from its expected row count per vote pattern (M-step)."""

        def estimate_accuracy(voter: int, correct: int) -> float:
            n_votes = sum(
                count for pattern, count in counts.items() if pattern[voter] != ABSTAIN
            )
            n_correct = sum(
                count for pattern, count in counts.items() if pattern[voter] == correct
            )
            return (n_correct + PRIOR_ACCURACY * PRIOR_PSEUDOCOUNT) / (
                n_votes + PRIOR_PSEUDOCOUNT
            )

        share = (sum(counts.values()) + self.prior_share * PRIOR_PSEUDOCOUNT) / (
            n_rows + PRIOR_PSEUDOCOUNT
        )
        accuracies = tuple(
            estimate_accuracy(*voter) for voter in enumerate(self.right_votes)
        )
        return LatentClass(self.right_votes, self.prior_share, share, accuracies)


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with one latent class for good rows and one per fault type."""

    good: LatentClass
    faults: Mapping[str, LatentClass]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""

        def joint_prob(latent: LatentClass) -> Column:
            by_vote = [
                [weight[BAD], 0.0, weight[GOOD]] for weight in latent.vote_weights()
            ]
            terms = [
                lit(weights)[votes[voter] - BAD]
                for voter, weights in enumerate(by_vote)
            ]
            return latent.share * exp(sum(terms))

        return 1 / (
            1 + sum(map(joint_prob, self.faults.values())) / joint_prob(self.good)
        )


def fit_label_model(df: DataFrame, votes: Column, faults: Sequence[str]) -> LabelModel:
    """Fit the model on ``df`` by expectation-maximisation; empty input returns the prior.

    ``votes`` is an array column, and ``faults`` names the fault type that each voter detects. Vote
    pattern counts are sufficient statistics, so Spark aggregates them once and the iterations run
    on the driver without rescanning the data.
    """
    if not 0 < len(faults) <= MAX_VOTERS:
        raise ValueError(
            f"A label model takes 1 to {MAX_VOTERS} voters, not {len(faults)}"
        )
    count_rows = df.groupBy(votes).count().collect()
    pattern_counts = {tuple(pattern): count for pattern, count in sorted(count_rows)}
    n_rows = sum(pattern_counts.values())

    fault_names = sorted(set(faults))
    classes = [_prior_class([GOOD] * len(faults), PRIOR_ACCURACY)]
    for name in fault_names:
        correct_votes = [BAD if fault == name else GOOD for fault in faults]
        classes.append(
            _prior_class(correct_votes, (1 - PRIOR_ACCURACY) / len(fault_names))
        )

    for _ in range(MAX_ITERATIONS):
        previous_params = _flatten_parameters(classes)
        expected = zip(
            classes, _compute_expected_counts(pattern_counts, classes), strict=True
        )
        classes = [
            latent.refitted(class_counts, n_rows) for latent, class_counts in expected
        ]
        if math.dist(previous_params, _flatten_parameters(classes)) < TOLERANCE:
            return LabelModel(
                classes[0], dict(zip(fault_names, classes[1:], strict=True))
            )
    raise ConvergenceError(
        f"The label model did not settle in {MAX_ITERATIONS} iterations"
    )


def _prior_class(correct_votes: list[int], share: float) -> LatentClass:
    return LatentClass(
        tuple(correct_votes), share, share, (PRIOR_ACCURACY,) * len(correct_votes)
    )


def _compute_expected_counts(
    pattern_counts: Mapping[VotePattern, int], classes: Sequence[LatentClass]
) -> list[dict[VotePattern, float]]:
    """Split each pattern's row count across the classes by posterior probability (E-step)."""
    params = [(latent.share, latent.vote_weights()) for latent in classes]
    expected: list[dict[VotePattern, float]] = [{} for _ in classes]
    for pattern, count in pattern_counts.items():
        joint = [
            share * math.exp(sum(map(dict.get, weights, pattern)))
            for share, weights in params
        ]
        for class_counts, joint_prob in zip(expected, joint, strict=True):
            class_counts[pattern] = count * joint_prob / sum(joint)
    return expected


def _flatten_parameters(classes: Sequence[LatentClass]) -> list[float]:
    return [value for latent in classes for value in (latent.share, *latent.accuracies)]
