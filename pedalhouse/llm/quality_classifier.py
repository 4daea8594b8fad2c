"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013) with iterative parameter mixing (McDonald, Hall
and Mann, 2010). In each epoch, every shard starts from the same state and applies per-example
updates, and the resulting states are averaged.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from pedalhouse.llm.arrays import HASH_MULTIPLIER, rolling_hashes, hash_tokens
from pedalhouse.llm.corpus import utf8
from pedalhouse.llm.tasks import Rows, map_to_rows
from pedalhouse.session import eager_shuffle_cleanup
from pedalhouse.storage import materialize_and_measure, release

# Limits the broadcast weight vector to 128 MB.
MAX_HASH_BITS = 24
MIN_EXAMPLES_PER_SHARD = 2000

_WORDS_ONLY_TABLE = bytes(
    ord(" ") if chr(byte) in punctuation else byte for byte in range(256)
)
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if chr(byte) in punctuation else ord(" ") for byte in range(256)
)
_REPEATED_WORD_TOKEN = 1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes text into a sparse vector of ``2 ** bits`` n-gram buckets plus a bias term."""

    bits: int = 18
    max_n: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.bits <= MAX_HASH_BITS:
            raise ValueError(f"bits must be between 1 and {MAX_HASH_BITS}")

    @property
    def dimension(self) -> int:
        return 2**self.bits + 1

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the sparse feature vector.

        Each value is the square root of its bucket's relative frequency, which normalises for text
        length. Punctuation runs are separate features. A word identical to the previous one becomes
        a special token, so repetition is detected even for words not seen in training.
        """
        words = hash_tokens(text.translate(_WORDS_ONLY_TABLE).split())
        words[1:][words[1:] == words[:-1]] = _REPEATED_WORD_TOKEN
        ngrams = [rolling_hashes(words, n) for n in range(1, self.max_n + 1)]
        hashes = np.concatenate(
            [*ngrams, hash_tokens(text.translate(_PUNCTUATION_ONLY_TABLE).split())]
        )
        buckets = (hashes * np.uint64(HASH_MULTIPLIER) >> (64 - self.bits)).astype(
            np.int32
        )
        indices, counts = np.unique(buckets, return_counts=True)
        return np.append(indices, 2**self.bits), np.append(
            np.sqrt(counts / len(hashes)), 1.0
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader optimiser with per-feature learning rates.

    The state holds two accumulators per feature: the sums of its adjusted and squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, linear: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights minimising cumulative regularised loss; L1 zeroes weak features."""
        thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(squares)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        linear, squares = state[:, indices]
        weights = self.weights(linear, squares)
        gradient = (_predict_probability(weights, values) - label) * values
        new_squares = squares + gradient**2
        rate_change = (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha
        state[:, indices] = linear + gradient - rate_change * weights, new_squares


@dataclass(frozen=True)
class QualityClassifier:
    """A trained logistic regression model and its feature hasher."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each input row.

        The score depends only on the text, which is not truncated. Null or empty text is scored by
        the bias term alone. Null and duplicate ids are passed through, and empty input returns an
        empty result.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        texts = docs.select(col("doc_id").cast("long"), utf8())
        task = partial(_score_texts, self.hasher, weights)
        return map_to_rows(texts, task, "doc_id long, score double")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    learner: FtrlOptimizer = FtrlOptimizer(),
    passes: int = 3,
    max_labels: int = 50_000,
    max_shards: int = 8,
) -> QualityClassifier:
    """Train on the documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_labels`` labels are sampled by hash. Rows with a null id or label are ignored,
    identical labels are deduplicated, and conflicting labels are both kept. With no examples,
    every score is 0.5. Training is deterministic and independent of input partitioning.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", utf8().alias("text"))
    examples, metrics = materialize_and_measure(
        texts.join(broadcast(sampled_labels), "doc_id"), "examples", rows=count("*")
    )
    n_shards = min(max_shards, math.ceil(metrics["rows"] / MIN_EXAMPLES_PER_SHARD))

    state = np.zeros((2, hasher.dimension))
    for epoch in range(passes if n_shards else 0):
        state = _train_epoch(examples, state, hasher, learner, n_shards, seed=epoch)
    release(examples)
    return QualityClassifier(hasher, learner.weights(*state))


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    hasher: NgramHasher,
    learner: FtrlOptimizer,
    n_shards: int,
    seed: int,
) -> np.ndarray:
    spark = examples.sparkSession
    sharded_examples = (
        examples.withColumn("draw", xxhash64(lit(seed), "doc_id", "label", "text"))
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "draw")
        .select("shard", "text", "label")
    )
    broadcast_state = spark.sparkContext.broadcast(state)
    task = partial(_train_shards, hasher, learner, broadcast_state)
    with eager_shuffle_cleanup(spark):
        shard_states = map_to_rows(
            sharded_examples, task, "shard int, state binary"
        ).collect()
    broadcast_state.destroy()
    total = sum(
        np.frombuffer(row.state).reshape(state.shape) for row in sorted(shard_states)
    )
    return total / len(shard_states)


def _train_shards(
    hasher: NgramHasher, learner: FtrlOptimizer, start: Broadcast, examples: Rows
) -> Rows:
    for shard, shard_examples in groupby(examples, itemgetter(0)):
        state = start.value.copy()
        for _, text, label in shard_examples:
            learner.update(state, *hasher.vector(text), label)
        yield shard, state.tobytes()


def _score_texts(hasher: NgramHasher, weights: Broadcast, texts: Rows) -> Rows:
    for doc_id, text in texts:
        indices, values = hasher.vector(text)
        yield doc_id, _predict_probability(weights.value[indices], values)


def _predict_probability(weights: np.ndarray, values: np.ndarray) -> float:
    """Return the sigmoid of the sparse dot product of ``weights`` and ``values``."""
    return (1 + math.tanh((weights * values).sum() / 2)) / 2
