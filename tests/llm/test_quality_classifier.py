"""Test the classifier's updates against the FTRL formulas, and its accuracy on held-out labels."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from pedalhouse.llm import quality_classifier, queries
from pedalhouse.llm.quality_classifier import (
    FtrlOptimizer,
    NgramHasher,
    train_classifier,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows

SMALL_HASHER = NgramHasher(bits=12)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_labelled_texts(count: int) -> tuple[list[tuple], list[tuple]]:
    """Return document and label rows: prose (1) for odd IDs, synthetic spam (0) for even IDs."""
    doc_rows = [
        (n, generate_prose(n, 20) + " buy now !!!" * (1 - n % 2)) for n in range(count)
    ]
    return doc_rows, [(n, n % 2) for n in range(count)]


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    result = collect_sorted_rows(queries.classify_quality(spark, sample_dir))
    assert [row[:1] for row in result] == sorted(
        sample_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in result:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in ((0, 0.7), (1, 0.97)):
        predictions = [
            row[3] for row in result if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_optimizer_updates_match_ftrl_formulas():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 3))
    indices = np.array([0, 2])
    values = np.array([1.0, 0.1])
    optimizer.update(state, indices, values, 1)
    weight = (0.5 - 0.1) / ((1.0 + 0.5) / 0.5 + 0.2)
    assert optimizer.weights(*state) == pytest.approx([weight, 0, 0])

    optimizer.update(state, indices, values, 0)
    gradient = 1 / (1 + math.exp(-weight))
    squared_gradient_sum = 0.25 + gradient**2
    linear_term = (
        -0.5 + gradient - (math.sqrt(squared_gradient_sum) - 0.5) / 0.5 * weight
    )
    assert state[:, 0] == pytest.approx([linear_term, squared_gradient_sum])


def test_features_capture_word_order_and_do_not_truncate_long_text():
    hasher = NgramHasher()
    assert hasher.vector(b"a b")[0].tolist() != hasher.vector(b"b a")[0].tolist()
    assert set(hasher.vector(b"end")[0]) <= set(
        hasher.vector(b"a b " * 100_000 + b"end")[0]
    )


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "MIN_EXAMPLES_PER_SHARD", 50)
    doc_rows, labels = make_labelled_texts(300)
    docs_df = documents(spark, doc_rows)
    train_labels_df = make_labels_df(spark, labels[:200])
    model_a, model_b = (
        train_classifier(docs_df.repartition(n), train_labels_df, SMALL_HASHER)
        for n in (1, 5)
    )
    assert model_a.weights.tolist() == model_b.weights.tolist()
    assert [
        (doc_id, round(score))
        for doc_id, score in collect_sorted_rows(model_a.score(docs_df))
    ] == labels


def test_scores_edge_case_rows_and_ignores_invalid_or_duplicate_labels(spark):
    doc_rows, labels = make_labelled_texts(40)
    docs_df = documents(spark, doc_rows + EDGE_CASE_ROWS)
    dirty_labels = [*labels, *labels[:5], (None, 0), (900, None), (901, 7), (5000, 1)]
    model = train_classifier(
        docs_df, make_labels_df(spark, dirty_labels), SMALL_HASHER, passes=1
    )
    baseline_model = train_classifier(
        docs_df, make_labels_df(spark, labels), SMALL_HASHER, passes=1
    )
    assert model.weights.tolist() == baseline_model.weights.tolist()

    scores = collect_sorted_rows(model.score(docs_df))
    assert [row[:1] for row in scores] == collect_sorted_rows(docs_df, "doc_id")
    assert 0 < dict(scores)[900] == dict(scores)[901] == dict(scores)[902] < 1


def test_empty_training_set_produces_neutral_scores(spark):
    model = train_classifier(
        documents(spark, []), make_labels_df(spark, []), SMALL_HASHER
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(model.score(documents(spark, [(1, "text")]))) == [
        (1, 0.5)
    ]
