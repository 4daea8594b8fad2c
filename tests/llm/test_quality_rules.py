"""Test text signals against a Python reference, and the label model against ground truth."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pedalhouse.llm import queries
from pedalhouse.llm.label_model import BAD, GOOD, fit_label_model
from pedalhouse.llm.quality_rules import BASE_SIGNALS, assess_quality, drop_low_quality
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, sample_rows
from tests.support.comparing import collect_sorted_rows


def reference_signals(doc_id: int | None, text: str | None) -> tuple:
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in content),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_sample_corpus_signals_match_reference_and_predictions_match_labels(
    spark, sample_dir
):
    result = queries.vote_on_quality(spark, sample_dir).toArrow()
    doc_rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [reference_signals(*row) for row in doc_rows]
    assert collect_sorted_rows(
        result, "doc_id", *BASE_SIGNALS, "base_failed"
    ) == collect_sorted_rows(expected)

    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = collect_sorted_rows(result, "doc_id", "base_failed", "kept")
    assert not any(failed and kept for _, failed, kept in predictions)
    correct = [
        kept == labels[doc_id]
        for doc_id, failed, kept in predictions
        if doc_id in labels and not failed
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_signals_match_reference_for_edge_case_and_long_texts(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a"),
        (2, "a a a a"),
        (3, "ab c d a bc d"),
        (4, "x\nx\n\n\n \n \nx\r\nx \n<|#*$%&>"),
        (5, " ".join(distinct_words[:49])),
        (6, " ".join(distinct_words)),
        (7, " ".join(distinct_words[:45] + distinct_words[:15])),
        (8, " ".join(distinct_words[:44] + distinct_words[:15])),
        (9, generate_prose(1, 200_000)),
        (10, "la " * 50_000),
    ]
    result_df = assess_quality(documents(spark, rows))
    expected = collect_sorted_rows(reference_signals(*row) for row in rows)
    assert (
        collect_sorted_rows(result_df, "doc_id", *BASE_SIGNALS, "base_failed")
        == expected
    )


def test_drops_low_quality_documents_but_tolerates_single_bad_vote(spark):
    clean_rows = [(n, generate_prose(n, 120)) for n in range(60)] + [
        (60, generate_prose(60, 200) + "\nReply" * 3)
    ]
    clean_rows += [(None, generate_prose(61, 80)), *[(62, generate_prose(62, 80))] * 2]
    low_quality_rows = [
        (n, generate_prose(n, 120).replace(" ", "### ")) for n in range(100, 105)
    ]
    low_quality_rows += [(0, generate_prose(200, 120).upper().replace(" ", "!! "))]
    docs_df = documents(spark, clean_rows + low_quality_rows + EDGE_CASE_ROWS)
    assert (
        assess_quality(docs_df).filter("doc_id = 60").first().votes["repeated_lines"]
        == BAD
    )

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_label_model_recovers_accuracies_from_agreement(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.85, 0.6, 0.55)
    rows = []
    for true_label in rng.choices((GOOD, BAD), (0.7, 0.3), k=20_000):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        rows.append(([vote * (rng.random() < 0.8) for vote in votes],))
    votes_df = spark.createDataFrame(rows, "votes array<int>")
    model = fit_label_model(votes_df, col("votes"), ["junk"] * 5)

    assert model.good.share == pytest.approx(0.7, abs=0.02)
    assert model.good.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.faults["junk"].accuracies == pytest.approx(accuracies, abs=0.03)
    posterior = model.posterior(lit([BAD, 0, 0, GOOD, GOOD]))
    assert spark.range(1).select(posterior).first()[0] < 0.3


def test_empty_input_produces_empty_output(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
