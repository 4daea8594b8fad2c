"""Test source mix targets against iterative redistribution, and pivotal sampling invariants."""

from collections import Counter, defaultdict
from itertools import cycle

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pedalhouse.llm import queries
from pedalhouse.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from pedalhouse.llm.pivotal import FAN_IN, sample_pivotal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows


def compute_capped_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert collect_sorted_rows(
        (row.doc_id, row.size, row.source) for row in plan
    ) == collect_sorted_rows(expected)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in compute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert abs(row.copies - target / max(sizes[source], 1)) < 1


def test_sample_sources_meet_targets(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.plan_source_mix(spark, sample_dir).collect(), rows)


def test_edge_case_sources_meet_capped_targets_regardless_of_partitioning(spark):
    sources = (
        ["hot"] * 300 + ["Z"] * 3 + ["é"] * 40 + [""] * 20 + [None] * 30 + ["a"] * 25
    )
    rows = [
        (n, generate_prose(n, 10 + n % 40), source) for n, source in enumerate(sources)
    ]
    rows += [(*row, "a") for row in EDGE_CASE_ROWS] + [(950, None, "wordless")]
    rows += [(951, "long " * 30_000, "hot")]
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = plan_mix(docs_df, weights_df).collect()
    assert_meets_targets(plan, rows)

    mixed_df = mix_sources(docs_df.repartition(7), weights_df)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == collect_sorted_rows(
        expected
    )


def test_samples_only_sources_with_positive_weight(spark):
    docs_df = documents(spark, [(n, "one two", "abcd"[n % 4]) for n in range(40)])
    weight_rows = [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", None), ("absent", 9.0)]
    weights_df = table(spark, weight_rows, source=pa.string(), weight=pa.float64())
    sampled_sizes_df = (
        plan_mix(docs_df, weights_df, MixBudget(share=0.5))
        .groupBy("source")
        .sum("taken")
    )
    assert collect_sorted_rows(sampled_sizes_df) == [
        ("a", 30),
        ("b", 10),
        ("c", 0),
        ("d", 0),
    ]


def test_pivotal_sampling_preserves_probabilities_and_total_size_beyond_two_levels(
    spark,
):
    n_units = 3 * FAN_IN**2
    probabilities = [0.1, 0.5, 0.8]
    sizes = [7, 1, 3]
    unit_type = col("id") % 3
    units_df = spark.range(n_units).withColumns(
        {
            "group": lit("only"),
            "size": lit(sizes)[unit_type],
            "chance": lit(probabilities)[unit_type],
            "group_units": lit(n_units),
        }
    )
    sampled_ids = [
        unit_id
        for _, unit_id in collect_sorted_rows(sample_pivotal(units_df, "group", ["id"]))
    ]
    assert len(set(sampled_ids)) == len(sampled_ids)
    counts = Counter(unit_id % 3 for unit_id in sampled_ids)
    assert [3 * counts[n] / n_units for n in range(3)] == pytest.approx(
        probabilities, abs=0.03
    )
    expected_size = (
        sum(size * prob for size, prob in zip(sizes, probabilities, strict=True))
        * n_units
        / 3
    )
    assert sum(sizes[unit_id % 3] for unit_id in sampled_ids) == pytest.approx(
        expected_size, abs=max(sizes) / 2
    )


def test_empty_input_produces_empty_plan(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()
