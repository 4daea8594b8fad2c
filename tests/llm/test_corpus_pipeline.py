"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pedalhouse.storage import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.comparing import collect_sorted_rows

BENCHMARK_ITEM = generate_prose(500, 30)
CLEAN_ROWS = [(n, generate_prose(n, 100), ("a", "b", None)[n % 3]) for n in range(48)]
LOW_QUALITY_ROWS = [
    (100, generate_prose(100, 100).replace(" ", "$$$ "), "a"),
    *EDGE_CASE_ROWS,
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (101, CLEAN_ROWS[1][1], "b"),
    (None, CLEAN_ROWS[2][1].replace(" ", "  "), "a"),
]
CONTAMINATED_ROWS = [(102, f"{generate_prose(102, 30_000)} {BENCHMARK_ITEM}", "b")]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    corpus_path = tmp_path_factory.mktemp("corpus")
    docs_table = documents(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    ).toArrow()
    pq.write_table(docs_table, corpus_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_path / "benchmark.parquet",
    )
    return str(corpus_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.schema == input_df.schema
        outputs.append(collect_sorted_rows(docs_df, "doc_id", "text", "source"))
    assert outputs[:3] == [
        collect_sorted_rows(CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS),
        collect_sorted_rows(CLEAN_ROWS + CONTAMINATED_ROWS),
        CLEAN_ROWS,
    ]
    assert set(outputs[3]) <= set(CLEAN_ROWS)
    assert Counter(source for *_, source in outputs[3]) == {"a": 30, "b": 12, None: 6}

    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [
        row[0] for row in outputs[3]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, stage
):
    expected_count = {"quality_rules": 0, "simhash_near_dedup": 6}.get(
        name, len(EDGE_CASE_ROWS)
    )
    result = stage(spark, documents(spark, EDGE_CASE_ROWS), corpus_dir).collect()
    assert (
        sum(len(row.doc_ids) if "doc_ids" in row else 1 for row in result)
        == expected_count
    )
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()
