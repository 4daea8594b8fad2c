"""Test greedy tiling against a reference, and detection of injected synthetic benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pedalhouse.llm import decontamination, queries
from pedalhouse.llm.decontamination import OverlapRule
from pedalhouse.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows

TOKENS = st.lists(st.integers(1, 3), max_size=24)


def reference_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    """Compute greedy string tiling by brute force, repeatedly marking the longest match."""
    item, doc, tiles = list(item), list(doc), []

    def match_at(item_start: int, doc_start: int) -> tuple[int, int, int]:
        pairs = zip(item[item_start:], doc[doc_start:], strict=False)
        return (
            item_start,
            doc_start,
            [*[a == b and a is not None for a, b in pairs], False].index(False),
        )

    while True:
        matches = [match_at(i, j) for i in range(len(item)) for j in range(len(doc))]
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_rolling_hash_tiling_matches_reference(item, doc, min_match):
    arrays = [np.array(tokens, np.uint64) for tokens in (item, doc)]
    assert find_greedy_tiles(*arrays, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


@pytest.mark.parametrize("block_bytes", [60, 2**24])
def test_seed_filtering_matches_all_pairs_tiling(spark, block_bytes):
    rng = random.Random(0)
    items, docs = (
        [rng.choices("abc", k=3 + n % 17) for n in range(size)] for size in (12, 30)
    )
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in reference_greedy_tiling(item, doc, 4))
            / len(item)
        )
        >= 0.5
    ]
    overlaps_df = decontamination.find_overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
        OverlapRule(block_bytes=block_bytes),
    )
    assert (
        collect_sorted_rows(overlaps_df, "doc_id", "item_id", "coverage")
        == expected
        != []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        " ".join(text.split())
        for (text,) in sample_rows(sample_dir, "benchmark", "text")
    ]
    expected = [
        (doc_id, any(map(" ".join(text.split()).__contains__, items)))
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(flagged for _, flagged in expected)
    result_df = queries.flag_benchmark_overlap(spark, sample_dir)
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated"
    ) == collect_sorted_rows(expected)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    words = [f"wörd{n}" for n in range(24)]
    item = " ".join(words)
    items = [(8, item), (7, item), (7, item), (None, generate_prose(9, 30))]
    items += [(1, None), (2, ""), (3, "one id")]
    contaminated_rows = [
        (1, " filler ".join(" ".join(words[n : n + 6]) for n in (18, 6, 12, 0))),
        (2, "“" + item.upper().replace(" ", ",\n") + "”"),
        (3, f"{generate_prose(1, 100_000)} {' '.join(words[:12])}"),
        *[(None, generate_prose(9, 30))] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words[:11] * 5)),
        (5, " ".join(reversed(words))),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    items = benchmark(spark, items)

    flags_df = decontamination.flag_contamination(docs_df, items).drop("tiles")
    expected = [(1, True, 2, 7, 1.0), (2, True, 2, 7, 1.0), (3, True, 2, 7, 0.5)]
    expected += [(None, True, 1, None, 1.0)] * 2 + [
        (doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows
    ]
    assert collect_sorted_rows(flags_df) == collect_sorted_rows(expected)
    decontaminated_df = decontamination.drop_contaminated(docs_df, items)
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    rows = [(1, generate_prose(1, 20))]
    assert decontamination.flag_contamination(
        documents(spark, []), benchmark(spark, rows)
    ).isEmpty()
    decontaminated_df = decontamination.drop_contaminated(
        documents(spark, rows), benchmark(spark, [])
    )
    assert decontaminated_df.count() == 1
