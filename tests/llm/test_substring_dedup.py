"""Test passage deduplication against an in-memory reference that tracks every sliding window."""

import random
from collections import Counter
from zlib import crc32

import pytest

from pedalhouse.llm import block_anchors, queries, sql, substring_dedup
from pedalhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insert_random_words,
    generate_prose,
)
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0], crc32(row[1]))
    ):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text.decode(),
        )
    return collect_sorted_rows(results[row] for row in rows)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = queries.dedupe_word_passages(spark, sample_dir)
    assert_matches_sql(result, sql.WORDS_AFTER_PASSAGE_DEDUP, sample_dir)


def test_deduplicates_edge_cases_and_shared_passage_at_every_offset(spark):
    passage = generate_prose(1, 20)
    base_text = generate_prose(2, 90)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (
                n,
                f"{generate_prose(100 + n, n)}\n{passage}\t{generate_prose(200 + n, 30 - n)}",
            )
            for n in range(30)
        ],
        *[(100 + n, insert_random_words(base_text, n, 2)) for n in range(30)],
        (-5, "short " + passage.rsplit(" ", 1)[0]),
        (200, "la " * 20),
        (201, "do " * 21),
        (202, "re mi fa " * 20_000),
        (203, generate_prose(3, 40_000)),
        *[(204, generate_prose(4, 30))] * 2,
        (None, generate_prose(5, 30)),
        (205, generate_prose(5, 25)),
    ]
    result = remove_repeated_passages(documents(spark, rows), bundle_bytes=20_000)
    assert collect_sorted_rows(result.drop("repeats")) == reference_substring_dedup(
        rows, 20
    )


@pytest.mark.parametrize("width", [1, 7, 10])
def test_small_vocabulary_with_many_contexts_per_block_matches_reference(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(30)]
    result = remove_repeated_passages(documents(spark, rows), width, bundle_bytes=100)
    assert collect_sorted_rows(result.drop("repeats")) == reference_substring_dedup(
        rows, width
    )


def test_anchor_hits_are_extended_to_full_repeat(spark):
    passage = generate_prose(1, 137)
    rows = [(1, f"{'a ' * 3}{passage} b"), (2, f"{'c ' * 16}{passage} d e")]
    result = remove_repeated_passages(documents(spark, rows))
    expected_repeat = {"start": 16, "length": 137, "source_id": 1, "source_start": 3}
    assert collect_sorted_rows(result, "doc_id", "repeats") == [
        (1, []),
        (2, [expected_repeat]),
    ]


def test_both_passes_over_non_skewed_hits_share_one_shuffle(spark, monkeypatch, capsys):
    original_stored = substring_dedup.stored
    plans = []

    def store_and_capture_plan(df, *args):
        df.explain()
        plan = capsys.readouterr().out
        stored_df = original_stored(df, *args)
        if not stored_df.isEmpty():
            plans.append(plan)
        return stored_df

    monkeypatch.setattr(substring_dedup, "stored", store_and_capture_plan)
    near_duplicates = [
        (n, insert_random_words(generate_prose(n // 3, 200), n, 2)) for n in range(300)
    ]
    result = remove_repeated_passages(documents(spark, near_duplicates))
    assert collect_sorted_rows(result.drop("repeats")) == reference_substring_dedup(
        near_duplicates, 20
    )
    *extension_plans, document_plan = plans
    assert [plan.count(" Exchange ") for plan in extension_plans] == [
        1
    ] * substring_dedup.EXTENSION_ROUNDS
    assert "hashpartitioning(doc_key" in document_plan and "Join" not in "".join(plans)


def test_frequent_passage_does_not_cause_task_skew(spark, monkeypatch):
    original_match_in_tasks = substring_dedup._match_in_tasks
    occurrences_by_anchor = Counter()

    def count_and_match(hits_df, *args):
        for hit in hits_df.collect():
            occurrences_by_anchor[hit.anchor] += len(hit.places)
        return original_match_in_tasks(hits_df, *args)

    monkeypatch.setattr(substring_dedup, "_match_in_tasks", count_and_match)
    rows = [
        (
            n,
            f"{generate_prose(n // 2, 200)} {generate_prose(999, 20)} {generate_prose(1000 + n, 9)}",
        )
        for n in range(300)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result.drop("repeats")) == reference_substring_dedup(
        rows, 20
    )
    assert max(occurrences_by_anchor.values()) < 30


def test_skewed_and_non_skewed_anchor_paths_agree_on_edge_cases(spark, monkeypatch):
    base_text = generate_prose(2, 90)
    rows = [
        *EDGE_CASE_ROWS,
        *[(n % 25, insert_random_words(base_text, n, 3)) for n in range(30)],
        *[(None, base_text)] * 2,
        (200, "re mi fa " * 50),
    ]
    monkeypatch.setattr(substring_dedup, "CROWDED_SHARE", 0)
    join_path_rows = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows))
    )
    monkeypatch.setattr(substring_dedup, "MAX_CROWDED_ANCHORS", 0)
    assert (
        collect_sorted_rows(remove_repeated_passages(documents(spark, rows)))
        == join_path_rows
    )
    assert collect_sorted_rows(
        row[:4] for row in join_path_rows
    ) == reference_substring_dedup(rows, 20)


def test_bucketed_texts_are_not_reshuffled(spark, monkeypatch, capsys):
    original_stored = block_anchors.stored
    tables_before = spark.catalog.listTables()

    def explain_and_store(df, *args):
        df.explain()
        return original_stored(df, *args)

    monkeypatch.setattr(block_anchors, "stored", explain_and_store)
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, insert_random_words(generate_prose(1, 90), n, 2)) for n in range(30)],
    ]
    result = remove_repeated_passages(documents(spark, rows), bundle_bytes=2_000)
    result.explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    # Only the hashes, lookup results and matches are shuffled; the texts stay in their buckets.
    assert [plan.count(" Exchange ") for plan in plans] == [1, 1, 1]
    assert all("Bucketed: true" in plan for plan in plans)
    assert collect_sorted_rows(result.drop("repeats")) == reference_substring_dedup(
        rows, 20
    )
    assert spark.catalog.listTables() == tables_before


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
