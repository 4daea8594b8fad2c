"""Test suffix-array deduplication against a brute-force count of every sliding window."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pedalhouse.llm import excerpts, queries
from pedalhouse.llm.repeat_search import RepeatSearchConfig
from pedalhouse.llm.suffix_array import find_repeat_occurrences
from pedalhouse.llm.suffix_dedup import find_maximal_repeats, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insert_random_words,
    generate_prose,
    sample_rows,
)
from tests.support.comparing import collect_sorted_rows

SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from(b"ab\0"), min_size=3, max_size=14).map(bytes),
    min_size=1,
    max_size=5,
)


def reference_suffix_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and retained bytes of each row."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[n : n + window_size] for n in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        mask = bytearray(b"k" * len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + window_size] = b"r" * window_size
        retained = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"k+", mask)
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"r+", mask)],
                retained,
            )
        )
    return results


def removed(spark, rows: list[tuple], config: RepeatSearchConfig) -> list[tuple]:
    result = remove_repeated_bytes(documents(spark, rows), config).collect()
    return collect_sorted_rows(
        (row[0], row[1], list(map(tuple, row[2])), bytes(row[3])) for row in result
    )


def is_maximal(texts, occurrences: list[tuple[int, int]], length: int) -> bool:
    before = {
        texts[text_idx][start - 1 : start] if start else b""
        for text_idx, start in occurrences
    }
    after = {
        texts[text_idx][start + length : start + length + 1]
        for text_idx, start in occurrences
    }
    return len(occurrences) > 1 and all(
        len(context) > 1 or b"" in context for context in (before, after)
    )


@given(SHORT_TEXTS, st.booleans())
def test_stack_scan_finds_all_maximal_repeat_occurrences(texts, first_has_duplicate):
    occurrences_by_substring = defaultdict(list)
    for text_idx in [*range(len(texts)), *[0] * first_has_duplicate]:
        for end in range(3, len(texts[text_idx]) + 1):
            for start in range(end - 2):
                occurrences_by_substring[texts[text_idx][start:end]].append(
                    (text_idx, start)
                )
    expected = {
        (*occurrence, len(substring))
        for substring, occurrences in occurrences_by_substring.items()
        if is_maximal(texts, occurrences, len(substring))
        for occurrence in occurrences
    }
    has_duplicate = np.arange(len(texts)) < first_has_duplicate
    assert sorted(
        zip(*find_repeat_occurrences(texts, has_duplicate, 3), strict=True)
    ) == sorted(expected)


def test_excerpts_cover_each_window_once_and_are_context_independent():
    text = generate_prose(1, 15_000).encode()
    assert len(text) > 2 * excerpts.WINDOWS_PER_BLOCK
    extracted = np.transpose(excerpts.extract_excerpts([text, b"x" * 77, text], 40, 10))
    first = extracted[extracted[:, 0] == 0, 1:]
    last = extracted[extracted[:, 0] == 2, 1:]
    assert first.tolist() == last.tolist()
    window_starts = [
        start + n for start, length in first[:, :2] for n in range(length - 39)
    ]
    assert window_starts == list(range(len(text) - 39))


def test_removes_exactly_the_repeated_windows_from_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_rows = reference_suffix_dedup(
        sample_rows(data_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed_spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, size, removed_spans, retained in reference_rows
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert collect_sorted_rows(
        queries.dedupe_byte_repeats(spark, data_dir)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("max_bucket", [256, 2])
def test_edge_cases_and_skewed_anchors_match_reference(spark, max_bucket):
    passage = generate_prose(1, 20)
    base_text = generate_prose(2, 60)
    exact_window = "".join(map(chr, range(48, 80)))
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (n, f"{generate_prose(100 + n, 9)} {passage} {generate_prose(200 + n, 9)}")
            for n in range(40)
        ],
        *[(100 + n, insert_random_words(base_text, n)) for n in range(30)],
        (200, f"<{exact_window}>"),
        (201, f"[{exact_window}]"),
        (202, f"({exact_window[:-1]})"),
        (203, "z" * 32),
        (204, "y" * 33),
        (205, "\0" * 90),
        (206, "ab " * 20_000),
        (207, generate_prose(3, 30_000)),
        *[(208, generate_prose(4, 30))] * 2,
        (None, generate_prose(5, 30)),
        (None, f"{generate_prose(5, 20)} {generate_prose(6, 20)}"),
    ]
    expected = collect_sorted_rows(reference_suffix_dedup(rows, 32))
    assert removed(spark, rows, RepeatSearchConfig(32, max_bucket)) == expected


def test_repeat_groups_are_maximal_complete_and_cover_removed_bytes(spark):
    inner = generate_prose(1, 40)
    outer = f"{generate_prose(2, 150)} {inner} {generate_prose(3, 150)}"
    rows = list(
        enumerate([f"A{outer}B", f"CC{outer}", f"D{inner}E{inner}F", "ab" * 30, None])
    )
    texts = [(text or "").encode() for _, text in rows]
    groups = defaultdict(list)
    for row in find_maximal_repeats(
        documents(spark, rows), RepeatSearchConfig(32)
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))

    repeat_counts, covered_positions = {}, set()
    for (_, length), occurrences in groups.items():
        repeat = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        expected_occurrences = [
            (doc_id, match.start())
            for doc_id, text in enumerate(texts)
            for match in re.finditer(b"(?=%s)" % re.escape(repeat), text)
        ]
        assert sorted(occurrences) == expected_occurrences and is_maximal(
            texts, occurrences, length
        )
        repeat_counts[repeat] = len(occurrences)
        covered_positions |= {
            (doc_id, start + n) for doc_id, start in occurrences for n in range(length)
        }
    assert len(repeat_counts) == len(groups)
    assert (repeat_counts[outer.encode()], repeat_counts[inner.encode()]) == (2, 4)
    assert covered_positions == {
        (doc_id, n)
        for doc_id, _, removed_spans, _ in reference_suffix_dedup(rows, 32)
        for span in removed_spans
        for n in range(*span)
    }


def test_empty_input_returns_no_repeats(spark):
    assert removed(spark, [], RepeatSearchConfig()) == []
    assert find_maximal_repeats(documents(spark, [])).isEmpty()
