"""Test SimHash grouping against a brute-force all-pairs fingerprint comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pedalhouse.llm import queries
from pedalhouse.llm.gray_index import GrayIndex, gray_rank
from pedalhouse.llm.hamming_join import find_spanning_edges
from pedalhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insert_random_words,
    generate_prose,
    sample_rows,
)
from tests.support.comparing import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: list[int]) -> list[tuple[int, int]]:
    array = np.array(fingerprints, np.uint64)
    return list(
        map(tuple, np.argwhere(np.bitwise_count(array[:, None] ^ array) <= 4).tolist())
    )


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def reference_groups(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return (ID, fingerprint, component) for each row, and the minimum ID of each component."""
    ids, texts = zip(*collect_sorted_rows(rows), strict=True)
    fingerprints = [reference_fingerprint(text) for text in texts]
    labels = label_connected_components(
        len(ids), find_near_duplicate_pairs(fingerprints)
    )
    groups = [
        (ids[n], f"{fingerprints[n]:016x}", ids[label])
        for n, label in enumerate(labels)
    ]
    return collect_sorted_rows(groups), collect_sorted_rows(
        (ids[label],) for label in set(labels)
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by flipping three to six bits of an earlier fingerprint."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(3, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


def test_gray_index_search_matches_brute_force_within_each_page():
    fingerprints = generate_clustered_fingerprints(700)
    pages = np.array([0, *[1 + n % 3 // 2 for n in range(len(fingerprints) - 1)]])
    array = np.array(fingerprints, np.uint64)
    batches = GrayIndex(array, pages).search(array, pages, 4)
    actual = sorted(pair for batch in batches for pair in zip(*batch, strict=True))
    assert actual == [
        (a, b)
        for a, b in find_near_duplicate_pairs(fingerprints)
        if pages[a] == pages[b]
    ]


@pytest.mark.parametrize(("root_blocks", "page_size"), [(1, 2048), (2, 2048), (1, 40)])
def test_spanning_edges_preserve_connected_components(spark, root_blocks, page_size):
    fingerprints = generate_clustered_fingerprints(400)
    signed_codes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(code,) for code in signed_codes], "code long")
    edges = collect_sorted_rows(find_spanning_edges(df, 4, root_blocks, page_size))
    index_pairs = [
        (signed_codes.index(src), signed_codes.index(dst)) for src, dst in edges
    ]
    expected = label_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
    assert 100 < len(set(expected)) < 300
    assert label_connected_components(len(fingerprints), index_pairs) == expected


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    expected, _ = reference_groups(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.group_near_duplicates(spark, sample_dir))
        == expected
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    base_text = generate_prose(1, 600)
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, insert_random_words(base_text, n, 1 + n % 5)) for n in range(40)],
        *[(100, "Été ONE two"), (101, "Été one\nTWO"), (102, "été one two")],
        (103, "la " * 70_000 + generate_prose(2, 100)),
        (None, base_text),
    ]
    docs_df, (expected, representative_ids) = documents(spark, rows), reference_groups(
        rows
    )
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == representative_ids


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
