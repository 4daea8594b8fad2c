"""Test sequence packing against a naive best-fit reference, and text-to-shard round trips."""

import base64
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from pedalhouse.llm import packing, queries
from pedalhouse.llm.best_fit import best_fit_decreasing
from pedalhouse.llm.tokenizer import Tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, sample_rows
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def byte_tokenizer(tmp_path) -> Tokenizer:
    """Return a tokenizer with a single-byte vocabulary."""
    lines = [b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)]
    (tmp_path / "bytes.tiktoken").write_bytes(b"\n".join(lines))
    return Tokenizer(tmp_path / "bytes.tiktoken")


def extract_segments(sequences) -> list[tuple]:
    """Return sorted ``(doc_id, offset, tokens)`` tuples, one per packed segment."""
    return collect_sorted_rows(
        (doc_id, offset, row.input_ids[start:end])
        for row in sequences
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        )
    )


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


def test_chunked_encoding_preserves_tokens_and_treats_special_tokens_as_text():
    tokenizer = Tokenizer()
    text = generate_prose(1, 20_000).replace(". ", ".  \n  ") + " <|endoftext|>"
    expected = [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
    assert tokenizer.encode_document(text).tolist() == expected
    long_word = "é" * 40_000
    assert (
        tokenizer.encoding.decode(tokenizer.encode_document(long_word)[:-1])
        == long_word
    )


def test_sample_corpus_round_trips_with_low_padding(spark, sample_dir):
    sequences = queries.pack_token_sequences(spark, sample_dir).collect()
    assert {len(row.input_ids) for row in sequences} == {2048}
    assert sum(row.n_tokens for row in sequences) > 0.99 * 2048 * len(sequences)

    tokens_by_doc = defaultdict(list)
    encoding = Tokenizer().encoding
    for doc_id, offset, ids in extract_segments(sequences):
        assert offset == len(tokens_by_doc[doc_id]) and offset % 2048 == 0
        tokens_by_doc[doc_id] += ids
    doc_rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert {doc_id: encoding.decode(ids) for doc_id, ids in tokens_by_doc.items()} == {
        doc_id: f"{text}<|endoftext|>" for doc_id, text in doc_rows
    }


def test_packs_all_edge_case_rows_into_consistent_shard_files(
    spark, tmp_path, byte_tokenizer
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 19),
        (2, "x" * 20),
        (3, "x" * 39),
        (4, generate_prose(1, 2000)),
    ]
    output_dir = tmp_path / "packed"
    packing.pack_documents(
        documents(spark, rows), str(output_dir), byte_tokenizer, 20, 5000
    )
    sequences = packing.read_sequences(spark, str(output_dir)).collect()

    encoded = [(doc_id, [*(text or "").encode(), 256]) for doc_id, text in rows]
    expected = [
        (doc_id, offset, ids[offset : offset + 20])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 20)
    ]
    assert extract_segments(sequences) == collect_sorted_rows(expected)
    assert len({row.shard for row in sequences}) > 3

    for row in sequences:
        ids, cu_seqlens, position_resets = (
            np.load(output_dir / "shards" / f"{row.shard}.{name}.npy")
            for name in ("input_ids", "cu_seqlens", "position_resets")
        )
        row_bounds = sorted({*row.cu_seqlens, 20})
        positions = [
            n for start, end in pairwise(row_bounds) for n in range(end - start)
        ]
        assert ids.dtype == np.uint16 and ids[row.row].tolist() == row.input_ids
        assert set(row.input_ids[row.n_tokens :]) <= {256}
        assert [n for n in cu_seqlens - 20 * row.row if 0 <= n <= 20] == row_bounds
        assert row.position_resets == row_bounds[:-1]
        assert packing.position_ids(position_resets, 20)[row.row].tolist() == positions


def test_empty_input_writes_empty_index_and_rejects_overwrite(
    spark, tmp_path, byte_tokenizer
):
    args = documents(spark, []), str(tmp_path / "packed"), byte_tokenizer
    assert packing.pack_documents(*args).isEmpty()
    with pytest.raises(AnalysisException):
        packing.pack_documents(*args)
