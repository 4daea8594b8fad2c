"""Detect benchmark items in training documents, even when their passages are reordered.

Every token n-gram of an item is a seed. Each task matches the seeds of its documents against those
of the benchmark, then runs greedy string tiling on pairs whose shared seeds could reach the
coverage threshold. The benchmark is sent to tasks in bounded blocks, so no document is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from pedalhouse.llm.arrays import (
    is_in_sorted,
    start_offsets,
    concat_ranges,
    rolling_hashes,
    hash_tokens,
)
from pedalhouse.llm.corpus import DOC_KEY, doc_key, utf8, exclude_documents
from pedalhouse.llm.tasks import Rows, chunk_by_size, map_to_rows
from pedalhouse.llm.tiling import find_greedy_tiles
from pedalhouse.storage import materialize

_OVERLAP_SCHEMA = (
    "doc_key long, doc_tag long, doc_id long, item_id long, coverage double,"
    " tiles array<struct<item_start int, doc_start int, length int>>"
)
BYTES_PER_PROBE = 2**20

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Spaces and punctuation in the Latin-1, General Punctuation and CJK Symbols Unicode blocks.
_OTHER_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class OverlapRule:
    """Tiles of at least ``min_match`` tokens must cover ``min_coverage`` of an item's tokens.

    The corpus is scanned once per ``block_bytes`` of benchmark text.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive and min_coverage above 0 and at most 1"
            )


def tokenize(text: bytes) -> np.ndarray:
    """Split ``text`` into words and return their hashes, ignoring case and punctuation."""
    normalized = _OTHER_PUNCTUATION.sub(" ", text.decode(errors="replace").casefold())
    return hash_tokens(normalized.encode().translate(_PUNCTUATION_TO_SPACE).split())


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each ``(doc_id, item_id)`` pair that meets ``rule``, with ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Positions are zero-based token
    offsets, and texts are never truncated. Null texts are treated as empty, and items shorter than
    ``min_match`` tokens never match. Null IDs are preserved. Items are deduplicated, but documents
    are not. The result is empty if either input is empty.
    """
    return _compute_overlaps(docs, benchmark, rule).drop(*DOC_KEY)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a ``contaminated`` flag and the match count ``n_items`` for each input row.

    Matching follows ``find_overlaps``. ``item_id``, ``coverage`` and ``tiles`` describe the item
    with the highest coverage, with ties broken by lowest ID. Clean documents have coverage 0 and
    null ``item_id`` and ``tiles``.
    """
    best = F.min(
        struct((-col("coverage")).alias("lack"), "item_id", "coverage", "tiles")
    )
    overlap_summary = (
        _compute_overlaps(docs, benchmark, rule)
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(count("*").alias("n_items"), best.alias("best"))
    )
    return (
        docs.select("doc_id", *doc_key())
        .join(overlap_summary, DOC_KEY, "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents matched by ``find_overlaps``, leaving all columns unchanged."""
    return exclude_documents(docs, _compute_overlaps(docs, benchmark, rule))


class _SeedIndex:
    """An index of the seeds in one block of benchmark items, sorted by hash."""

    def __init__(
        self, items: Sequence[tuple[int | None, bytes]], rule: OverlapRule
    ) -> None:
        self.rule = rule
        self.item_ids = [item_id for item_id, _ in items]
        tokenized = [tokenize(text) for _, text in items]
        self.lengths = np.array([len(tokens) for tokens in tokenized])
        self.starts = start_offsets(self.lengths)
        self.tokens = np.concatenate(tokenized)
        positions = concat_ranges(
            self.starts, np.maximum(self.lengths - rule.min_match + 1, 0)
        )
        seeds = rolling_hashes(self.tokens, rule.min_match)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.places = positions[order]

    def candidates(
        self, shared_seeds: np.ndarray
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the ID and tokens of each item whose seed coverage reaches ``min_coverage``.

        Tiles consist of shared seeds, so seed coverage is an upper bound on tile coverage.
        """
        shared_seeds = np.unique(shared_seeds)
        match_starts = np.searchsorted(self.seeds, shared_seeds)
        match_counts = np.searchsorted(self.seeds, shared_seeds, "right") - match_starts
        positions = np.sort(self.places[concat_ranges(match_starts, match_counts)])
        newly_covered = np.diff(positions, append=len(self.tokens)).clip(
            max=self.rule.min_match
        )
        seed_items = np.searchsorted(self.starts, positions, "right") - 1
        items, group_starts = np.unique(seed_items, return_index=True)
        coverage = np.add.reduceat(newly_covered, group_starts) / self.lengths[items]
        for item in items[coverage >= self.rule.min_coverage]:
            yield self.item_ids[item], self.tokens[self.starts[item] :][
                : self.lengths[item]
            ]


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*doc_key(), col("doc_id").cast("long"), utf8())
    items = (
        benchmark.select(col("item_id").cast("long"), utf8())
        .distinct()
        .toLocalIterator()
    )
    dfs = []
    for block in chunk_by_size(items, lambda item: len(item[1]), rule.block_bytes):
        task = partial(_tile_texts, _SeedIndex(block, rule), rule)
        dfs.append(materialize(map_to_rows(texts, task, _OVERLAP_SCHEMA), "overlaps"))
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], _OVERLAP_SCHEMA)
    )


def _tile_texts(index: _SeedIndex, rule: OverlapRule, texts: Rows) -> Rows:
    for batch in chunk_by_size(texts, lambda row: len(row[-1]), BYTES_PER_PROBE):
        tokenized = [tokenize(row[-1]) for row in batch]
        doc_seeds = [rolling_hashes(tokens, rule.min_match) for tokens in tokenized]
        is_shared = is_in_sorted(np.concatenate(doc_seeds), index.seeds)
        is_shared = np.split(
            is_shared, np.cumsum([len(s) for s in doc_seeds[:-1]], dtype=int)
        )
        for row, tokens, seeds, mask in zip(
            batch, tokenized, doc_seeds, is_shared, strict=True
        ):
            if not mask.any():
                continue
            for item_id, item_tokens in index.candidates(seeds[mask]):
                tiles = find_greedy_tiles(item_tokens, tokens, rule.min_match)
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= rule.min_coverage:
                    yield *row[:-1], item_id, coverage, sorted(tiles)
