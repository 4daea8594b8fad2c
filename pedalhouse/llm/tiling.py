"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pedalhouse.llm.arrays import rolling_hashes


class Tile(NamedTuple):
    """A contiguous run of tokens shared by an item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A sequence of token hashes with a mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of the windows that overlap no tile."""
        marked_cumsum = np.append(0, np.cumsum(~self.free))
        starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
        return starts, rolling_hashes(self.tokens, width)[starts]


def find_greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Matches may appear in any order, and tiles never overlap. Ties are broken by position in the
    item, then in the document. Each round hashes the unmarked windows of one length and marks the
    tiles of at least that length; the next round halves the length.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    width = max(min(len(item_tokens), len(doc_tokens)), min_match)
    while True:
        queue = list(_find_maximal_matches(item, doc, width))
        heapq.heapify(queue)
        while queue and np.count_nonzero(item.free) >= width:
            neg_length, item_start, doc_start = heapq.heappop(queue)
            item_free = item.free[item_start : item_start - neg_length]
            doc_free = doc.free[doc_start : doc_start - neg_length]
            if (both_free := item_free & doc_free).all():
                item_free[:] = doc_free[:] = False
                tiles.append(Tile(item_start, doc_start, -neg_length))
                continue
            boundaries = np.flatnonzero(
                np.diff(both_free, prepend=False, append=False)
            ).tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True):
                if end - start >= width:
                    heapq.heappush(
                        queue, (start - end, item_start + start, doc_start + start)
                    )
        if width == min_match or np.count_nonzero(item.free) < min_match:
            return tiles
        width = max(width // 2, min_match)


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, doc_start)`` per unmarked match of ``width`` or more tokens."""

    def is_unmarked_match(item_index: int, doc_index: int) -> bool:
        return (
            0 <= item_index < len(item.tokens)
            and 0 <= doc_index < len(doc.tokens)
            and item.tokens[item_index] == doc.tokens[doc_index]
            and item.free[item_index]
            and doc.free[doc_index]
        )

    item_starts, item_hashes = item.free_windows(width)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        starts_by_hash[window_hash].append(start)

    doc_starts, doc_hashes = doc.free_windows(width)
    hits = np.isin(doc_hashes, item_hashes)
    for doc_start, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist(), strict=True
    ):
        for item_start in starts_by_hash[window_hash]:
            if is_unmarked_match(item_start - 1, doc_start - 1):
                continue
            length = 0
            while is_unmarked_match(item_start + length, doc_start + length):
                length += 1
            if length >= width:
                yield -length, item_start, doc_start
