"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest as a
tree. A single stack-based scan traverses the tree bottom-up. An interval's longest common prefix
(LCP) cannot be extended to the right; it is a maximal repeat if the interval is also left-diverse,
meaning that its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pedalhouse.llm.arrays import (
    is_run_start,
    start_offsets,
    concat_ranges,
    rolling_hashes,
)

# Sentinel for suffixes that have no preceding byte, or whose preceding bytes differ.
LEFT_DIVERSE = 256


class Occurrences(NamedTuple):
    """Repeat occurrences, stored as parallel arrays."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


def find_repeat_occurrences(
    texts: Sequence[bytes],
    has_duplicate: np.ndarray,
    min_bytes: int,
    nested: bool = True,
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``min_bytes`` in short ``texts``.

    Every text must be at least ``min_bytes`` long. Texts flagged in ``has_duplicate`` count twice.
    If ``nested`` is false, occurrences contained in another occurrence are omitted.
    """
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    text_offsets = start_offsets(lengths)
    n_suffixes = lengths - min_bytes + 1
    starts = concat_ranges(text_offsets, n_suffixes)
    weights = np.repeat(1 + has_duplicate, n_suffixes)
    left_bytes = np.frombuffer(data, np.uint8)[starts - 1].astype(np.int16)
    left_bytes[start_offsets(n_suffixes)] = LEFT_DIVERSE

    candidates = _filter_candidate_suffixes(
        data, starts, left_bytes, weights, min_bytes
    )
    candidates = np.repeat(candidates, weights[candidates])
    starts = starts[candidates]
    ends = np.repeat(text_offsets + lengths, n_suffixes)[candidates]
    order, lcp = build_enhanced_suffix_array(data, starts, ends)
    intervals = find_maximal_intervals(lcp, left_bytes[candidates][order], min_bytes)

    first_rank, size, depth = np.array(list(intervals), np.int64).reshape(-1, 3).T
    positions = starts[order][concat_ranges(first_rank, size)]
    length = np.repeat(depth, size)
    position_order = np.lexsort((-length, positions))
    positions = positions[position_order]
    length = length[position_order]
    if nested:
        keep_mask = is_run_start(positions) | is_run_start(length)
    else:
        keep_mask = is_run_start(np.maximum.accumulate(positions + length))
    text_index = np.searchsorted(text_offsets, positions[keep_mask], "right") - 1
    return Occurrences(
        text_index, positions[keep_mask] - text_offsets[text_index], length[keep_mask]
    )


def build_enhanced_suffix_array(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes ``data[start:end]`` and their LCP array.

    Each LCP entry is the length of the prefix that a suffix shares with the next in sort order.
    """
    suffixes = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    lengths = (ends - starts)[order]
    width = lengths.max(initial=0) + 1
    byte_matrix = (
        np.array(suffixes, f"S{width}")[order].view(np.uint8).reshape(-1, width)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def find_maximal_intervals(
    lcp: np.ndarray, left_bytes: np.ndarray, min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the first rank, size and depth of each left-diverse interval of at least ``min_depth``.

    ``lcp`` and ``left_bytes`` hold, by rank, the LCP length with the next suffix and the preceding
    byte. The stack holds the open intervals, each with the preceding byte shared by its suffixes
    so far, or ``LEFT_DIVERSE``.
    """
    depths = np.where(lcp < min_depth, 0, lcp).tolist()
    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (depth, left_byte) in enumerate(
        zip(depths, left_bytes.tolist(), strict=True)
    ):
        first_rank = rank
        while depth < stack[-1][0]:
            closed_depth, first_rank, interval_byte = stack.pop()
            if interval_byte != left_byte:
                left_byte = LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE:
                yield first_rank, rank + 1 - first_rank, closed_depth
        open_depth, open_first_rank, interval_byte = stack[-1]
        if depth > open_depth:
            stack.append((depth, first_rank, left_byte))
        elif interval_byte != left_byte:
            stack[-1] = open_depth, open_first_rank, LEFT_DIVERSE


def _filter_candidate_suffixes(
    data: bytes,
    starts: np.ndarray,
    left_bytes: np.ndarray,
    weights: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return the indices of the suffixes that could start a maximal repeat.

    If all suffixes with the same first ``min_bytes`` have the same preceding byte, no interval
    among them is left-diverse. Prefixes are compared by hash; collisions only add false positives.
    """
    prefix_hashes = rolling_hashes(np.frombuffer(data, np.uint8), min_bytes)[starts]
    order = np.argsort(prefix_hashes)
    run_starts = np.flatnonzero(is_run_start(prefix_hashes[order]))
    min_left, max_left = (
        ufunc.reduceat(left_bytes[order], run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = np.add.reduceat(weights[order], run_starts) > 1
    is_candidate = is_repeated & ((min_left != max_left) | (max_left == LEFT_DIVERSE))
    return order[np.repeat(is_candidate, np.diff(run_starts, append=len(order)))]
