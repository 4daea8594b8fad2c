"""Split texts into overlapping excerpts using minimizers (Roberts et al., 2004).

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, taking the
leftmost on ties. Identical windows have the same anchor regardless of position. An excerpt spans
all consecutive windows of a text that share an anchor position, so it is shorter than two windows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from pedalhouse.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    start_offsets,
    rolling_hashes,
    hash_tokens,
)

WINDOWS_PER_BLOCK = 2**15

_POSITION_MASK = np.uint64(2**32 - 1)


class Excerpts(NamedTuple):
    """Excerpt locations, anchor hashes and content hashes, stored as parallel arrays."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def extract_excerpts(
    texts: Sequence[bytes], window: int, anchor_bytes: int
) -> Excerpts:
    """Return excerpts covering each window exactly once. Texts need at least ``window`` bytes."""
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    text_offsets = start_offsets(lengths)
    past_last_window = text_offsets + lengths - window + 1
    changes, anchors = _find_anchor_changes(
        np.frombuffer(data, np.uint8), window, anchor_bytes
    )

    bounds = np.sort(np.concatenate([changes, text_offsets, past_last_window]))
    text_idx = np.searchsorted(text_offsets, bounds[:-1], "right") - 1
    valid = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < past_last_window[text_idx])
    text_idx = text_idx[valid]
    starts = bounds[:-1][valid]
    ends = bounds[1:][valid] + window - 1
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return Excerpts(
        text_idx,
        starts - text_offsets[text_idx],
        ends - starts,
        _hash_slices(data, anchors, anchors + anchor_bytes),
        _hash_slices(data, starts, ends),
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window offsets at which the anchor changes, and the offset of each new anchor."""
    blocks = []
    for start in range(0, len(data) - window + 1, WINDOWS_PER_BLOCK):
        hashes = rolling_hashes(
            data[start : start + WINDOWS_PER_BLOCK + window - 1], anchor_bytes
        )
        positions = np.arange(start, start + len(hashes), dtype=np.uint64)
        sort_keys = hashes * np.uint64(HASH_MULTIPLIER) & ~_POSITION_MASK | positions
        anchors = _sliding_minima(sort_keys, window - anchor_bytes + 1)
        changes = np.flatnonzero(is_run_start(anchors))
        blocks.append(
            [start + changes, (anchors[changes] & _POSITION_MASK).astype(np.int64)]
        )
    changes = np.concatenate(blocks, axis=1)
    return changes[:, is_run_start(changes[1])]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return hash_tokens([data[start:end] for start, end in bounds]).view(np.int64)
