"""A Hamming-distance index over 64-bit codes in Gray order (Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each tree node stores, as a mask and a
pattern, the bits common to all codes in its subtree that no ancestor already stores. A search
accumulates Hamming distance as it descends and prunes a subtree once the threshold is exceeded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pedalhouse.llm.arrays import is_run_start, concat_ranges

FAN_OUT = 4
MAX_FRONTIER = 2**17


class TreeLevel(NamedTuple):
    """The nodes of one tree level, plus the child range of each parent in the level above."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """An index with one tree per page of codes. Page IDs must be contiguous and start at 0."""

    def __init__(self, codes: np.ndarray, pages: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(codes), pages))
        pattern = codes[self._order]
        pages = pages[self._order]
        mask = ~np.zeros_like(pattern)
        self.levels: list[TreeLevel] = []
        while not is_run_start(pages).all():
            offset_in_page = np.arange(len(pages)) - np.searchsorted(pages, pages)
            first_child = np.flatnonzero(offset_in_page % FAN_OUT == 0)
            n_children = np.diff(first_child, append=len(pages))
            shared_ones = np.bitwise_and.reduceat(pattern & mask, first_child)
            shared_mask = shared_ones | np.bitwise_and.reduceat(
                ~pattern & mask, first_child
            )
            node_mask = mask & ~np.repeat(shared_mask, n_children)
            self.levels.append(
                TreeLevel(node_mask, pattern & node_mask, first_child, n_children)
            )
            mask = shared_mask
            pattern = shared_ones
            pages = pages[first_child]
        self.levels.append(TreeLevel(mask, pattern, pages, np.ones_like(pages)))

    def search(
        self, probes: np.ndarray, pages: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, code) indices for same-page pairs within ``max_distance``."""
        all_probe_idx = np.arange(len(probes))
        stack = [
            (len(self.levels), all_probe_idx, pages, np.zeros(len(probes), np.uint8))
        ]
        while stack:
            height, probe_idx, parent, distance = stack.pop()
            if not height:
                yield probe_idx, self._order[parent]
                continue
            level = self.levels[height - 1]
            n_children = level.n_children[parent]
            node = concat_ranges(level.first_child[parent], n_children)
            probe_idx = np.repeat(probe_idx, n_children)
            distance = np.repeat(distance, n_children)
            distance += np.bitwise_count(
                probes[probe_idx] & level.mask[node] ^ level.pattern[node]
            )
            candidates = np.flatnonzero(distance <= max_distance)
            for start in range(0, len(candidates), MAX_FRONTIER):
                batch = candidates[start : start + MAX_FRONTIER]
                stack.append(
                    (height - 1, probe_idx[batch], node[batch], distance[batch])
                )
