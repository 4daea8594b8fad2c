"""Hashes and index arithmetic on numpy arrays, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 over the golden ratio; multiplying by it scatters bits upwards.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_tokens(tokens: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every window of ``width`` consecutive values."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    if width == 1:
        return values.astype(np.uint64, copy=False)
    half = width // 2
    halves = rolling_hashes(values, half)
    hashes = halves[:-half] * np.uint64(pow(HASH_MULTIPLIER, half, 2**64))
    hashes += halves[half:]
    return (
        hashes[:-1] * np.uint64(HASH_MULTIPLIER) + values[width - 1 :]
        if width % 2
        else hashes
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts when pieces of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def is_in_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in the sorted array ``known``; both hold unsigned hashes."""
    # A table of low bits turns most absent values away before the binary search.
    low_bits = (1 << min(len(known).bit_length() + 5, 24)) - 1
    table = np.zeros(low_bits + 1, bool)
    table[known & low_bits] = True
    found = table[values & low_bits]
    likely = values[found]
    found[found] = known.take(np.searchsorted(known, likely), mode="clip") == likely
    return found


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs that half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]
