"""An exact Hamming-distance self-join of 64-bit codes, using a distributed Gray-order index.

Two codes that differ in at most d bits match in at least k of d + k bit blocks, so each choice of k
blocks defines a forest rooted at the values of those blocks. Upper tree nodes are Spark rows
holding the bits common to all their codes. A node that exceeds the page size is split on its
leading unshared bits, giving contiguous ranges of Gray rank, and node pairs are pruned once the
distance between their shared bits exceeds the threshold. Tasks index the pages and compare at most
two at a time, however skewed the codes are.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from pedalhouse.llm.gray_index import GrayIndex
from pedalhouse.llm.tasks import Rows, chunk_by_size, map_to_columns
from pedalhouse.storage import materialize, materialize_and_measure

EDGE_COLUMNS = ("code", "near_code")

BITS_PER_SPLIT = 4
CODES_PER_SEARCH = 2**15


def find_spanning_edges(
    codes: DataFrame, max_distance: int, root_blocks: int = 1, page_size: int = 2048
) -> DataFrame:
    """Return edges spanning the connected components of distinct codes within ``max_distance``.

    Each task reduces its matching pairs to one edge per ``code``, so dense clusters do not produce
    quadratic output. ``root_blocks`` and ``page_size`` affect performance but not the components:
    a second root block triples the row count and makes the trees about 300 times smaller, which
    is worthwhile above roughly 100 million codes.
    """
    if not (
        max_distance >= 0 and 0 < root_blocks <= 64 - max_distance and page_size > 0
    ):
        raise ValueError("max_distance, root_blocks or page_size is out of range")
    masks = array(*map(_bitmask_lit, _root_masks(max_distance, root_blocks)))
    entries = _assign_child_nodes(
        codes.select("code", explode(masks).alias("parent")), col("parent")
    )
    pages, page_pairs = _split_into_pages(entries, max_distance, page_size)

    searches = pages.filter(size("codes") > 1).select(
        "codes", col("codes").alias("probes")
    )
    for pairs in page_pairs:
        pairs = pairs.join(pages.toDF("one", "codes"), "one")
        pairs = pairs.join(pages.toDF("other", "probes"), "other")
        searches = searches.union(pairs.select("codes", "probes"))
    edges = map_to_columns(
        searches, partial(_search_pages, max_distance), "code long, near_code long"
    )
    # A retried task may emit different spanning edges. Materialize to avoid mixing attempts.
    return materialize(edges, "near-codes")


def _root_masks(max_distance: int, root_blocks: int) -> list[int]:
    n_blocks = max_distance + root_blocks
    blocks = [
        2 ** (64 * (n + 1) // n_blocks) - 2 ** (64 * n // n_blocks)
        for n in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, root_blocks)]


def _bitmask_lit(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _assign_child_nodes(entries: DataFrame, split_mask: Column) -> DataFrame:
    """Assign each code to a child of its ``parent`` based on the bits under ``split_mask``."""
    node = xxhash64("parent", col("code").bitwiseAND(split_mask))
    return entries.select("code", "parent", node.alias("node"))


def _split_into_pages(
    entries: DataFrame, max_distance: int, page_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized nodes and return each page's ``codes`` and candidate page pairs per level."""
    pages, page_pairs, pending_pairs = [], [], None
    while True:
        nodes, metrics = materialize_and_measure(
            _summarise_nodes(entries, page_size), "nodes", crowded=count_if("crowded")
        )
        oversized = nodes.filter("crowded")
        leaf_rows = (
            entries.join(oversized, "node", "left_anti")
            if metrics["crowded"]
            else entries
        )
        pages.append(leaf_rows.groupBy("node").agg(collect_list("code").alias("codes")))

        summary = struct("node", "crowded", "mask", "pattern")
        next_pairs = oversized.select(summary.alias("one"), summary.alias("other"))
        if pending_pairs is not None:
            children = nodes.select("parent", summary.alias("child"))
            pairs = materialize(
                _expand_candidate_pairs(pending_pairs, children, max_distance), "pairs"
            )
            needs_split = col("one.crowded") | col("other.crowded")
            page_pairs.append(
                pairs.filter(~needs_split)
                .select("one.node", "other.node")
                .toDF("one", "other")
            )
            next_pairs = next_pairs.union(pairs.filter(needs_split))
        if not metrics["crowded"]:
            all_pages = reduce(DataFrame.union, pages)
            return (
                materialize(all_pages, "pages") if page_pairs else all_pages
            ), page_pairs

        splits = oversized.select(
            col("node").alias("parent"), _leading_unshared_bits().alias("cut")
        )
        to_split = entries.select("code", col("node").alias("parent")).join(
            splits, "parent"
        )
        entries = materialize(_assign_child_nodes(to_split, col("cut")), "entries")
        pending_pairs = next_pairs


def _summarise_nodes(entries: DataFrame, page_size: int) -> DataFrame:
    set_in_all = bit_and("code")
    set_in_any = bit_or("code")
    return entries.groupBy("parent", "node").agg(
        (count("*") > page_size).alias("crowded"),
        bitwise_not(set_in_all.bitwiseXOR(set_in_any)).alias("mask"),
        set_in_all.alias("pattern"),
    )


def _leading_unshared_bits() -> Column:
    single_bits = array(*[_bitmask_lit(1 << shift) for shift in reversed(range(64))])
    unshared = F.filter(single_bits, lambda bit: col("mask").bitwiseAND(bit) == 0)
    return aggregate(
        F.slice(unshared, 1, BITS_PER_SPLIT),
        _bitmask_lit(0),
        lambda a, b: a.bitwiseOR(b),
    )


def _expand_candidate_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Replace oversized nodes with their children and prune pairs beyond ``max_distance``."""
    pairs = pairs.withColumn("siblings", col("one.node") == col("other.node"))
    for side in ("one", "other"):
        pairs = (
            pairs.withColumn("parent", col(side)["node"])
            .join(children, "parent", "left")
            .withColumn(side, coalesce("child", side))
            .drop("parent", "child")
        )
    left, right = col("one"), col("other")
    common_mask = left["mask"].bitwiseAND(right["mask"])
    distance = bit_count(
        left["pattern"].bitwiseXOR(right["pattern"]).bitwiseAND(common_mask)
    )
    is_canonical = ~col("siblings") | (left["node"] < right["node"])
    return pairs.filter((distance <= max_distance) & is_canonical).select(
        "one", "other"
    )


def _search_pages(max_distance: int, searches: Rows) -> Rows:
    for batch in chunk_by_size(
        searches, lambda search: sum(map(len, search)), CODES_PER_SEARCH
    ):
        (codes, pages), (probes, probe_pages) = map(
            _flatten_pages, zip(*batch, strict=True)
        )
        vertices, vertex_ids = np.unique(
            np.concatenate([codes, probes]), return_inverse=True
        )
        roots = np.arange(len(vertices))
        for probe, code in GrayIndex(codes, pages).search(
            probes, probe_pages, max_distance
        ):
            _union_sets(roots, vertex_ids[len(codes) + probe], vertex_ids[code])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield vertices[non_roots].view(np.int64), vertices[roots[non_roots]].view(
            np.int64
        )


def _flatten_pages(pages: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    page_ids = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    return np.concatenate(pages).view(np.uint64), page_ids


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
