"""Match rolling word windows against fixed blocks (Bentley and McIlroy, 1999).

Documents are hash-partitioned into bundles and hashes into shards, both of bounded size. A bundle
emits one row per shard with four bytes per distinct block or window. This limits skew: a passage
found in a third of all documents still costs only one entry per bundle. Each shard indexes the
blocks, probes the index with the windows and returns the matching hashes to each bundle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from pedalhouse.llm.arrays import (
    is_run_start,
    is_in_sorted,
    start_offsets,
    concat_ranges,
    rolling_hashes,
    hash_tokens,
)
from pedalhouse.llm.corpus import DOC_KEY, stored
from pedalhouse.llm.tasks import Rows, map_groups, map_to_rows
from pedalhouse.session import eager_shuffle_cleanup
from pedalhouse.storage import materialize_buckets, release

BUNDLES_PER_SHARD = 4
BUNDLES_PER_BUCKET = 2

_LOCATION_SCHEMA = "struct<doc_key long, doc_tag long, position int>"
_HIT_SCHEMA = (
    f"anchor long, length int, before binary, after binary, reference {_LOCATION_SCHEMA},"
    f" places array<{_LOCATION_SCHEMA}>"
)


@dataclass(frozen=True)
class _AnchorLayout:
    min_words: int
    n_shards: int

    @property
    def block_words(self) -> int:
        """The largest block size such that any ``min_words``-word span contains a full block."""
        return (self.min_words + 1) // 2


@dataclass(frozen=True)
class BundledTexts:
    """Keyed texts, bucketed by ``bundle`` so that later steps do not have to shuffle them."""

    rows: DataFrame
    n_shards: int
    n_buckets: int

    def beside(self, results: DataFrame) -> DataFrame:
        """Union the texts with per-bundle or per-document ``results``, shuffling only the latter."""
        if "bundle" not in results.columns:
            results = results.withColumn("bundle", _bundle_number(self.n_shards))
        results = results.repartition(self.n_buckets, "bundle")
        # Spark only recognises that the union preserves bucketing if the table does not come first.
        return results.unionByName(self.rows, allowMissingColumns=True)


def bundle_texts(texts: DataFrame, bundle_bytes: int) -> BundledTexts:
    """Partition keyed ``texts`` into bundles of about ``bundle_bytes`` and materialize them."""
    spark = texts.sparkSession
    (total_bytes,) = texts.agg(F.sum(length("text"))).first()
    n_shards = math.ceil((total_bytes or 1) / (bundle_bytes * BUNDLES_PER_SHARD))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(n_shards * BUNDLES_PER_SHARD // BUNDLES_PER_BUCKET, max_buckets)
    texts = texts.withColumn("bundle", _bundle_number(n_shards))
    with eager_shuffle_cleanup(spark):
        rows = materialize_buckets(texts, "bundle", n_buckets, "bundles")
    return BundledTexts(rows, n_shards, n_buckets)


def _bundle_number(n_shards: int) -> Column:
    return pmod(xxhash64(*DOC_KEY), lit(n_shards * BUNDLES_PER_SHARD))


def find_anchor_hits(texts: BundledTexts, min_words: int) -> DataFrame:
    """Find every window in ``texts`` that matches a block elsewhere, along with that block.

    Each row holds the hash of an ``anchor`` of ``length`` words, plus the context ``before`` and
    ``after`` it needed to detect a duplicate span of ``min_words``. ``places`` lists all locations
    in one bundle that share this context, and ``reference`` is the first block-aligned one.

    Contexts repeated within a document are resolved locally, which limits the output for periodic
    texts. These rows have a null anchor: the ``length`` words at the row's location duplicate
    those at its reference.
    """
    layout = _AnchorLayout(min_words, texts.n_shards)
    columns = "bundle", *DOC_KEY, "text"
    hashes = map_groups(
        texts.rows.select(*columns),
        "bundle",
        partial(_hash_bundles, layout),
        "shard long, bundle long, blocks binary, probes binary",
    )
    matches = map_to_rows(
        _repartition_and_sort(hashes, "shard"),
        _probe_shards,
        "bundle long, text binary",
    )
    matches = stored(matches, "answers")
    texts_with_matches = texts.beside(matches).select(*columns)
    hits = map_groups(
        texts_with_matches, "bundle", partial(_describe_hits, layout), _HIT_SCHEMA
    )
    hits = stored(hits, "hits", "zstd")
    release(matches)
    return hits


def _repartition_and_sort(rows: DataFrame, group: str) -> DataFrame:
    return rows.repartition(group).sortWithinPartitions(group)


class _Bundle:
    """A bundle's deduplicated documents, with each window's hash, document index and position."""

    def __init__(self, rows: Iterable[tuple], layout: _AnchorLayout) -> None:
        self.answers, self.texts = bytearray(), {}
        for _, doc_key, doc_tag, content in rows:
            if doc_key is None:
                self.answers += content
            else:
                self.texts[doc_key, doc_tag] = content
        self.texts = dict(sorted(self.texts.items()))

        word_hashes = [hash_tokens(text.split()) for text in self.texts.values()]
        n_words = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        n_windows = np.where(
            n_words < layout.min_words, 0, n_words - layout.block_words + 1
        )
        hashes = rolling_hashes(np.concatenate(word_hashes), layout.block_words)
        # After the modulo, the high 32 bits select the shard and the low 32 bits are sent to it.
        self.hashes = hashes[
            concat_ranges(start_offsets(n_words), n_windows)
        ] % np.uint64(layout.n_shards << 32)
        self.owners = np.repeat(np.arange(len(word_hashes)), n_windows)
        self.positions = concat_ranges(np.zeros_like(n_windows), n_windows)


def _hash_bundles(layout: _AnchorLayout, texts: Rows) -> Rows:
    for bundle_id, rows in groupby(texts, itemgetter(0)):
        bundle = _Bundle(rows, layout)
        blocks = np.sort(bundle.hashes[bundle.positions % layout.block_words == 0])
        probes = np.sort(bundle.hashes)
        # Keep up to two equal probes: a block always matches itself, so a hit requires a second.
        probes = np.delete(probes, np.flatnonzero(probes[2:] == probes[:-2]))
        blocks_by_shard = dict(_split_by_shard(blocks[is_run_start(blocks)]))
        for shard, shard_probes in _split_by_shard(probes):
            yield shard, bundle_id, blocks_by_shard.get(shard, b""), shard_probes


def _split_by_shard(hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    for shard, low_bits in _iter_key_runs(hashes >> 32, hashes.astype(np.uint32)):
        yield shard, low_bits.tobytes()


def _iter_key_runs(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(key, values)`` for each run of consecutive equal keys."""
    run_starts = np.flatnonzero(is_run_start(keys))
    return zip(keys[run_starts].tolist(), np.split(values, run_starts)[1:], strict=True)


def _probe_shards(hashes: Rows) -> Rows:
    for shard, rows in groupby(hashes, itemgetter(0)):
        blocks = bytearray()
        probes = bytearray()
        bundle_ids = []
        probe_counts = []
        for _, bundle_id, bundle_blocks, bundle_probes in rows:
            blocks += bundle_blocks
            probes += bundle_probes
            bundle_ids.append(bundle_id)
            probe_counts.append(len(bundle_probes) // 4)
        probes = np.frombuffer(probes, np.uint32)
        is_hit = is_in_sorted(probes, np.sort(np.frombuffer(blocks, np.uint32)))
        hits = probes[is_hit]
        hit_bundles = np.repeat(bundle_ids, probe_counts)[is_hit]
        sorted_hits = np.sort(hits)
        is_shared = is_in_sorted(hits, sorted_hits[~is_run_start(sorted_hits)])
        for bundle_id, matches in _iter_key_runs(
            hit_bundles[is_shared], hits[is_shared] | np.uint64(shard << 32)
        ):
            yield bundle_id, matches.tobytes()


def _describe_hits(layout: _AnchorLayout, answered: Rows) -> Rows:
    width = layout.block_words
    for _, rows in groupby(answered, itemgetter(0)):
        bundle = _Bundle(rows, layout)
        is_hit = is_in_sorted(
            bundle.hashes, np.sort(np.frombuffer(bundle.answers, np.uint64))
        )
        documents = list(bundle.texts.items())
        locations_by_context: dict[tuple, list[tuple]] = {}
        for doc_idx, positions in _iter_key_runs(
            bundle.owners[is_hit], bundle.positions[is_hit]
        ):
            key, text = documents[doc_idx]
            first_seen, repeats = _deduplicate_contexts(
                text.split(), positions.tolist(), layout
            )
            for context, position in first_seen.items():
                locations_by_context.setdefault(context, []).append((*key, position))
            for start, end, lag in repeats:
                yield None, end - start, b"", b"", (*key, start - lag), [(*key, start)]
        for (before, anchor, after), locations in locations_by_context.items():
            reference = next((loc for loc in locations if loc[-1] % width == 0), None)
            yield xxh3_64_intdigest(
                anchor
            ) - 2**63, width, before, after, reference, locations


def _deduplicate_contexts(
    words: list[bytes], positions: list[int], layout: _AnchorLayout
) -> tuple[dict[tuple, int], list[tuple[int, int, int]]]:
    """Return each hit context's first position in a document, and the spans that repeat one."""
    width, join = layout.block_words, b" ".join
    first_seen, last_seen, repeats = {}, {}, []
    for pos in positions:
        start = max(pos - width + 1, 0)
        end = min(pos + layout.min_words, len(words))
        context = (
            join(words[start:pos]),
            join(words[pos : pos + width]),
            join(words[pos + width : end]),
        )
        lag = pos - last_seen.get(context, pos)
        last_seen[context] = pos
        if not lag:
            first_seen[context] = pos
            continue
        if repeats and repeats[-1][2] == lag and repeats[-1][1] >= start:
            start = repeats.pop()[0]
        repeats.append((start, end, lag))
    return first_seen, repeats
