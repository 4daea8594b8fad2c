"""Find repeated byte strings in a corpus using a suffix array partitioned by content.

Suffixes that start with the same window share an anchor, so each anchor's excerpts form an
independent bucket of the suffix array. Only hashes are shuffled until an anchor is known to repeat,
and excerpts are deduplicated before their bytes are shuffled. If an anchor still has too many
distinct excerpts for one task, they are searched recursively with longer anchors. The recursion
terminates because an anchor as long as the window has only one distinct excerpt.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    flatten,
    lit,
    struct,
)
from xxhash import xxh3_128_digest

from pedalhouse.llm.corpus import DOC_KEY, stored
from pedalhouse.llm.excerpts import extract_excerpts
from pedalhouse.llm.suffix_array import find_repeat_occurrences
from pedalhouse.llm.tasks import Rows, chunk_by_size, map_to_columns, map_to_rows
from pedalhouse.storage import release

_EXCERPT_KEY = ["anchor", "digest"]

BYTES_PER_BATCH = 2**19
EXCERPTS_PER_ARRAY = 256


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The minimum repeat length, and the maximum number of excerpts per anchor in one task."""

    min_bytes: int = 200
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.max_bucket < 1:
            raise ValueError("min_bytes and max_bucket must be positive")

    @property
    def anchor_lengths(self) -> list[int]:
        """Ascending anchor lengths; short ones yield fewer excerpts, long ones reduce skew."""
        window = self.min_bytes
        return sorted({max(window // 4, 1), window - window // 16, window})


def find_repeats(
    texts: DataFrame, config: RepeatSearchConfig, nested: bool
) -> DataFrame:
    """Return the document key, ``start`` and ``length`` of each ``piece`` occurrence in ``texts``.

    A piece is a maximal repeat within its anchor's excerpts, so a longer repeat is reported as
    overlapping pieces. Together they cover exactly the repeated windows. If ``nested`` is false,
    occurrences contained in another occurrence in the same excerpt are omitted.
    """
    texts = texts.select(*DOC_KEY, lit(False).alias("has_twin"), "text")
    return _search_repeats(texts, config, config.anchor_lengths, nested)


def _search_repeats(
    texts: DataFrame,
    config: RepeatSearchConfig,
    anchor_lengths: Sequence[int],
    nested: bool,
) -> DataFrame:
    locations = _locate_repeated_anchors(texts, config.min_bytes, anchor_lengths[0])
    excerpts = _deduplicate_excerpts(locations, texts)
    bucket_sizes = excerpts.groupBy("anchor").count()
    skewed_anchors = stored(
        bucket_sizes.filter(col("count") > config.max_bucket), "crowded"
    )

    to_scan, skew_matches = excerpts, []
    if len(anchor_lengths) > 1 and not skewed_anchors.isEmpty():
        to_scan = excerpts.join(skewed_anchors, "anchor", "left_anti")
        to_split = excerpts.join(skewed_anchors, "anchor", "left_semi").toDF(
            *texts.columns
        )
        skew_matches.append(
            _search_repeats(to_split, config, anchor_lengths[1:], nested)
        )
    matches = map_to_columns(
        to_scan.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_scan_buckets, config.min_bytes, nested),
        "anchor long, digest long, piece binary, offset int, length int",
    )
    all_matches = stored(
        matches.union(*skew_matches) if skew_matches else matches, "in-excerpts"
    )
    release(excerpts, skewed_anchors, *skew_matches)

    start = (col("start") + col("offset")).alias("start")
    pieces = locations.drop("length").join(all_matches, _EXCERPT_KEY)
    pieces = stored(pieces.select(*DOC_KEY, "piece", start, "length"), "pieces")
    release(locations, all_matches)
    return pieces


def _locate_repeated_anchors(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    all_locations = map_to_columns(
        texts.filter(F.length("text") >= window),
        partial(_extract_excerpt_rows, window, anchor_bytes),
        "doc_key long, doc_tag long, has_twin boolean, start int, length int,"
        " anchor long, digest long",
    )
    all_locations = stored(all_locations, "all-places")
    anchors = all_locations.groupBy("anchor").agg(_is_repeated().alias("recurs"))
    repeated_anchors = stored(anchors.filter("recurs").select("anchor"), "anchors")
    locations = stored(
        all_locations.join(repeated_anchors, "anchor", "left_semi"), "places"
    )
    release(all_locations, repeated_anchors)
    return locations


def _is_repeated() -> Column:
    return (count("*") > 1) | bool_or("has_twin")


def _deduplicate_excerpts(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct excerpt from its first occurrence so task retries are deterministic."""
    first_location = F.min(struct(*DOC_KEY, "start", "length")).alias("place")
    slice_spec = array(
        *_EXCERPT_KEY, col("recurs").cast("long"), "place.start", "place.length"
    )
    slice_specs = (
        locations.groupBy(*_EXCERPT_KEY)
        .agg(_is_repeated().alias("recurs"), first_location)
        .select("place.doc_key", "place.doc_tag", slice_spec.alias("order"))
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_list("order")).alias("wanted"))
    )
    sources = (
        texts.dropDuplicates(DOC_KEY)
        .join(slice_specs, DOC_KEY)
        .select("text", "wanted")
    )
    schema = "anchor long, digest long, has_twin boolean, text binary"
    return stored(map_to_rows(sources, _slice_excerpts, schema), "excerpts")


def _extract_excerpt_rows(window: int, anchor_bytes: int, texts: Rows) -> Rows:
    for batch in chunk_by_size(texts, lambda row: len(row[-1]), BYTES_PER_BATCH):
        *metadata_columns, contents = zip(*batch, strict=True)
        text_indices, *excerpts = extract_excerpts(contents, window, anchor_bytes)
        yield *[
            np.array(column)[text_indices] for column in metadata_columns
        ], *excerpts


def _slice_excerpts(sources: Rows) -> Rows:
    for text, slice_specs in sources:
        for anchor, digest, is_repeated, start, length in slice_specs.reshape(
            -1, 5
        ).tolist():
            yield anchor, digest, bool(is_repeated), text[start : start + length]


def _scan_buckets(min_bytes: int, nested: bool, excerpts: Rows) -> Rows:
    buckets = (list(bucket) for _, bucket in groupby(excerpts, itemgetter(0)))
    for batch in chunk_by_size(buckets, len, EXCERPTS_PER_ARRAY):
        anchors, digests, has_duplicate, texts = zip(*chain(*batch), strict=True)
        matches = find_repeat_occurrences(
            texts, np.array(has_duplicate), min_bytes, nested
        )
        piece_hashes = [
            xxh3_128_digest(texts[text_index][start : start + length])
            for text_index, start, length in np.transpose(matches).tolist()
        ]
        keys = [np.array(key)[matches.text] for key in (anchors, digests)]
        yield *keys, piece_hashes, matches.start, matches.length
