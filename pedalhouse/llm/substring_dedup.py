"""Remove passages that occur earlier in the corpus, using fixed-block anchors.

Every sufficiently long repeat contains one of the non-overlapping blocks of its first occurrence,
so each later copy has a rolling window that hits that block. Each hit is extended word by word in
both directions against the earliest identical block, and extensions on the same diagonal are merged
into maximal repeats. Windows not covered by that extension may still match around a later block, so
they become the anchors of a second pass. Each pass aggregates to a minimum, which avoids comparing
copies pairwise. Identical windows contain identical blocks, so one shuffle by block serves both
passes. Only skewed blocks use joins instead, which Spark can split across tasks.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    col,
    collect_list,
    decode,
    desc,
    explode,
    first,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pedalhouse.llm.arrays import merge_spans
from pedalhouse.llm.block_anchors import bundle_texts, find_anchor_hits
from pedalhouse.llm.corpus import DOC_KEY, NULL_ID_KEY, doc_key, stored, utf8
from pedalhouse.llm.tasks import Rows, map_to_rows
from pedalhouse.session import eager_shuffle_cleanup, estimate_task_count
from pedalhouse.storage import release

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text binary,"
    " repeats array<struct<start int, length int, source_id long, source_start int>>"
)
_MATCH_COLUMNS = ("source_key", "source_tag", "lag", "start", "end")
_WINDOW_KEY = ["window", "checksum"]

# Hits and their contexts are the largest shuffle, so extension is split into this many batches.
EXTENSION_ROUNDS = 2

# An anchor is skewed if it exceeds this fraction of all hits, or one task's share of them.
CROWDED_SHARE = 0.001
# Cap on the skewed anchors handled separately, so that the list stays small at any scale.
MAX_CROWDED_ANCHORS = 10_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, bundle_bytes: int = 2**22
) -> DataFrame:
    """Remove every window of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same document, and
    is evaluated on the original input. Returns one row per input row with ``doc_id``, ``n_words``,
    ``n_removed``, ``text`` (the remaining words joined by single spaces) and ``repeats``. Each
    repeat holds its word positions in this document and in its source, and extends until the two
    differ or another copy becomes the source.

    Null texts have no words, and texts are not truncated. Null ids sort last, and a text checksum
    breaks ties between equal ids. Rows with the same id and text count as one document and get the
    same result. Empty input returns an empty result. ``bundle_bytes`` sets how much text a task
    holds at a time and does not affect the result. A bucketed copy of the texts is written to the
    shared directory, so the session needs permission to create and drop a table in its current
    database.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(*doc_key(), col("doc_id").cast("long"), utf8().alias("text"))
    bundled = bundle_texts(texts, bundle_bytes)
    match_batches = _match_hits(find_anchor_hits(bundled, min_words), min_words)
    matches = reduce(DataFrame.union, match_batches)
    matches_agg = flatten(collect_list(array(*_MATCH_COLUMNS))).alias("matches")
    matches = stored(matches.groupBy(*DOC_KEY).agg(matches_agg), "matches")
    release(*match_batches)
    # A window can reuse the existing bucketing; a join would reshuffle the texts by document.
    doc_matches = first("matches", ignorenulls=True).over(
        Window.partitionBy(*DOC_KEY, "bundle")
    )
    texts_with_matches = (
        bundled.beside(matches)
        .select("doc_id", "text", doc_matches.alias("matches"))
        .filter(col("text").isNotNull())
    )
    result = map_to_rows(texts_with_matches, _remove_matched_words, _RESULT_SCHEMA)
    return result.withColumn("text", col("text").cast("string"))


def _match_hits(hits: DataFrame, min_words: int) -> list[DataFrame]:
    """Return the matches in materialized batches, and release the materialized ``hits``."""
    anchor = col("anchor")
    hit_counts = hits.select(anchor, size("places.position").alias("hits"))
    n_hits = hit_counts.agg(F.sum("hits")).first()[0] or 0
    # Each hit produces one extension and up to one window per word of the anchor.
    tasks = estimate_task_count(
        hits.sparkSession, n_hits * (min_words + 3) // 2 // EXTENSION_ROUNDS
    )
    skewed_anchors = _find_skewed_anchors(
        hit_counts, n_hits * min(CROWDED_SHARE, 1 / (tasks * EXTENSION_ROUNDS))
    )
    is_null_or_skewed = anchor.isNull() | anchor.isin(skewed_anchors)
    batch_id = pmod(xxhash64(anchor), lit(EXTENSION_ROUNDS))
    match_batches = [
        _match_in_tasks(
            hits.filter(~is_null_or_skewed & (batch_id == i)), min_words, tasks
        )
        for i in range(EXTENSION_ROUNDS)
    ]
    isolated_hits = stored(hits.filter(is_null_or_skewed), "crowded", "zstd")
    release(hits)
    return [*match_batches, _match_by_joins(isolated_hits, min_words)]


def _find_skewed_anchors(hit_counts: DataFrame, max_hits: float) -> list[int]:
    """Return the anchors whose total ``hits`` exceed ``max_hits``, most frequent first."""
    skewed_anchors = (
        hit_counts.dropna(subset=["anchor"])
        .groupBy("anchor")
        .agg(F.sum("hits").alias("hits"))
        .filter(col("hits") > max_hits)
        .orderBy(desc("hits"))
        .limit(MAX_CROWDED_ANCHORS)
    )
    with eager_shuffle_cleanup(hit_counts.sparkSession):
        return [row.anchor for row in skewed_anchors.collect()]


def _match_in_tasks(hits: DataFrame, min_words: int, tasks: int) -> DataFrame:
    """Materialize the matches for ``hits``, running both passes after one shuffle by anchor."""
    paired_hits = _with_earliest_reference(
        hits.repartition(tasks, "anchor"), ["anchor"], ["before", "after"]
    )
    spans = _build_candidate_spans(_extend_hits(paired_hits), min_words)
    return stored(
        _spans_to_matches(
            _with_earliest_reference(spans, [*_WINDOW_KEY, "anchor"], [])
        ),
        "wave",
        "zstd",
    )


def _match_by_joins(hits: DataFrame, min_words: int) -> DataFrame:
    """Materialize the matches for already materialized ``hits``, using joins to handle skew."""

    def to_spans(paired_hits: DataFrame) -> DataFrame:
        return _build_candidate_spans(_extend_hits(paired_hits), min_words)

    spans = _join_earliest_reference(
        hits, ["anchor"], ["before", "after"], then=to_spans
    )
    return _join_earliest_reference(spans, _WINDOW_KEY, [], then=_spans_to_matches)


def _with_earliest_reference(
    rows: DataFrame, key: list[str], context_cols: list[str]
) -> DataFrame:
    """Add each key's ``earliest`` reference with its context, and drop keys with no reference.

    A row whose first key column is null is already resolved and keeps its own reference.
    """
    row_ref = when(col("reference").isNotNull(), struct("reference", *context_cols))
    min_ref = F.min(row_ref).over(Window.partitionBy(*key))
    rows = rows.withColumn(
        "earliest", when(col(key[0]).isNull(), row_ref).otherwise(min_ref)
    )
    return rows.filter(col("earliest").isNotNull())


def _join_earliest_reference(
    rows: DataFrame,
    key: list[str],
    context_cols: list[str],
    then: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the ``earliest`` reference like ``_with_earliest_reference``, but using a join.

    Applies ``then`` to the joined rows, materializes the result and releases ``rows``.
    """
    row_ref = struct("reference", *context_cols)
    earliest = stored(
        rows.dropna(subset=[*key, "reference"])
        .groupBy(*key)
        .agg(F.min(row_ref).alias("earliest")),
        "earliest",
        "zstd",
    )
    resolved = rows.filter(col(key[0]).isNull()).withColumn("earliest", row_ref)
    result = stored(
        then(rows.join(earliest, key).unionByName(resolved)), "joined", "zstd"
    )
    release(rows, earliest)
    return result


def _extend_hits(paired_hits: DataFrame) -> DataFrame:
    """Return each hit's ``source`` and the number of matching words to the ``left`` and ``right``.

    The context words ``before`` and ``after`` the hit, nearest first, are kept only on a mismatch.
    """
    before, after = col("before"), col("after")
    is_same_context = (before == col("earliest.before")) & (
        after == col("earliest.after")
    )
    return paired_hits.select(
        "anchor",
        "length",
        "reference",
        "places",
        col("earliest.reference").alias("source"),
        _count_matching_words(before, col("earliest.before"), backwards=True).alias(
            "left"
        ),
        _count_matching_words(after, col("earliest.after"), backwards=False).alias(
            "right"
        ),
        when(~is_same_context, reverse(_split_words(before))).alias("before"),
        when(~is_same_context, _split_words(after)).alias("after"),
    )


def _split_words(text: Column) -> Column:
    """Split on spaces, decoding one character per byte so that arbitrary bytes compare exactly."""
    return array_remove(split(decode(text, "ISO-8859-1"), " "), "")


def _count_matching_words(one: Column, other: Column, backwards: bool) -> Column:
    words, other_words = (
        reverse(_split_words(text)) if backwards else _split_words(text)
        for text in (one, other)
    )
    match_mask = array_append(
        zip_with(words, other_words, lambda a, b: a.eqNullSafe(b)), False
    )
    first_mismatch = array_position(match_mask, False).cast("int")
    n_spaces = length(one) - octet_length(replace(one.cast("string"), lit(" ")))
    n_words = n_spaces + (length(one) > 0).cast("int")
    return when(one == other, n_words).otherwise(first_mismatch - 1)


def _build_candidate_spans(extended_hits: DataFrame, min_words: int) -> DataFrame:
    """Build spans for extensions of at least ``min_words`` and windows that go past an extension.

    A window has ``lead`` words before its anchor and its remaining words after it. An extension
    already references its source, so its window key is null.
    """
    lead = col("lead")
    left = col("left")
    right = col("right")
    n_trailing = min_words - col("length") - lead
    leads = when(col("before").isNotNull(), sequence(lit(-1), size("before")))
    is_window = lead >= 0
    exceeds_extension = (n_trailing <= size("after")) & (
        (lead > left) | (n_trailing > right)
    )
    is_long_enough = left + col("length") + right >= min_words
    window = F.slice("before", 1, lead), col("anchor"), F.slice("after", 1, n_trailing)
    return (
        extended_hits.withColumn("lead", explode(leads.otherwise(array(lit(-1)))))
        .filter(when(is_window, exceeds_extension).otherwise(is_long_enough))
        .select(
            "anchor",
            "length",
            "places",
            when(is_window, xxhash64(*window)).alias("window"),
            when(is_window, F.hash(*window)).alias("checksum"),
            when(is_window, col("reference"))
            .otherwise(col("source"))
            .alias("reference"),
            when(is_window, lead).otherwise(left).alias("left"),
            when(is_window, n_trailing).otherwise(right).alias("right"),
        )
    )


def _spans_to_matches(spans: DataFrame) -> DataFrame:
    """Return a word span for each occurrence after its source, with their offset as ``lag``."""
    position = col("place.position")
    return (
        spans.withColumn("source", col("earliest.reference"))
        .withColumn("place", explode("places"))
        .filter(col("source") < col("place"))
        .select(
            "place.doc_key",
            "place.doc_tag",
            col("source.doc_key").alias("source_key"),
            col("source.doc_tag").alias("source_tag"),
            (position - col("source.position")).alias("lag"),
            (position - col("left")).alias("start"),
            (position + col("length") + col("right")).alias("end"),
        )
    )


def _remove_matched_words(documents: Rows) -> Rows:
    for doc_id, text, matches in documents:
        words = text.split()
        kept_words, repeats = words, []
        if matches is not None:
            repeats = _merge_matches(matches.reshape(-1, len(_MATCH_COLUMNS)).tolist())
            starts, lengths = np.array([repeat[:2] for repeat in repeats]).T
            starts, ends = merge_spans(starts, starts + lengths)
            gaps = zip([0, *ends], [*starts, len(words)], strict=True)
            kept_words = [word for start, end in gaps for word in words[start:end]]
        yield doc_id, len(words), len(words) - len(kept_words), b" ".join(
            kept_words
        ), repeats


def _merge_matches(matches: list[list[int]]) -> list[tuple]:
    """Merge overlapping or adjacent matches on the same diagonal, and drop nested repeats."""
    merged: list[list] = []
    for *diagonal, start, end in sorted(matches):
        if merged and merged[-1][2] == diagonal and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, diagonal])

    repeats, max_end = [], 0
    for start, end, (source_key, _, lag) in sorted(
        merged, key=lambda span: (span[0], -span[1])
    ):
        if end > max_end:
            source_id = None if source_key == NULL_ID_KEY else source_key
            repeats.append((start, end - start, source_id, start - lag))
            max_end = end
    return repeats
