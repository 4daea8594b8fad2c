"""Remove or report long repeated byte strings using a suffix array."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    flatten,
    greatest,
    lag,
    lit,
    md5,
    nullif,
    struct,
    substring,
    when,
    xxhash64,
)

from pedalhouse.llm.arrays import merge_spans
from pedalhouse.llm.corpus import DOC_KEY, NULL_ID_KEY, doc_key, stored, utf8
from pedalhouse.llm.repeat_search import RepeatSearchConfig, find_repeats
from pedalhouse.llm.tasks import Rows, map_to_rows

# The context size grows by this factor after each round of repeat extension.
CONTEXT_GROWTH_FACTOR = 16


def remove_repeated_bytes(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    Texts are compared as UTF-8 bytes. All copies are removed, including overlapping ones within a
    document, and matches never cross document boundaries. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end``, and the
    ``kept`` bytes, which may contain partial multi-byte characters.

    Null texts are treated as empty, and texts are not truncated. Every row is a separate document
    regardless of its id, so duplicate rows count as copies of each other. Empty input returns an
    empty result. ``max_bucket`` does not affect the result.
    """
    texts = _select_keyed_texts(docs)
    span = array("start", col("start") + col("length"))
    spans = (
        find_repeats(texts, config, nested=False)
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_list(span)).alias("spans"))
    )
    return map_to_rows(
        texts.join(spans, DOC_KEY, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary",
    )


def find_maximal_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the ``repeat_id``, ``length``, ``doc_id`` and ``start`` of each repeat occurrence.

    No repeat can be extended by a byte on either side without losing an occurrence. The repeats
    cover everything that ``remove_repeated_bytes`` removes, and edge cases are handled the same
    way. A maximal repeat is omitted only if each of its windows is contained in a repeat with more
    occurrences; near-duplicates produce quadratically many of those.
    """
    texts = _select_keyed_texts(docs)
    seeds = _drop_continuation_segments(find_repeats(texts, config, nested=True))
    extended = _extend_repeats(seeds, texts.dropDuplicates(DOC_KEY), config.min_bytes)

    first_occurrence = F.min(struct(*DOC_KEY, "start", "length"))
    unique_repeats = (
        extended.groupBy("piece")
        .agg(md5(first_occurrence.cast("string")).alias("repeat_id"))
        .groupBy("repeat_id")
        .agg(F.min("piece").alias("piece"))
    )
    doc_id = nullif("doc_key", lit(NULL_ID_KEY)).alias("doc_id")
    return extended.join(unique_repeats, "piece").select(
        "repeat_id", "length", doc_id, "start"
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key(), col("doc_id").cast("long"), utf8().alias("text"))


def _remove_spans(documents: Rows) -> Rows:
    for doc_id, text, spans in documents:
        if spans is None:
            yield doc_id, len(text), [], text
            continue
        starts, ends = map(np.ndarray.tolist, merge_spans(spans[::2], spans[1::2]))
        gaps = zip([0, *ends], [*starts, len(text)], strict=True)
        kept_bytes = b"".join(text[start:end] for start, end in gaps)
        yield doc_id, len(text), list(zip(starts, ends, strict=True)), kept_bytes


def _drop_continuation_segments(segments: DataFrame) -> DataFrame:
    """Drop segments that continue another segment at the same offset in every occurrence."""
    first_starts = segments.groupBy("piece").agg(
        F.min(struct(*DOC_KEY, "start"))["start"].alias("first")
    )
    offset_hash = xxhash64(*DOC_KEY, col("start") - col("first")).cast("decimal(28)")
    signatures = (
        segments.join(stored(first_starts, "firsts"), "piece")
        .groupBy("piece", "first", "length")
        .agg(F.sum(offset_hash).alias("formation"), F.min("doc_key").alias("home"))
    )
    window_spec = Window.partitionBy("home", "formation").orderBy("first", "length")
    is_continuation = col("first") <= lag(
        col("first") + col("length"), default=-1
    ).over(window_spec)
    seeds = signatures.withColumn("continues", is_continuation).filter(
        ~col("continues")
    )
    return segments.join(stored(seeds.select("piece"), "seeds"), "piece", "left_semi")


def _extend_repeats(repeats: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Extend each repeat in both directions while all of its occurrences match."""
    finished = []
    while True:
        occurrences = collect_list(struct("piece", "start", "length")).alias("places")
        contexts = map_to_rows(
            repeats.groupBy(*DOC_KEY)
            .agg(occurrences)
            .join(texts, DOC_KEY)
            .select("text", "places"),
            partial(_extract_context_bytes, reach),
            "piece binary, left binary, right binary",
        )
        prefix_lengths = [
            _common_prefix_length(side, reach).alias(side) for side in ("left", "right")
        ]
        extensions = stored(contexts.groupBy("piece").agg(*prefix_lengths), "growth")
        extended = repeats.join(extensions, "piece").select(
            *DOC_KEY,
            "piece",
            (col("start") - col("left")).alias("start"),
            (col("left") + col("length") + col("right")).alias("length"),
            (greatest("left", "right") == reach).alias("may_grow"),
        )
        extended = stored(extended, "grown")
        finished.append(extended.filter(~col("may_grow")))
        repeats, reach = extended.filter("may_grow"), reach * CONTEXT_GROWTH_FACTOR
        if repeats.isEmpty():
            return reduce(DataFrame.union, finished)


def _extract_context_bytes(reach: int, documents: Rows) -> Rows:
    """Yield up to ``reach`` bytes on each side of every occurrence, with the left side reversed."""
    for text, occurrences in documents:
        for occurrence in occurrences:
            start = occurrence["start"]
            end = occurrence["start"] + occurrence["length"]
            yield occurrence["piece"], text[max(start - reach, 0) : start][::-1], text[
                end : end + reach
            ]


def _common_prefix_length(column: str, max_length: int) -> Column:
    """Return the common prefix length of all values, which equals that of their min and max."""
    min_value = F.min(column)
    max_value = F.max(column)

    def extend_prefix(length: Column, step: Column) -> Column:
        new_length = length + step
        is_common = substring(min_value, 1, new_length) == substring(
            max_value, 1, new_length
        )
        return when(
            (new_length <= F.length(min_value)) & is_common, new_length
        ).otherwise(length)

    steps = lit(
        [2**power for power in reversed(range(min(max_length.bit_length(), 31)))]
    )
    return aggregate(steps, lit(0), extend_prefix)
