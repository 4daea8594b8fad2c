"""Counts that describe how a text is written, from built-in expressions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pedalhouse.llm.corpus import WORD_PATTERN, eval_once

REPEAT_WINDOW = 3

# The characters that each of these signals counts.
CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": r"[!?]",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[^\p{L}\p{M}\p{N}]",
}
# The bulk of any prose, in which none of them is interested.
PLAIN_CHARACTER_PATTERN = r"[\x20\x09-\x0D\p{Ll}]+"

_POSITION_BITS = 32


def compute_text_signals(text: Column) -> Column:
    """A struct of long counts for a non-null text.

    ``n_words``, ``word_chars`` and ``n_distinct_words`` count words and their code points.
    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those that equal an earlier one.
    ``n_repeat_words`` counts words in three-word windows that the text has more than once. The
    rest are named in ``COUNTED_CHARACTERS``. Time grows with n log n in the number of words.
    """
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, PLAIN_CHARACTER_PATTERN, "").alias("notable"),
    )
    return eval_once(
        parts,
        lambda part: _build_counts_struct(
            part["words"], part["lines"], part["notable"]
        ),
    )


def _build_counts_struct(words: Column, lines: Column, notable: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        **{
            name: regexp_count(notable, lit(kind))
            for name, kind in CHARACTER_COUNT_PATTERNS.items()
        },
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Sort all windows by a cheap hash, then only those that share one by their words."""
    steps = range(REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + step if step else start] for step in steps]

    def hashed(start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), _POSITION_BITS) + start

    def spelt(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    entries = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hashed)
    suspects = _filter_duplicate_entries(
        entries, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(suspects, spelt), lambda entry: entry["words"]
    )
    covered = transform(
        repeated, lambda entry: array(*[entry["start"] + n for n in steps])
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another has too; entries must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (key(entry) == key(get(ordered, at - 1)))
            | (key(entry) == key(get(ordered, at + 1))),
        )

    return eval_once(sort_array(entries), beside_an_equal)
