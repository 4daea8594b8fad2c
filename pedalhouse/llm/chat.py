"""Convert conversations into training examples, one per assistant turn.

Each turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts
are escaped by inserting a backslash after the first character of every control string and after
every backslash. The escaping is reversible and prevents text from injecting a turn. No Python runs
on the executors.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from pedalhouse.llm.corpus import eval_once, null_to_empty

ASSISTANT = "assistant"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# The chat template's delimiters, plus special tokens of common tokenizers.
CONTROL_STRINGS = ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]")

# Examples from longer conversations are distributed across tasks in chunks of this many turns.
TURNS_PER_RUN = 64

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *[f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS],
    ]
)


def escape_control_strings(text: Column) -> Column:
    """Escape all control strings and backslashes in ``text``."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_prefix_targets(
    turns: DataFrame, keep_unanswered: bool = False, train_on_turn_end: bool = False
) -> DataFrame:
    """Build one training example per assistant row of ``(conv_id, turn, role, text)``.

    An example's ``text`` holds the first ``n_turns`` turns, ending with that reply. Loss applies
    only to the zero-based code point range ``[loss_start, loss_end)``, which covers the reply and,
    with ``train_on_turn_end``, its end marker. With ``keep_unanswered``, a conversation that does
    not end in a reply gets an extra example with an empty loss range, so no turn is dropped.
    ``is_whole`` flags the example that contains all turns.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty, duplicate rows are separate turns, and rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, so a conversation must fit in one row and its output size
    is quadratic in its length. Other columns are ignored, and empty input produces no examples.
    """
    turn = struct(
        col("turn").isNull(),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )
    conversations = (
        turns.groupBy("conv_id")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select("conv_id", transform("turns", _render_turn).alias("turns"))
    )
    last_run = floor((size("turns") - 1) / TURNS_PER_RUN).cast("int")
    later_runs = (
        conversations.filter(last_run > 0)
        .withColumn("run", explode(sequence(lit(1), last_run)))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, "conv_id", "run"
        )
    )
    runs = conversations.withColumn("run", lit(0)).union(later_runs)

    offset = col("run") * TURNS_PER_RUN
    prefix_lengths = sequence(offset + 1, least(offset + TURNS_PER_RUN, size("turns")))
    reply_header = ROLE_START + ASSISTANT + ROLE_END
    last_turn = element_at("turns", col("n_turns"))
    is_reply = last_turn.startswith(reply_header)
    is_whole = col("n_turns") == size("turns")
    end = length("text")
    masked_suffix_len = len(TURN_END) - (
        len(TURN_END.rstrip()) if train_on_turn_end else 0
    )
    return (
        runs.withColumn("n_turns", explode(prefix_lengths))
        .filter(is_reply | (is_whole & lit(keep_unanswered)))
        .withColumn("text", concat_ws("", F.slice("turns", 1, col("n_turns"))))
        .select(
            "conv_id",
            "n_turns",
            "text",
            when(is_reply, end - length(last_turn) + len(reply_header))
            .otherwise(end)
            .alias("loss_start"),
            when(is_reply, end - masked_suffix_len).otherwise(end).alias("loss_end"),
            is_whole.alias("is_whole"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse an example's text into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2)
        return eval_once(
            transform(parts, unescape),
            lambda unescaped: struct(
                unescaped[0].alias("role"), unescaped[1].alias("text")
            ),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples into one row per conversation for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (over each turn's role, newline, text, newline) come from
    parsing the ``is_whole`` example. ``loss_chars`` and ``loss_sha256`` cover the unescaped target
    text of all examples in order. ``formatted_chars`` is the total length of all ``n_examples``.
    """
    text, start = col("text"), col("loss_start")
    parsed = when(col("is_whole"), parse_turns(text))
    transcript = transform(
        "parsed", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_examples = examples.withColumn("parsed", parsed).select(
        "conv_id",
        array_size("parsed").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length(text).alias("chars"),
        unescape(substr(text, start + 1, col("loss_end") - start)).alias("target"),
    )
    targets = sort_array(collect_list(struct("chars", "target")))["target"]
    return parsed_examples.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum(length("target")).alias("loss_chars"),
        sha2(concat_ws("", targets), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _render_turn(turn: Column) -> Column:
    role = escape_control_strings(turn["role"])
    text = escape_control_strings(turn["text"])
    return concat(lit(ROLE_START), role, lit(ROLE_END), text, lit(TURN_END))
