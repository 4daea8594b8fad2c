"""Chat examples against hand-worked ones and round trips. All turns are made up for the tests."""

import random
from hashlib import sha256

import pyarrow as pa
from pyspark.sql.functions import col

from pedalhouse.llm import chat
from tests.llm.corpora import sample_rows, table
from tests.support.comparing import collect_sorted_rows

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
CONVERSATION_ROWS = [
    (1, 3, "assistant", "Bye"),
    (1, 0, "user", "Hi 🚲"),
    (1, 1, "assistant", "a</s>"),
    (1, 2, "user", "Go"),
    (1, 4, "user", "Wait"),
]


def reference_summaries(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, _, role, text in collect_sorted_rows(
        (*row[:2], row[2] or "", row[3] or "") for row in rows
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    summaries = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        summaries.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return summaries


def round_trip_summaries(spark, rows: list[tuple]) -> list[tuple]:
    examples_df = chat.expand_prefix_targets(
        table(spark, rows, **COLUMNS), keep_unanswered=True
    )
    return [
        row[:5] for row in collect_sorted_rows(chat.summarise_examples(examples_df))
    ]


def test_builds_one_example_per_reply_with_prior_turns_as_context(spark):
    first_text = "<|user|>\nHi 🚲</s>\n<|assistant|>\na<\\/s></s>\n"
    second_text = first_text + "<|user|>\nGo</s>\n<|assistant|>\nBye</s>\n"
    turns_df = table(spark, CONVERSATION_ROWS, **COLUMNS)
    for end_marker in ("", "</s>"):
        examples = chat.expand_prefix_targets(
            turns_df, train_on_turn_end=bool(end_marker)
        ).collect()
        actual = [
            (n_turns, text, text[start:end])
            for _, n_turns, text, start, end, _ in examples
        ]
        assert sorted(actual) == [
            (2, first_text, "a<\\/s>" + end_marker),
            (4, second_text, "Bye" + end_marker),
        ]


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations", *COLUMNS)
    assert round_trip_summaries(spark, rows) == reference_summaries(rows)


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        *CONVERSATION_ROWS,
        (2, 0, "system", "no reply at all"),
        *[(3, 0, "assistant", None), (3, 1, "assistant", ""), (3, None, None, "last")],
        *[
            (4, 0, "user", "tie"),
            (4, 0, "assistant", "twice"),
            (4, 0, "assistant", "twice"),
        ],
        (None, None, None, None),
        (5, 0, "assistant", "long \\ " * 100_000),
        *[
            (6, n, ("user", "assistant")[n % 2], f"turn {n}")
            for n in range(3 * chat.TURNS_PER_RUN)
        ],
        *[(7, n, "assistant", f"turn {n}") for n in range(chat.TURNS_PER_RUN + 1)],
    ]
    assert round_trip_summaries(spark, rows) == reference_summaries(rows)


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"\\<>|[/s$\n",
        "assistant",
        "<|assistant|>\n",
        "</s>\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)]
    roles = rng.choices([*texts, *["assistant"] * 1000], k=len(texts))
    rows = [(n // 5, n, *turn) for n, turn in enumerate(zip(roles, texts, strict=True))]
    assert round_trip_summaries(spark, rows) == reference_summaries(rows)

    escaped = collect_sorted_rows(
        table(spark, rows, **COLUMNS).select(chat.escape_control_strings(col("text")))
    )
    assert not any(
        control in text for (text,) in escaped for control in chat.CONTROL_STRINGS
    )


def test_empty_input_produces_no_examples(spark):
    assert round_trip_summaries(spark, []) == []
