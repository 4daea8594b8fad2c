"""Small corpora for the text operators. All texts are made up for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "tre", "an", "sö", "qué", "bu", "ri", "ste", "on", "dal")

# Column names that the operators use internally, some with different casing.
CLASHING_COLUMNS = (
    "row",
    "doc_key",
    "DOC_TAG",
    "source_key",
    "size",
    "copies",
    "col",
    "code",
    "kept",
    "score",
    "label",
    "n_words",
    "start",
    "length",
    "item_id",
    "odd.name",
)

# Covers null and duplicate IDs; null, empty and whitespace-only texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "nul\0byte no\xa0break 🚲"),
    (None, "a text without an id"),
    (None, None),
    (904, "one id"),
    (904, "two texts"),
    (905, "a repeated row"),
    (905, "a repeated row"),
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    for sentence_end in range(11, n_words - 1, 12):
        words[sentence_end] += "."
        words[sentence_end + 1] = words[sentence_end + 1].capitalize()
    return " ".join(words)


def insert_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return ``text`` with ``n_edits`` words inserted at random positions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words.insert(rng.randrange(len(words)), f"edit{seed}")
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    records = [dict(zip(column_types, row, strict=False)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)
    extra_columns = [
        lit("extra").alias(name)
        for name in CLASHING_COLUMNS
        if name not in column_types
    ]
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
