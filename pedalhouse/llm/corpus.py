"""Column expressions and DataFrame helpers shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, struct, transform

from pedalhouse.session import setting, eager_shuffle_cleanup
from pedalhouse.storage import materialize

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY = ["doc_key", "doc_tag"]
NULL_ID_KEY = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(column).cast("binary")


def doc_key() -> list[Column]:
    """Return the non-null composite key used to join results back to their documents.

    The key consists of the ID, with null mapped to the maximum long, and a checksum of the text,
    which distinguishes documents with null or duplicate IDs.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_KEY)).alias("doc_key"),
        crc32(utf8()).alias("doc_tag"),
    ]


def to_keyed_rows(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Key each document and nest its columns in a ``row`` struct to avoid name clashes in joins."""
    return docs.select(*doc_key(), *extra_keys, struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key, leaving the columns unchanged."""
    return (
        to_keyed_rows(docs)
        .join(rejected.select(*DOC_KEY), DOC_KEY, "left_anti")
        .select("row.*")
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, even in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def stored(rows: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Materialize ``rows`` and clean up upstream shuffle files, which may hold the whole corpus."""
    compression = setting(
        rows.sparkSession, "spark.sql.parquet.compression.codec", codec
    )
    with eager_shuffle_cleanup(rows.sparkSession), compression:
        return materialize(rows, purpose)
