"""Parse CSV files with any mix of sizes, headers and encodings in a single query plan.

Spark's CSV source requires one header and one encoding per scan, does not report unclosed quotes,
and cannot split files with multiline fields. The files are therefore read as byte blocks and parsed
with built-in string functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    encode,
    is_valid_utf8,
    octet_length,
    posexplode_outer,
    size,
    split,
    when,
)

from pedalhouse.functions.csv_text import decode, is_blank, split_cells, split_records
from pedalhouse.sources.csv_blocks import (
    BLOCK_BYTES,
    split_byte_ranges,
    read_record_blocks,
    starts_with_bom,
)
from pedalhouse.sources.manifest import ExportFiles


def detect_encodings(files: ExportFiles, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each CSV file's ``encoding``, ``has_bom`` flag and count of invalid UTF-8 lines.

    A file with any invalid byte is treated as Latin-1 throughout.
    """
    files = files.of_format("csv")
    lines = split(F.decode("content", "ISO-8859-1"), "\n")
    invalid_lines = F.filter(
        lines, lambda line: ~is_valid_utf8(encode(line, "ISO-8859-1").cast("string"))
    )
    invalid_line_count = F.sum(size(invalid_lines))
    return (
        files.read_lines(split_byte_ranges(files, block_bytes), b"\n")
        .groupBy("source_file")
        .agg(
            when(invalid_line_count == 0, "utf-8")
            .otherwise("latin-1")
            .alias("encoding"),
            bool_or(starts_with_bom()).alias("has_bom"),
            invalid_line_count.alias("invalid_lines"),
        )
    )


def read_csv_records(files: ExportFiles, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``source_file``, ``block``, ``place``, ``cells`` and ``error`` for each record.

    ``place`` is the zero-based index within the block. Blank lines are skipped. A file that ends
    inside quotes produces a row with an ``error``. ``block_bytes`` only affects block assignment.
    """
    text = col("text")
    has_unclosed_quote = octet_length(array_join("records", "\n")) < octet_length(text)
    non_blank_records = F.filter("records", lambda record: ~is_blank(record))
    return (
        read_record_blocks(files.of_format("csv"), block_bytes)
        .withColumn("text", decode(col("content"), col("is_utf8")))
        .withColumn("records", split_records(text))
        .withColumn("error", when(has_unclosed_quote, "a quote is never closed"))
        .select(
            "source_file",
            "block",
            "error",
            posexplode_outer(non_blank_records).alias("place", "text"),
        )
        .filter(col("place").isNotNull() | col("error").isNotNull())
        .select(
            "source_file", "block", "place", split_cells(text).alias("cells"), "error"
        )
    )
