"""Split CSV files into record-aligned blocks, so that a single file can be parsed in parallel.

Whether a line starts inside a quoted field depends on all preceding content. Each block of lines
therefore computes its final quote state for both cases, and a pass over one summary row per block
resolves the actual state. If a block starts inside quotes, the remainder of that record is assigned
to the previous block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    greatest,
    is_valid_utf8,
    last,
    lead,
    lit,
    max_by,
    sequence,
    startswith,
    substr,
    when,
)

from pedalhouse.functions.csv_text import (
    BYTE_ORDER_MARK,
    LINE_END,
    ends_inside_quotes,
    first_record_length,
)
from pedalhouse.sources.manifest import ExportFiles

BLOCK_BYTES = 2**22


def split_byte_ranges(files: ExportFiles, block_bytes: int) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of fixed-size byte ranges, at least one per file."""
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    start_offsets = explode(sequence(lit(0), last_byte, lit(block_bytes)))
    return files.listing.withColumn("start", start_offsets).withColumn(
        "end", col("start") + block_bytes
    )


def starts_with_bom() -> Column:
    """Check whether a block is the first in its file and starts with a byte-order mark."""
    return (col("start") == 0) & startswith("content", lit(BYTE_ORDER_MARK))


def read_record_blocks(files: ExportFiles, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``source_file``, ``block`` offset, ``content`` and file-level ``is_utf8`` per block.

    Any byte-order mark is stripped from the content, regardless of encoding.
    """
    ranges = split_byte_ranges(files, block_bytes)
    is_multi_block = col("size_bytes") > block_bytes
    single_block_ranges = ranges.filter(~is_multi_block).select(
        "source_file", "start", "end", lit(True)
    )
    aligned_ranges = _align_to_record_boundaries(
        files.read_lines(ranges.filter(is_multi_block), LINE_END)
    )
    return files.read_lines(aligned_ranges.union(single_block_ranges), LINE_END).select(
        "source_file",
        col("start").alias("block"),
        _strip_bom().alias("content"),
        (col("others_are_utf8") & _is_utf8()).alias("is_utf8"),
    )


def _is_utf8() -> Column:
    return is_valid_utf8(col("content").cast("string"))


def _strip_bom() -> Column:
    bom_length = when(starts_with_bom(), len(BYTE_ORDER_MARK)).otherwise(0)
    return substr("content", bom_length + 1)


def _align_to_record_boundaries(line_blocks: DataFrame) -> DataFrame:
    """Shift line-aligned block boundaries to record boundaries.

    A block preserves the quote state, flips it, or resets it to a fixed value. A block's initial
    state is therefore the result of the last reset, inverted once for each subsequent flip.
    """
    # Latin-1 has one character per byte, so string lengths correspond to byte offsets.
    text = decode(_strip_bom(), "ISO-8859-1")
    quote_prefixed_text = concat(lit('"'), text)
    summaries = line_blocks.select(
        "source_file",
        "size_bytes",
        "start",
        "end",
        _is_utf8().alias("is_utf8"),
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(quote_prefixed_text).alias("from_inside"),
        (first_record_length(quote_prefixed_text) - 1).alias("rest_of_record"),
    )

    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside, flipped = map(
        col, ("from_outside", "from_inside", "flipped")
    )
    reset_state = when(from_outside == from_inside, from_outside != flipped)
    starts_quoted = (
        last(reset_state, ignorenulls=True).over(preceding_window).eqNullSafe(True)
        != flipped
    )
    continuation_bytes = when(starts_quoted, col("rest_of_record")).otherwise(0)
    ends_quoted = when(starts_quoted, from_inside).otherwise(from_outside)
    # An unclosed quote is detected in the block where it opens, so skip the rest of the file.
    last_block_end = when(col("never_closes"), col("end")).otherwise(col("size_bytes"))
    return (
        summaries.filter(col("start") < col("end"))
        .withColumn("others_are_utf8", bool_and("is_utf8").over(file_window))
        .withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
        )
        .withColumns(
            {
                "first_record": col("start") + continuation_bytes,
                "ends_quoted": ends_quoted,
            }
        )
        .withColumn("never_closes", max_by("ends_quoted", "start").over(file_window))
        .filter(col("first_record").isNotNull())
        .select(
            "source_file",
            col("first_record").alias("start"),
            coalesce(lead("first_record").over(ordered_window), last_block_end).alias(
                "end"
            ),
            "others_are_utf8",
        )
    )
