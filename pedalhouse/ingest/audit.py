"""Ingestion auditing: null profiling, row count reconciliation and rejected row quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from pedalhouse.functions.cells import missing_to_null
from pedalhouse.ingest.conform import (
    deduplicate_trips,
    is_complete,
    missing_value_reason,
    row_precedence,
    cast_core_columns,
)
from pedalhouse.operators.copies import with_first_occurrence
from pedalhouse.schemas import CORE_COLUMNS, TRIP_KEY

_ROW_ID = ("source_file", "row_no")


def profile_nulls(raw_df: DataFrame) -> DataFrame:
    """Count nulls per core column after deduplication, and how many are parse failures."""
    had_text = transform(
        array(*CORE_COLUMNS), lambda cell: missing_to_null(cell).isNotNull()
    )
    # Shuffle only one flag per cell: null if parsed, true if unparseable, false if missing.
    unparsed_flags = [
        when(isnull(name), get("had_text", index)).alias(name)
        for index, name in enumerate(CORE_COLUMNS)
    ]
    flags_df = cast_core_columns(raw_df.withColumn("had_text", had_text)).select(
        *_ROW_ID, *TRIP_KEY, struct(*unparsed_flags).alias("unparsed")
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(f"unparsed.{name}").alias("null_count"),
            count_if(f"unparsed.{name}").alias("unparsed_count"),
        )
        for name in CORE_COLUMNS
    ]
    return (
        deduplicate_trips(flags_df)
        .agg(array(*profiles).alias("columns"))
        .select(inline("columns"))
    )


def build_ingest_audit(raw_df: DataFrame) -> DataFrame:
    """Count read, duplicate, incomplete and loaded rows per source file.

    The row with a null ``source_file`` holds the grand totals.
    """
    read_counts = raw_df.groupBy("source_file").agg(count("*").alias("rows_read"))
    deduplicated_counts = (
        deduplicate_trips(
            cast_core_columns(raw_df).select(
                *_ROW_ID, *TRIP_KEY, is_complete().alias("complete")
            )
        )
        .groupBy("source_file")
        .agg(count("*").alias("kept"), count_if("complete").alias("loaded"))
    )
    # Unlike a rollup, this produces a grand total row even for empty input.
    total_placeholder = raw_df.sparkSession.range(1).select()
    return (
        read_counts.join(deduplicated_counts, "source_file", "left")
        .withColumn("source_file", explode(array("source_file", lit(None))))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .fillna(0)
        .groupBy("source_file")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            (F.sum("rows_read") - F.sum("kept")).alias("duplicates"),
            (F.sum("kept") - F.sum("loaded")).alias("incomplete"),
            F.sum("loaded").alias("loaded"),
        )
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows rejected during ingestion, with their ``reason`` and raw ``cells``.

    Each duplicate references the first occurrence of its key. ``hidden`` flags a complete
    duplicate whose first occurrence is incomplete, which means the trip is never loaded.
    """
    typed_df = cast_core_columns(
        raw_df.withColumn("cells", struct(*CORE_COLUMNS))
    ).select(*_ROW_ID, *TRIP_KEY, missing_value_reason().alias("lacks"), "cells")
    first_row = col("first_copy")
    is_duplicate = first_row.isNotNull() & (
        (first_row["source_file"] != col("source_file"))
        | (first_row["row_no"] != col("row_no"))
    )
    return (
        with_first_occurrence(
            typed_df, TRIP_KEY, row_precedence(), struct(*_ROW_ID, "lacks")
        )
        .select(
            *_ROW_ID,
            when(is_duplicate, "duplicate").otherwise(col("lacks")).alias("reason"),
            when(is_duplicate, first_row["source_file"]).alias("kept_file"),
            when(is_duplicate, first_row["row_no"]).alias("kept_row_no"),
            (
                is_duplicate & col("lacks").isNull() & first_row["lacks"].isNotNull()
            ).alias("hidden"),
            "cells",
        )
        .filter(col("reason").isNotNull())
    )


def quarantine_rows(raw_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Append rejected rows to ``quarantine_dir`` as Parquet and return its full contents."""
    rejected_df = get_rejected_rows(raw_df)
    rejected_df.write.mode("append").parquet(quarantine_dir)
    return raw_df.sparkSession.read.schema(rejected_df.schema).parquet(quarantine_dir)
