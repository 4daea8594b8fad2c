"""An exact edit-distance join that does not compare all pairs.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). If a string is split into k + 1 segments,
k edits leave at least one segment intact and near its original position. It is therefore enough to
join the segments of one side to a few substrings of the other and verify only the candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return distinct string pairs at most ``max_edits`` apart, with their ``edit_distance``."""
    n_segments = max_edits + 1
    length = col("_length")
    segment_index = col("_piece")
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    segment_start = floor(length * segment_index / n_segments).cast("int")
    segment_length = (
        floor(length * (segment_index + 1) / n_segments).cast("int") - segment_start
    )

    def compute_signature(text_col: str, offset: Column) -> Column:
        return xxhash64(
            length, segment_index, substr(text_col, offset + 1, segment_length)
        ).alias("_signature")

    segments = (
        right.select(right_col)
        .distinct()
        .withColumn("_length", F.length(right_col))
        .withColumn("_piece", segment_indices)
        .select(right_col, compute_signature(right_col, segment_start))
    )

    # Segment i can be assumed to have at most i edits before it and the remaining edits after it,
    # which bounds its shift relative to either end of the string.
    left_length = F.length(left_col)
    length_diff = left_length - length
    edits_after = max_edits - segment_index
    min_offset = greatest(
        segment_start - segment_index, segment_start + length_diff - edits_after, lit(0)
    )
    max_offset = least(
        segment_start + segment_index,
        segment_start + length_diff + edits_after,
        left_length - segment_length,
    )
    candidate_lengths = sequence(
        greatest(left_length - max_edits, lit(0)), left_length + max_edits
    )
    probes = (
        left.select(left_col)
        .distinct()
        .withColumn("_length", explode(candidate_lengths))
        .withColumn("_piece", segment_indices)
        .filter(min_offset <= max_offset)
        .withColumn("_offset", explode(sequence(min_offset, max_offset)))
        .select(left_col, compute_signature(left_col, col("_offset")))
    )

    return (
        probes.join(segments, "_signature")
        .select(left_col, right_col)
        .distinct()
        .withColumn("edit_distance", levenshtein(left_col, right_col, max_edits))
        .filter(col("edit_distance") >= 0)
    )
