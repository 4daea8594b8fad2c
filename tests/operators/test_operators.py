"""Test each operator against a plain Python reference on skewed data (half the rows share a key)."""

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, count, expr, floor, spark_partition_id

from pedalhouse.operators import balances, copies, frames, joins, ranking, sequences
from pedalhouse.operators.intervals import find_overlapping_pairs
from pedalhouse.operators.quantiles import exact_quantiles
from pedalhouse.operators.similarity import edit_distance_join
from pedalhouse.session import setting
from tests.support.comparing import assert_same_rows, collect_sorted_rows
from tests.support.plain_trips import edit_distance

draw = random.Random(3)
ROWS = [
    (row_id, draw.choice(["hot"] * 4 + ["a", "b", "", None]), draw.randrange(12))
    for row_id in draw.sample(range(1000), 300)
] + [(1000, "alone", 5)]
ROWS_BY_KEY = {key: sorted(row for row in ROWS if row[1] == key) for _, key, _ in ROWS}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        pa.table(list(zip(*ROWS, strict=True)), ["id", "key", "value"])
    )


def test_selects_first_and_last_row_per_key(rows):
    first_df = copies.first_per_key(rows, ["key"], ["id"], n=count("*"))
    assert_same_rows(
        first_df, [(*group[0], len(group)) for group in ROWS_BY_KEY.values()]
    )
    last_df = copies.last_per_key(rows, ["key"], ["id"])
    assert_same_rows(last_df, [group[-1] for group in ROWS_BY_KEY.values()])


def test_salted_join_maps_duplicates_to_first_occurrence(rows):
    expected = [
        (*row, group[0][0] if len(group) > 1 else None)
        for group in ROWS_BY_KEY.values()
        for row in group
    ]
    assert_same_rows(
        copies.with_first_occurrence(rows, ["key"], ["id"], col("id")), expected
    )


def test_semi_and_anti_joins_are_null_safe(rows):
    right_df = rows.filter("key IS NULL OR key = 'a'")
    matched_rows = [row for row in ROWS if row[1] in (None, "a")]
    assert_same_rows(joins.semi_join(rows, right_df, ["key"]), matched_rows)
    assert_same_rows(
        joins.anti_join(rows, right_df, ["key"]), set(ROWS) - set(matched_rows)
    )


def test_exact_quantiles_interpolate(rows):
    probabilities = {"least": 0.0, "quartile": 0.25, "median": 0.5, "most": 1.0}
    expected = [
        (
            key,
            len(group),
            *np.quantile([row[0] for row in group], list(probabilities.values())),
        )
        for key, group in ROWS_BY_KEY.items()
    ]
    assert_same_rows(exact_quantiles(rows, ["key"], "id", probabilities), expected)


def test_ties_share_a_rank_and_leave_gaps(rows):
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in ROWS_BY_KEY[row[1]]))
        for row in ROWS
    ]
    ranked_df = ranking.with_rank(rows.dropna(), ["key"], "value", "rank")
    assert_same_rows(ranked_df, [row for row in expected if row[1] is not None])
    top_df = ranking.top_ranked(rows, ["key"], "value", 4, "rank")
    assert_same_rows(top_df, [row for row in expected if row[3] <= 4])


@pytest.mark.parametrize("slice_size", [1, 30, 5000])
def test_lag_and_row_number_are_independent_of_slice_size(rows, slice_size):
    slice_by = floor(col("id") / slice_size)
    lagged_df = sequences.with_previous(rows, ["key"], slice_by, ["id"], ["id"])
    ids = [[None] + [row[0] for row in group] for group in ROWS_BY_KEY.values()]
    expected = [pair for group in ids for pair in pairwise(group)]
    assert_same_rows(
        lagged_df.select(col("previous.id").alias("before"), "id"), expected
    )

    numbered_df = sequences.with_position(rows, slice_by, ["id"], "position")
    assert collect_sorted_rows(numbered_df) == [
        (*row, pos) for pos, row in enumerate(sorted(ROWS), start=1)
    ]


@pytest.mark.parametrize("kind", ["rowsBetween", "rangeBetween"])
def test_trailing_mean_matches_sliding_window_average(rows, kind):
    frame_between = getattr(Window.partitionBy("key").orderBy("id"), kind)
    assert_same_rows(
        rows.select("id", frames.trailing_mean("value", frame_between, 7)),
        rows.select("id", avg("value").over(frame_between(-6, 0))),
    )


def test_merged_spans_preserve_min_and_max_running_balance(rows):
    spans_df = balances.aggregate_events_to_spans(
        rows, ["key"], "id", rises=col("value") < 6
    )
    binned_df = balances.merge_spans(
        spans_df.withColumn("ten", expr("start div 10")), ["key", "ten"]
    )
    expected = []
    for key, group in ROWS_BY_KEY.items():
        balance = np.cumsum([1 if value < 6 else -1 for *_, value in group])
        expected.append((key, balance.min(), balance.max(), group[balance.argmax()][0]))
    merged_df = balances.merge_spans(binned_df, ["key"])
    assert_same_rows(merged_df.select("key", "low", "high", "high_at"), expected)


def test_finds_each_overlap_once_for_intervals_from_seconds_to_decades(spark):
    rng = random.Random(5)
    starts = [
        datetime(1969, 12, 31) + timedelta(minutes=15 * n) for n in range(0, 240, 4)
    ]
    intervals = [
        (rng.randrange(2), start, start + timedelta(seconds=seconds))
        for start in rng.choices(starts, k=80)
        for seconds in rng.choices([-60, 0, 1, 3600, 3601, 900 * 512, 10**9], k=2)
    ]
    expected = [
        (*first, *second[1:])
        for first, second in combinations(
            sorted({i for i in intervals if i[2] > i[1]}), 2
        )
        if first[0] == second[0] and second[1] < first[2]
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    assert_same_rows(
        find_overlapping_pairs(intervals_df, ["key"], "start", "end"), expected
    )


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_edit_distance_join_finds_all_pairs_within_threshold(spark, max_edits):
    rng = random.Random(max_edits)
    texts = {"".join(rng.choices("ab🚲", k=rng.randrange(16))) for _ in range(80)}
    left_df = spark.createDataFrame(pa.table({"one": sorted(texts)}))
    pairs = [
        (left, right, edit_distance(left, right)) for left in texts for right in texts
    ]
    assert_same_rows(
        edit_distance_join(left_df, "one", left_df.toDF("other"), "other", max_edits),
        [pair for pair in pairs if pair[2] <= max_edits],
    )


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, rows
):
    left_df = rows.select("key", "id")
    right_df = rows.select("key", "value")
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=16)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
            "key = 'hot'"
        )
        partition_sizes = [
            row["count"] for row in hot_key_df.groupBy("task").count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3
