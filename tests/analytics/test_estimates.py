"""Compare approximate aggregations with exact results."""

import pandas as pd
from pyspark.sql.functions import col, expr, lit

from pedalhouse.analytics import estimates, queries, sql
from tests.support.comparing import run_sql
from tests.support.plain_trips import select


def assert_close(
    estimated, exact: pd.DataFrame, keys: list[str], count_column: str
) -> None:
    """Assert that keys and ``count_column`` match exactly and other columns are within 5% or 2."""
    joined = (
        estimated.toArrow()
        .to_pandas()
        .merge(exact, on=keys, suffixes=("_estimate", ""))
    )
    assert len(joined) == len(exact) == estimated.count()
    assert (joined[f"{count_column}_estimate"] == joined[count_column]).all()
    for name in exact.columns.drop([*keys, count_column]):
        assert (
            (joined[f"{name}_estimate"] - joined[name]).abs()
            <= (joined[name] / 20).clip(2)
        ).all()


def test_active_counts(spark, data_dir):
    exact = run_sql(sql.EXACT_ACTIVE_COUNTS, data_dir).to_pandas()
    estimated = queries.approx_active_counts(spark, data_dir)
    assert_close(estimated, exact, ["grain", "period_start"], "trips")


def test_rolling_bikes(spark, data_dir):
    exact = run_sql(sql.EXACT_ROLLING_BIKES, data_dir).to_pandas()
    estimated = queries.approx_rolling_bikes(spark, data_dir)
    assert_close(estimated, exact, ["station", "day"], "departures")


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT departure_station AS station, date_trunc('month', departure)::DATE AS month,
            list(duration_sec) AS durations
        FROM trips WHERE duration_sec IS NOT NULL GROUP BY ALL
    """
    estimated = queries.approx_duration_quantiles(spark, data_dir).toArrow().to_pandas()
    for group in estimated.merge(select(exact_sql, data_dir), how="outer").to_dict(
        "records"
    ):
        durations = group["durations"]
        assert group["trips"] == len(durations)
        for name, quantile in estimates.DURATION_QUANTILES.items():
            assert group[name] in durations
            assert (durations < group[name]).mean() <= quantile + 0.005
            assert (durations <= group[name]).mean() >= quantile - 0.005


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates(spark):
    trips = spark.range(200_000).select(
        col("id").alias("bike_id"),
        expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 3)").alias(
            "departed_at"
        ),
        lit("Alder").alias("departure_station"),
        (col("id") % 12_001).cast("string").alias("return_station"),
    )
    baseline, with_duplicates = (
        sorted(estimates.estimate_active_counts(df).drop("trips").collect())
        for df in (trips, trips.union(trips).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[0].grain == "all"
    assert abs(baseline[0].active_bikes / 200_000 - 1) < 0.05
    assert abs(baseline[0].active_routes / 12_001 - 1) < 0.05
