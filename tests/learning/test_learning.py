"""Evaluate each model against a naive baseline on held-out trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from pedalhouse.learning import forecast, queries, trip_models
from pedalhouse.learning.features import TEST_DAYS, in_last_days
from pedalhouse.sources.datasets import read_dataset, read_valid_trips
from tests.support.comparing import assert_same_rows
from tests.support.plain_trips import select


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def run(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def split(
    data_dir: str, condition: str = "true", days: int = TEST_DAYS
) -> list[pd.DataFrame]:
    """Split the valid trips matching ``condition`` into train and test sets by departure date."""
    test_predicate = (
        f"departure::DATE > (SELECT max(departure)::DATE - {days} FROM trips)"
    )
    trips_df = select(
        f"SELECT *, {test_predicate} AS recent FROM trips WHERE {condition}", data_dir
    )
    return [trips_df[~trips_df.recent], trips_df[trips_df.recent]]


def test_duration_model_beats_median_baseline(spark, large_dir):
    train_df, test_df = split(large_dir, "duration_sec > 0")
    result_df = run(queries.predict_trip_duration, spark, large_dir)
    assert sorted(result_df.duration_sec) == sorted(test_df.duration_sec)
    baseline_error = (
        (result_df.duration_sec - train_df.duration_sec.median()).abs().median()
    )
    assert (
        result_df.duration_sec - result_df.predicted_sec
    ).abs().median() <= 0.6 * baseline_error


def test_distance_imputation_beats_median_baseline(spark, large_dir):
    train_df, test_df = split(large_dir, "covered_distance_m > 0")
    result_df = run(queries.impute_trip_distance, spark, large_dir)
    assert len(result_df) == sum(map(len, split(large_dir))) - len(train_df)
    eval_df = result_df[result_df.role == "test"]
    assert sorted(eval_df.distance_m) == sorted(test_df.covered_distance_m)
    baseline_error = (
        (eval_df.distance_m - train_df.covered_distance_m.median()).abs().median()
    )
    assert (
        eval_df.distance_m - eval_df.estimated_m
    ).abs().median() <= 0.5 * baseline_error


def test_return_station_model_beats_top_3_frequency_baseline(spark, large_dir):
    train_df, test_df = split(large_dir)
    result_df = run(queries.predict_return_station, spark, large_dir)
    choices_df = result_df[["choice_1", "choice_2", "choice_3"]]
    assert len(result_df) == len(test_df)
    assert (choices_df.drop_duplicates().nunique(axis=1) == 3).all()
    baseline_accuracy = result_df.return_station.isin(
        train_df.return_station.value_counts().index[:3]
    ).mean()
    assert (
        choices_df.eq(result_df.return_station, axis=0).any(axis=1).mean()
        >= 1.15 * baseline_accuracy
    )


def test_membership_model_beats_majority_class_baseline(spark, large_dir):
    train_df, test_df = split(large_dir, "membership_type NOT IN ('', 'nan', 'None')")
    result_df = run(queries.predict_membership_type, spark, large_dir)
    assert len(result_df) == sum(map(len, split(large_dir))) - len(train_df)
    assert result_df.predicted_type.isin(set(train_df.membership_type)).all()
    eval_df = result_df[result_df.role == "test"]
    assert len(eval_df) == len(test_df)
    baseline_accuracy = (
        eval_df.membership_type == train_df.membership_type.mode()[0]
    ).mean()
    assert (
        eval_df.membership_type == eval_df.predicted_type
    ).mean() >= baseline_accuracy + 0.03


@pytest.mark.parametrize(("scale", "limit"), [("sf0.1", 0.9), ("sf0.001", 1.1)])
def test_forecast_error_is_within_limit_of_station_mean_baseline(
    spark, data_root, scale, limit
):
    train_df, test_df = split(str(data_root / scale), days=7)
    result_df = run(queries.forecast_station_demand, spark, str(data_root / scale))
    departures = train_df.departure_station.value_counts()
    assert len(result_df) == 168 * len(departures)
    assert (
        result_df.actual_departures.sum()
        == test_df.departure_station.isin(departures.index).sum()
    )

    train_hours = (
        result_df.forecast_hour.min() - train_df.departure.min().floor("D")
    ) / pd.Timedelta("1h")
    baseline_error = (
        (result_df.actual_departures - result_df.station.map(departures) / train_hours)
        ** 2
    ).sum()
    assert (
        (result_df.actual_departures - result_df.predicted_departures) ** 2
    ).sum() <= limit * baseline_error


@pytest.mark.parametrize(
    ("model", "truth", "prediction"),
    [
        (trip_models.predict_trip_duration, "duration_sec", "predicted_sec"),
        (trip_models.impute_trip_distance, "distance_m", "estimated_m"),
    ],
)
def test_edge_case_trips_get_predictions_without_target_leakage(
    spark, awkward_dir, model, truth, prediction
):
    trips_df = read_valid_trips(spark, awkward_dir)
    stations_df = read_dataset(spark, awkward_dir, "stations")
    factor = when(in_last_days(trips_df, TEST_DAYS), 50).otherwise(1)
    perturbed_df = trips_df.withColumn(truth, col(truth) * factor)
    before, after = (
        model(df, stations_df).select(prediction).toArrow()
        for df in (trips_df, perturbed_df)
    )
    assert_same_rows(before, after)
    assert len(before) and all(
        0 < value < np.inf for value in before[prediction].to_pylist()
    )


def test_held_out_week_does_not_leak_into_forecast(spark, awkward_dir):
    trips_df = read_valid_trips(spark, awkward_dir)
    perturbed_df = trips_df.union(trips_df.where(in_last_days(trips_df, 7)))
    before_df, after_df = (
        forecast.forecast_station_demand(df) for df in (trips_df, perturbed_df)
    )
    assert_same_rows(
        before_df.drop("actual_departures"), after_df.drop("actual_departures")
    )


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    slots_sql = "SELECT station, hour(time) + if(departs, 0, 24) AS slot FROM events"
    events_df = select(slots_sql, data_dir)
    counts_df = pd.crosstab(events_df.station, events_df.slot)
    totals = counts_df.sum(axis=1)[lambda total: total >= 20]

    result_df = run(queries.cluster_station_profiles, spark, data_dir).set_index(
        "station"
    )
    assert result_df.total_activity.to_dict() == totals.to_dict()
    assert set(result_df.cluster) == {0, 1, 2, 3}

    profiles_df = counts_df.div(totals, axis=0).loc[result_df.index]
    centroids = profiles_df.groupby(result_df.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles_df.to_numpy()[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == result_df.cluster.tolist()
    assert result_df.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
