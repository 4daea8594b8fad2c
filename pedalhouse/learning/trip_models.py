"""Trip-level prediction and imputation models.

Each model holds out the last ``test_days`` days and trains only on earlier trips. The output has
both actual and predicted values for the holdout set, so accuracy can be computed from it directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from pedalhouse.functions.times import is_weekend
from pedalhouse.learning.choices import fit_choice_model
from pedalhouse.learning.effects import Grouping, fit_effects_model
from pedalhouse.learning.features import (
    TEST_DAYS,
    in_last_days,
    is_positive,
    is_round_trip,
    log_band,
    riding_seconds,
    with_straight_distance,
)

_TRIP_KEY = ("departed_at", "bike_id")
_ROUTE_KEY = ("departure_station", "return_station")


def predict_trip_duration(
    trips: DataFrame, stations: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict trip duration from straight-line distance, membership type, bike type and route."""
    is_test = in_last_days(trips, test_days)
    labeled_df = with_straight_distance(
        trips.filter(is_positive("duration_sec")), stations
    )
    model = fit_effects_model(
        labeled_df.filter(~is_test),
        log("duration_sec"),
        [
            Grouping([_distance_band()], max_pull=3.0, doubt=0.5),
            Grouping(
                ["membership_type", "is_electric", is_round_trip()],
                max_pull=0.8,
                doubt=3,
            ),
            Grouping([_distance_band()], max_pull=0.3, doubt=3),
            Grouping(
                [least(*_ROUTE_KEY), greatest(*_ROUTE_KEY)], max_pull=0.8, doubt=5
            ),
        ],
    )
    return model.predict(labeled_df.filter(is_test)).select(
        *_TRIP_KEY,
        *_ROUTE_KEY,
        "duration_sec",
        exp("prediction").alias("predicted_sec"),
    )


def impute_trip_distance(
    trips: DataFrame, stations: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Impute trip distances that are missing, non-positive or non-finite.

    The model predicts speed from straight-line speed and distance, membership type and bike type,
    then multiplies it by the riding time. Trips without a riding time use a constant duration and
    separate categories, so the model effectively predicts their distance directly.
    """
    has_label = is_positive("distance_m")
    split_df = with_straight_distance(trips, stations).withColumn(
        "role", _assign_split(has_label, in_last_days(trips, test_days))
    )
    seconds = coalesce(riding_seconds(), lit(600.0))
    has_riding_time = riding_seconds().isNotNull()
    has_displacement = col("straight_m") > 0
    speed_features = [has_riding_time, log_band(col("straight_m") / seconds, 1.12)]
    model = fit_effects_model(
        split_df.filter(col("role").isNull()),
        log(col("distance_m") / seconds),
        [
            Grouping(speed_features, max_pull=6.0, doubt=1),
            Grouping([has_riding_time, _distance_band()], max_pull=0.5, doubt=3),
            Grouping(
                [has_riding_time, has_displacement, "membership_type", "is_electric"],
                max_pull=0.5,
                doubt=3,
            ),
            Grouping(speed_features, max_pull=0.3, doubt=3),
        ],
    )
    return model.predict(split_df.filter(col("role").isNotNull())).select(
        *_TRIP_KEY,
        *_ROUTE_KEY,
        "role",
        "distance_m",
        (exp("prediction") * seconds).alias("estimated_m"),
    )


def predict_return_station(trips: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the three most likely return stations given the departure station."""
    is_test = in_last_days(trips, test_days)
    model = fit_choice_model(
        trips.filter(~is_test), "return_station", ["departure_station"], 3, doubt=30
    )
    choices = [get("choices", index).alias(f"choice_{index + 1}") for index in range(3)]
    return model.predict(trips.filter(is_test)).select(
        *_TRIP_KEY, *_ROUTE_KEY, *choices
    )


def predict_membership_type(trips: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Impute missing membership types from speed, stops and timing, which distinguish visitors."""
    membership = col("membership_type")
    has_label = membership.isNotNull() & ~membership.isin("", "nan", "None")
    split_df = trips.withColumn(
        "role", _assign_split(has_label, in_last_days(trips, test_days))
    )
    context = [
        "is_electric",
        log_band(col("distance_m") / riding_seconds(), 1.12),
        (zeroifnull("number_of_stopovers") > 0) | is_round_trip(),
        is_weekend("departed_at"),
    ]
    model = fit_choice_model(
        split_df.filter(col("role").isNull()), "membership_type", context, 1, doubt=20
    )
    return model.predict(split_df.filter(col("role").isNotNull())).select(
        *_TRIP_KEY, "role", membership, get("choices", 0).alias("predicted_type")
    )


def _distance_band() -> Column:
    """Bin straight-line distance on a log scale, reserving the lowest bin for round trips."""
    return log_band(when(is_round_trip(), 1).otherwise(col("straight_m") + 100), 1.15)


def _assign_split(has_label: Column, is_recent: Column) -> Column:
    """Return ``imputed`` for unlabeled rows, ``test`` for recent labeled rows, else null (train)."""
    return when(~has_label, "imputed").when(is_recent, "test")
