"""Staging layer: validate and standardize raw trips for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, struct, year

from pedalhouse.functions.stations import is_named, strip_station_code
from pedalhouse.functions.times import (
    day_of_week,
    day_start,
    hour_start,
    timestamp_from_epoch_text,
)
from pedalhouse.schemas import CORE_COLUMNS

TRIP_ENDS = ("departure", "return")

# Maps raw column names to model column names where they differ.
COLUMN_RENAMES = {
    "departure": "departed_at",
    "return": "returned_at",
    "bike": "bike_id",
    "electric_bike": "is_electric",
    "covered_distance_m": "distance_m",
    "departure_temperature_c": "departure_temp_c",
    "return_temperature_c": "return_temp_c",
}
TRIP_FACT_COLUMNS = tuple(COLUMN_RENAMES.get(name, name) for name in CORE_COLUMNS)


def trip_validation_rules() -> dict[str, Column]:
    """Return the conditions a raw trip must satisfy, keyed by rejection reason."""
    return {
        "no_departure": col("departure").isNotNull(),
        "bad_departure_station": is_named(col("departure_station")),
        "bad_return_station": is_named(col("return_station")),
    }


def get_valid_trips(raw_trips: DataFrame) -> DataFrame:
    """Filter to valid trips, apply the model's column names and strip station codes.

    A valid trip has a departure time and both station names. Nearly every report builds on this
    output. Non-core columns pass through, and ``raw_trips`` may be a streaming DataFrame.
    """
    for rule in trip_validation_rules().values():
        raw_trips = raw_trips.filter(rule)
    return _conform_to_model(raw_trips).withColumns(
        {
            f"{end}_station": strip_station_code(col(f"{end}_station"))
            for end in TRIP_ENDS
        }
    )


def get_station_locations(stations: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate by station name, keeping the lowest coordinate pair."""
    return (
        stations.dropna(subset=["station", "longitude", "latitude"])
        .groupBy("station")
        .agg(F.min(struct("longitude", "latitude")).alias("place"))
        .select("station", "place.*")
    )


def geocode(
    trips: DataFrame, stations: DataFrame, *, unique: bool = False
) -> DataFrame:
    """Add departure and return coordinates by exact station name; unmatched names get nulls.

    Duplicate names in ``stations`` fan out the matching trips unless ``unique`` is set. There is
    no broadcast hint because an append-only station table can grow without bound; Spark
    broadcasts it automatically while it is small enough.
    """
    locations = get_station_locations(stations) if unique else stations
    output_cols = list(trips.columns)
    for end in TRIP_ENDS:
        join_key, *coord_cols = (
            f"{end}_station",
            f"{end}_longitude",
            f"{end}_latitude",
        )
        lookup = locations.select("station", "longitude", "latitude").toDF(
            join_key, *coord_cols
        )
        trips = trips.join(lookup, join_key, "left")
        output_cols += coord_cols
    return trips.select(*output_cols)


def stage_epoch_trips(raw_trips: DataFrame) -> DataFrame:
    """Stage the legacy warehouse table, which stores timestamps as epoch strings.

    Only rows with a null departure or station are dropped. Station names keep their codes, trips
    are not geocoded, and unparseable timestamps become null.
    """
    non_null = raw_trips.dropna(
        subset=["departure", "departure_station", "return_station"]
    )
    parsed = non_null.withColumns(
        {end: timestamp_from_epoch_text(col(end)) for end in TRIP_ENDS}
    )
    return _with_calendar_columns(_conform_to_model(parsed))


def _conform_to_model(trips: DataFrame) -> DataFrame:
    casts = {
        name: col(name).cast("double")
        for name, dtype in trips.dtypes
        if dtype == "float"
    }
    null_defaults = {"electric_bike": coalesce("electric_bike", lit(False))}
    return trips.withColumns(casts | null_defaults).withColumnsRenamed(COLUMN_RENAMES)


def _with_calendar_columns(trips: DataFrame) -> DataFrame:
    lineage_cols = [name for name in trips.columns if name not in TRIP_FACT_COLUMNS]
    return trips.select(
        *TRIP_FACT_COLUMNS,
        *_calendar_columns(
            "departure", "departed", hour="departed_hour", day="departed_date"
        ),
        *_calendar_columns(
            "return", "returned", hour="returned_hour_trun", day="returned_day_trun"
        ),
        *lineage_cols,
    )


def _calendar_columns(end: str, event: str, hour: str, day: str) -> list[Column]:
    time_col = f"{event}_at"
    return [
        hour_start(time_col).alias(hour),
        day_start(time_col).alias(day),
        day_of_week(time_col).alias(f"{event}_day_of_week"),
        F.hour(time_col).alias(f"{end}_hour"),
        month(time_col).alias(f"{end}_month"),
        year(time_col).alias(f"{end}_year"),
    ]
