"""Validate the station names in trips against the station table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, translate, when

from pedalhouse.models.intermediate import trip_ends
from pedalhouse.operators.similarity import edit_distance_join
from pedalhouse.storage import materialize


def geocode_match_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station name in either input with its geocoding match ``status``."""
    has_coordinates = col("longitude").isNotNull() & col("latitude").isNotNull()
    station_counts = (
        stations.dropna(subset="station")
        .groupBy("station", "longitude", "latitude")
        .count()
        .groupBy("station")
        .agg(
            F.sum("count").alias("station_rows"),
            count_if(has_coordinates).alias("locations"),
        )
    )
    status = (
        when(col("station_rows") == 0, "unmatched")
        .when(col("departures") + col("returns") == 0, "unused")
        .when(col("station_rows") > 1, "repeated")
        .when(col("locations") == 0, "no_coordinates")
        .otherwise("ok")
    )
    return (
        _count_station_usage(trips)
        .join(station_counts, "station", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def suggest_station_matches(
    trips: DataFrame, stations: DataFrame, max_edits: int = 5
) -> DataFrame:
    """Fuzzy-match each unmatched name to the closest station name within ``max_edits``, if any."""
    unmatched = materialize(
        _count_station_usage(trips)
        .join(
            stations.select("station", lit(True).alias("known")).distinct(),
            "station",
            "left",
        )
        .filter(col("known").isNull())
        .select(
            col("station").alias("trip_station"),
            (col("departures") + col("returns")).alias("trip_ends"),
            _lowercase_ascii("station").alias("written"),
        ),
        "unmatched-names",
    )
    known_stations = (
        stations.select("station", _lowercase_ascii("station").alias("meant"))
        .dropna()
        .distinct()
    )
    best_matches = (
        edit_distance_join(unmatched, "written", known_stations, "meant", max_edits)
        .join(known_stations, "meant")
        .groupBy("written")
        .agg(
            min_by("station", struct("edit_distance", "station")).alias("suggestion"),
            F.min("edit_distance").alias("edit_distance"),
        )
    )
    return unmatched.join(best_matches, "written", "left").drop("written")


def _count_station_usage(trips: DataFrame) -> DataFrame:
    is_departure = col("is_departure")
    return (
        trip_ends(trips)
        .groupBy("station")
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("returns"),
        )
    )


def _lowercase_ascii(column_name: str) -> Column:
    """Lowercase A-Z only; full Unicode case mapping can change the string length."""
    return translate(column_name, ascii_uppercase, ascii_lowercase)
