"""Fetch, read and parse station feed snapshots, each a JSON document listing all stations."""

import time
from datetime import datetime
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pedalhouse.schemas import STATION_FEED

ACCEPTED_HTTP_STATUSES = (200, 304)
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")

# Schema of data.stations. Leaf fields are variants because a typed read would silently coerce
# numeric labels to strings and quoted coordinates to numbers.
STATION_LIST_SCHEMA = "array<struct<label: variant, coordinates: array<variant>>>"


def fetch_snapshot(spark: SparkSession, url: str, timeout_sec: float = 60) -> DataFrame:
    """Request the feed once and return the response as a snapshot, regardless of HTTP status."""
    try:
        response = urlopen(url, timeout=timeout_sec)
    except HTTPError as http_error:
        response = http_error
    with response:
        body = response.read().decode("utf-8-sig", errors="replace")
    snapshot = (time.time_ns(), datetime.now(), response.status, body)
    return spark.createDataFrame([snapshot], STATION_FEED)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``*.json`` response bodies as snapshots, using modification time as ``fetched_at``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files.select(
        xxhash64("path").alias("snapshot_id"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        lit(ACCEPTED_HTTP_STATUSES[0]).alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def parse_snapshots(feed: DataFrame) -> DataFrame:
    """Parse each snapshot into ``status``, ``n_stations``, ``n_bad`` and, if ``ok``, ``stations``.

    The other statuses are ``bad_status``, ``bad_json``, ``no_stations`` and ``bad_station``. A
    single element missing a string label or two coordinates invalidates the whole snapshot.

    For duplicate JSON keys, the last value is used. Spark supports this only through a session
    config read at execution time, so this function enables it and does not restore it.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # The parser ignores trailing content, so wrap the body in an array followed by its own hash,
    # which it cannot contain. The body is a single document only if that sentinel comes second.
    sentinel = sha2("body", 256)
    wrapped = concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    is_json = coalesce(
        try_variant_get("document", "$[1]", "string") == sentinel, lit(False)
    )
    elements = try_variant_get("document", "$[0].data.stations", STATION_LIST_SCHEMA)
    parsed = struct(
        is_json.alias("is_json"), transform(elements, _station).alias("stations")
    )

    is_http_ok = col("http_status").isin(*ACCEPTED_HTTP_STATUSES)
    n_stations = array_size("stations")
    n_bad = n_stations - array_size(array_compact("stations"))
    has_stations = col("is_json") & coalesce(n_stations > 0, lit(False))
    status = (
        when(~is_http_ok, "bad_status")
        .when(~col("is_json"), "bad_json")
        .when(~has_stations, "no_stations")
        .when(n_bad > 0, "bad_station")
        .otherwise("ok")
    )
    # The generator blocks predicate pushdown, so downstream filters never re-parse a body.
    return (
        feed.withColumn("document", when(is_http_ok, try_parse_json(wrapped)))
        .select("snapshot_id", "fetched_at", "http_status", inline(array(parsed)))
        .select(
            "snapshot_id",
            "fetched_at",
            status.alias("status"),
            when(has_stations, n_stations).cast("long").alias("n_stations"),
            when(has_stations, n_bad).cast("long").alias("n_bad"),
            when(status == "ok", col("stations")).alias("stations"),
        )
    )


def get_usable_snapshots(feed: DataFrame) -> DataFrame:
    """Return ``snapshot_id``, ``fetched_at`` and the ``stations`` array of each ``ok`` snapshot."""
    valid_snapshots = parse_snapshots(feed).filter(col("status") == "ok")
    return valid_snapshots.select("snapshot_id", "fetched_at", "stations")


def flatten_stations(snapshots: DataFrame) -> DataFrame:
    """Explode ``stations`` into ``(station, longitude, latitude)`` rows, keeping duplicates."""
    return snapshots.select(inline("stations"))


def _station(element: Column) -> Column:
    """Convert an array element to a station struct, or null if invalid. Labels are unchanged."""
    label = element["label"]
    coordinates = element["coordinates"]
    longitude = get(coordinates, 0)
    latitude = get(coordinates, 1)
    is_valid = (
        (schema_of_variant(label) == "STRING")
        & (array_size(coordinates) >= 2)
        & _is_number_or_null(longitude)
        & _is_number_or_null(latitude)
    )
    station = struct(
        label.cast("string").alias("station"),
        longitude.cast("double").cast("float").alias("longitude"),
        latitude.cast("double").cast("float").alias("latitude"),
    )
    return when(is_valid, station)


def _is_number_or_null(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return value.isNull() | type_name.isin("DECIMAL", "DOUBLE", "BIGINT", "VOID")
