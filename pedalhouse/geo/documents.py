"""Read and write hourly GeoJSON (RFC 7946) documents for an animated map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from pedalhouse.functions.times import month_key
from pedalhouse.models.intermediate import route_flows, station_hours
from pedalhouse.models.staging import get_station_locations

POINT, LINE = "Point", "LineString"

# Coordinate nesting depth varies by geometry type, so coordinates are first read as a JSON string.
_DOCUMENT_SCHEMA = """
    activity_hour timestamp_ntz,
    features array<struct<
        geometry: struct<type: string, coordinates: string>,
        properties: struct<name: string, trips: long>>>
"""


def write_map_documents(trips: DataFrame, stations: DataFrame, export_dir: str) -> None:
    """Overwrite ``<export_dir>/map_documents`` with hourly FeatureCollections, one per line.

    Each document has a Point per active station with coordinates, then a LineString per route
    between them, each group sorted by descending trip count. Document size is bounded by the number
    of stations, not trips. Output is partitioned by month; the rest of ``export_dir`` is untouched.
    """
    locations = get_station_locations(stations).select(
        "station", array("longitude", "latitude")
    )
    points = (
        station_hours(trips)
        .join(locations.toDF("station", "place"), "station")
        .select(
            "activity_hour",
            _build_feature(
                POINT, col("place"), "station", "total_activity", ["station"]
            ),
        )
    )
    endpoint_cols = ["station_a", "station_b"]
    lines = (
        route_flows(trips)
        .filter(col("station_a") != col("station_b"))
        .join(locations.toDF("station_a", "start"), "station_a")
        .join(locations.toDF("station_b", "end"), "station_b")
        .select(
            "departed_hour",
            _build_feature(
                LINE, array("start", "end"), "route_key", "trip_count", endpoint_cols
            ),
        )
    )
    document = format_string(
        '{"type":"FeatureCollection","activity_hour":"%s","features":[%s]}',
        replace(col("activity_hour").cast("string"), lit(" "), lit("T")),
        array_join(sort_array(collect_list("feature"))["json"], ","),
    )
    documents = (
        points.union(lines).groupBy("activity_hour").agg(document.alias("document"))
    )
    output_df = documents.select("document", month_key("activity_hour").alias("month"))
    writer = (
        output_df.hint("rebalance", "month")
        .write.partitionBy("month")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").text(
        f"{export_dir}/map_documents"
    )


def read_map_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported documents as one row per feature, with its 1-based position in the document."""
    geometry = col("feature.geometry")
    raw_coords = geometry["coordinates"]
    nested_coords = when(
        geometry["type"] == POINT, format_string("[%s]", raw_coords)
    ).otherwise(raw_coords)
    start, end = (get("positions", index) for index in (0, 1))
    return (
        spark.read.json(
            f"{export_dir}/map_documents", _DOCUMENT_SCHEMA, mode="FAILFAST"
        )
        .select("activity_hour", posexplode("features").alias("index", "feature"))
        .withColumn("positions", from_json(nested_coords, "array<array<float>>"))
        .select(
            "activity_hour",
            (col("index") + 1).alias("feature_no"),
            geometry["type"].alias("geometry_type"),
            "feature.properties.*",
            start[0].alias("longitude"),
            start[1].alias("latitude"),
            end[0].alias("end_longitude"),
            end[1].alias("end_latitude"),
        )
    )


def _build_feature(
    geometry_type: str,
    coordinates: Column,
    name_col: str,
    count_col: str,
    stations: list[str],
) -> Column:
    """Build a struct of a feature's in-document sort keys followed by its serialized ``json``."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
        struct(col(name_col).alias("name"), col(count_col).alias("trips")).alias(
            "properties"
        ),
    )
    return struct(
        lit(geometry_type == LINE).alias("is_line"),
        (-col(count_col)).alias("quietness"),
        array(*stations).alias("stations"),
        to_json(feature).alias("json"),
    ).alias("feature")
