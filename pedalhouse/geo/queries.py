"""Station location and map layer queries over a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.geo import documents, history, maps
from pedalhouse.models.staging import geocode
from pedalhouse.sinks.tables import Table, new_table_name
from pedalhouse.sources.datasets import read_dataset, read_valid_trips
from pedalhouse.storage import create_scratch_folder

_GEOCODED_TRIP_COLUMNS = (
    "departed_at",
    "returned_at",
    "bike_id",
    "departure_station",
    "return_station",
    "source_file",
    "departure_longitude",
    "departure_latitude",
    "return_longitude",
    "return_latitude",
)


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station location history (SCD Type 2) to a table and return its contents."""
    table = Table(spark, new_table_name(spark, "station_location_history"))
    table.replace(history.build_location_history(_read_snapshots(spark, data_dir)))
    return table.read()


def geocode_trips_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per valid trip, with departure and return coordinates."""
    trips = read_valid_trips(spark, data_dir)
    return geocode(trips, _read_stations(spark, data_dir), unique=True).select(
        *_GEOCODED_TRIP_COLUMNS
    )


def geocode_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with point-in-time station coordinates."""
    trips = read_valid_trips(spark, data_dir)
    return history.geocode_as_of(trips, _read_snapshots(spark, data_dir)).select(
        *_GEOCODED_TRIP_COLUMNS
    )


def route_flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flow lines with endpoint coordinates, distance and trips per direction."""
    return maps.build_route_flow_lines(
        read_valid_trips(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_week_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames for an animated map of a typical week."""
    return maps.station_week_frames(
        read_valid_trips(spark, data_dir), _read_stations(spark, data_dir)
    )


def map_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures per heatmap grid cell at three zoom levels."""
    return maps.compute_map_cell_demand(
        read_valid_trips(spark, data_dir), _read_stations(spark, data_dir)
    )


def export_map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly GeoJSON documents and read back their features."""
    output_dir = create_scratch_folder(spark, "map")
    trips = read_valid_trips(spark, data_dir)
    documents.write_map_documents(trips, _read_stations(spark, data_dir), output_dir)
    return documents.read_map_features(spark, output_dir)


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stations")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.materialize_station_locations(
        read_dataset(spark, data_dir, "station_feed")
    )
