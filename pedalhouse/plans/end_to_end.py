"""End-to-end pipeline that runs the station load, trip load and model build."""

from pyspark.sql import DataFrame

from pedalhouse.plans.model_build import Sources, publish_views
from pedalhouse.plans.station_load import replace_stations
from pedalhouse.plans.trip_load import TripLoadReport, load_trip_exports


def load_and_publish(
    exports_dir: str, station_feed: DataFrame, sources: Sources
) -> TripLoadReport:
    """Load stations and trips into ``sources`` and, if both succeed, publish the views over them.

    Stations are loaded first because that load is cheap and idempotent, so an invalid feed fails
    the run before any trips are appended.
    """
    spark = station_feed.sparkSession
    replace_stations(station_feed, sources.station_table)
    report = load_trip_exports(spark, exports_dir, sources.trip_table)
    publish_views(spark, sources)
    return report
