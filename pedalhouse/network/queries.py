"""Entry points that run the graph algorithms on a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.network import communities, components, pagerank, paths
from pedalhouse.sources.datasets import read_valid_trips


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PageRank score in the trip graph."""
    return pagerank.station_pagerank(read_valid_trips(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the station network for each month."""
    return components.route_network_components(read_valid_trips(spark, data_dir))


def ride_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical riding time from the busiest station to each reachable one."""
    return paths.ride_times_from_hub(read_valid_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into service districts within which most trips stay."""
    return communities.station_communities(read_valid_trips(spark, data_dir))
