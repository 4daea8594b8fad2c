"""Connected components of the station network."""

from pyspark.sql import DataFrame

from pedalhouse.functions.stations import normalize_route
from pedalhouse.functions.times import month_start
from pedalhouse.operators.components import connected_components

ENDPOINT_COLUMNS = ("station_a", "station_b")


def route_network_components(trips: DataFrame) -> DataFrame:
    """Return each station's connected component in each month's trip graph."""
    edges = trips.select(
        month_start("departed_at").alias("month"),
        *normalize_route("departure_station", "return_station"),
    )
    return connected_components(edges, ENDPOINT_COLUMNS, ["month"]).withColumnRenamed(
        "node", "station"
    )
