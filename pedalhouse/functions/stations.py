"""Column expressions for station names, routes and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    concat_ws,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    substr,
    substring,
    when,
)

# Placeholders that legacy loaders wrote for missing station names.
PLACEHOLDER_NAMES = ("", "nan")

# Station code prefix in exports: four digits and one whitespace character.
STATION_CODE = r"^[0-9]{4}\s"
STATION_CODE_LENGTH = 5

ROUTE_SEPARATOR = " <-> "
EARTH_RADIUS_M = 6_371_000.0


def is_named(station: Column) -> Column:
    """Check that a station name is neither null nor a placeholder."""
    return station.isNotNull() & ~station.isin(*PLACEHOLDER_NAMES)


def strip_station_code(station: Column) -> Column:
    """Strip the code prefix to match the station table: ``0042 Mill Lane`` -> ``Mill Lane``."""
    has_code = substring(station, 1, STATION_CODE_LENGTH).rlike(STATION_CODE)
    return when(has_code, substr(station, lit(STATION_CODE_LENGTH + 1))).otherwise(
        station
    )


def normalize_route(origin: Column | str, destination: Column | str) -> list[Column]:
    """Sort the endpoints by code point into ``station_a`` and ``station_b``, ignoring direction."""
    return [
        least(origin, destination).alias("station_a"),
        greatest(origin, destination).alias("station_b"),
    ]


def route_key(station_a: Column | str, station_b: Column | str) -> Column:
    """Build the display name of an undirected route."""
    return concat_ws(ROUTE_SEPARATOR, station_a, station_b)


def great_circle_m(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> Column:
    """Compute the haversine distance in metres from coordinates in degrees; null if any is null."""
    lon_a, lat_a, lon_b, lat_b = (
        radians(col(name).cast("double"))
        for name in (longitude_a, latitude_a, longitude_b, latitude_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_M * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
