"""Source table schemas. All timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The columns that every export is conformed to, with their storage types.
_CORE_TYPES = {
    "departure": TimestampNTZType(),
    "return": TimestampNTZType(),
    "bike": LongType(),
    "electric_bike": BooleanType(),
    "departure_station": StringType(),
    "return_station": StringType(),
    "membership_type": StringType(),
    "covered_distance_m": FloatType(),
    "duration_sec": FloatType(),
    "departure_temperature_c": FloatType(),
    "return_temperature_c": FloatType(),
    "stopover_duration_sec": FloatType(),
    "number_of_stopovers": FloatType(),
}
_TRIP_TYPES = _CORE_TYPES | {"source_file": StringType()}

CORE_COLUMNS = tuple(_CORE_TYPES)
TRIP_COLUMNS = tuple(_TRIP_TYPES)

# Deduplication key: rows that match on these columns (null-safe) are the same trip.
TRIP_KEY = ("departure", "bike", "departure_station")

# A trip missing any of these values is incomplete and is not loaded.
REQUIRED_COLUMNS = ("departure", "departure_station", "return_station")

# Sort key that orders ``trip_loads`` entries by arrival.
ARRIVAL_ORDER = ("loaded_at", "entry_id")

TRIPS = _build_schema(_TRIP_TYPES)
STATIONS = _build_schema(
    {"station": StringType(), "longitude": FloatType(), "latitude": FloatType()}
)
EXPORT_FILES = _build_schema(
    {
        "file_name": StringType(),
        "delivered_at": TimestampNTZType(),
        "content": BinaryType(),
    }
)
EXPORT_ROWS = _build_schema(
    {"source_file": StringType(), "row_no": LongType()}
    | dict.fromkeys(CORE_COLUMNS, StringType())
)
TRIP_LOADS = _build_schema(
    {"entry_id": LongType(), "loaded_at": TimestampNTZType()} | _TRIP_TYPES
)
EPOCH_TRIPS = _build_schema(
    _TRIP_TYPES
    | {
        "departure": StringType(),
        "return": StringType(),
        "loaded_at": TimestampNTZType(),
    }
)
STATION_FEED = _build_schema(
    {
        "snapshot_id": LongType(),
        "fetched_at": TimestampNTZType(),
        "http_status": IntegerType(),
        "body": StringType(),
    }
)

SOURCE_SCHEMAS = {
    "raw_bike_trips": TRIPS,
    "stations": STATIONS,
    "export_files": EXPORT_FILES,
    "export_rows": EXPORT_ROWS,
    "trip_loads": TRIP_LOADS,
    "epoch_trips": EPOCH_TRIPS,
    "station_feed": STATION_FEED,
}
