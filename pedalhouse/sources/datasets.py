"""Source tables stored as Parquet datasets in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.models.staging import get_valid_trips
from pedalhouse.schemas import SOURCE_SCHEMAS
from pedalhouse.sources.file_copies import unpack_files
from pedalhouse.storage import create_scratch_folder


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips from the ``raw_bike_trips`` dataset in ``data_dir``."""
    return get_valid_trips(read_dataset(spark, data_dir, "raw_bike_trips"))


def register_datasets(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Register the named datasets as global temp views and return the views' database name."""
    for name in names:
        read_dataset(spark, data_dir, name).createOrReplaceGlobalTempView(name)
    return spark.conf.get("spark.sql.globalTempDatabase")


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived ``export_files`` to a scratch directory and return its path."""
    scratch_dir = create_scratch_folder(spark, "exports")
    unpack_files(read_dataset(spark, data_dir, "export_files"), scratch_dir)
    return scratch_dir
