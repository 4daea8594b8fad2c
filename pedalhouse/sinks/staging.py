"""Parquet staging directories for intermediate data between load stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pedalhouse.errors import StagingError
from pedalhouse.storage import exists


@dataclass(frozen=True)
class Staging:
    """A staged dataset, identified by ``name`` and stored in its own subdirectory of ``root``."""

    spark: SparkSession
    root: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.root}/staged_{self.name}"

    def is_finished(self) -> bool:
        """Return whether a write completed; Spark writes the ``_SUCCESS`` marker last."""
        return exists(self.spark, f"{self.folder}/_SUCCESS")

    def write(self, df: DataFrame) -> None:
        """Stage ``df``, overwriting any previously staged data."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self.folder)

    def read(self) -> DataFrame:
        """Read the staged data; raise ``StagingError`` if it is missing or incomplete."""
        if not self.is_finished():
            state = "unfinished" if exists(self.spark, self.folder) else "missing"
            raise StagingError(
                f"Staging folder {self.folder} is {state}; run the extract first"
            )
        return self.spark.read.parquet(self.folder)
