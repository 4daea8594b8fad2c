"""The trip table, partitioned by a derived column that is hidden from readers."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sha1

from pedalhouse.functions.times import month_key
from pedalhouse.operators.joins import semi_join, anti_join
from pedalhouse.schemas import TRIP_KEY
from pedalhouse.sinks.tables import Table

Layout = Literal["month", "file"]
_PARTITION_COLUMNS = {"month": "month_key", "file": "file_key"}


def departure_months() -> Column:
    """Aggregate the distinct departure months, to pass as ``months`` to ``TripTable`` methods."""
    return collect_set(month_key("departure"))


class TripTable:
    """A catalog table of trips.

    ``layout`` applies only when the table is created. Partitioning by departure ``month`` gives a
    few large partitions and allows trip lookups without a full scan. Partitioning by ``file`` lets
    each export be replaced independently; the partition value is a hash of the file name, so it is
    always safe in a path. All methods support both layouts.
    """

    def __init__(
        self, spark: SparkSession, name: str, layout: Layout = "month"
    ) -> None:
        partition_by = (_PARTITION_COLUMNS[layout],)
        if Table(spark, name).exists():
            existing_columns = spark.table(name).columns
            partition_by = tuple(
                key for key in _PARTITION_COLUMNS.values() if key in existing_columns
            )
        self.spark = spark
        self.name = name
        self._table = Table(spark, name, partition_by)
        self._by_month = partition_by == ("month_key",)

    def read(self) -> DataFrame:
        """Read all stored trips."""
        return self._table.read().drop(*self._table.partition_by)

    def not_stored(
        self, trips: DataFrame, months: Collection[int], keys: Sequence[str] = TRIP_KEY
    ) -> DataFrame:
        """Return the ``trips`` whose keys are not in the table; all must depart in ``months``."""
        if not self._table.exists():
            return trips
        existing_trips = (
            self._table.read_partitions(months)
            if self._by_month
            else self._table.read()
        )
        return anti_join(trips, existing_trips, keys)

    def prepare_for(self, trips: DataFrame) -> None:
        """Create the table or add missing columns from ``trips``, without writing rows."""
        self._table.prepare(self._keyed(trips).schema)

    def append(self, trips: DataFrame) -> int:
        """Append ``trips`` without rewriting existing rows and return the row count."""
        return self._table.append(self._keyed(trips))

    def replace_all(self, trips: DataFrame) -> int:
        """Rebuild the table from ``trips`` and return the row count."""
        return self._table.replace(self._keyed(trips))

    def replace_files(self, trips: DataFrame) -> None:
        """Write ``trips``, replacing all existing rows from the same source files."""
        if self._by_month:
            self._replace_anywhere(trips, ["source_file"])
        else:
            self._table.replace_partitions(self._keyed(trips))

    def replace_trips(self, trips: DataFrame, months: Collection[int]) -> None:
        """Upsert ``trips`` on the trip key; all must depart in ``months``."""
        if self._by_month:
            self._table.upsert(self._keyed(trips), TRIP_KEY, months)
        else:
            self._replace_anywhere(trips, TRIP_KEY)

    def _replace_anywhere(self, trips: DataFrame, keys: Sequence[str]) -> None:
        """Upsert on keys that do not determine the partition, scanning all existing keys first."""
        self.prepare_for(trips)
        updates = self._keyed(trips)
        matched_trips = semi_join(self._table.read(), updates, keys)
        affected_partitions = self._table.partitions_of(
            matched_trips.unionByName(updates, allowMissingColumns=True)
        )
        self._table.upsert(updates, keys, affected_partitions)

    def _keyed(self, trips: DataFrame) -> DataFrame:
        partition_columns = {
            "month_key": month_key("departure"),
            "file_key": sha1("source_file"),
        }
        return trips.withColumns(
            {name: partition_columns[name] for name in self._table.partition_by}
        )
