"""Parquet tables in the session catalog.

Parquet files are immutable, so rows are updated by overwriting their partitions. Spark stages the
new partitions and swaps them in once all tasks succeed, so a lost executor or failed job leaves the
existing partitions intact. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.types import StructType

from pedalhouse.errors import TableLayoutError
from pedalhouse.operators.joins import anti_join
from pedalhouse.sinks.counting import write_counted
from pedalhouse.storage import create_unique_folder


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database in the catalog's warehouse directory if it does not exist."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})


def create_unique_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named database in the shared directory and return its name."""
    location = create_unique_folder(spark, purpose)
    name = location.rpartition("/")[2].replace("-", "_")
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION {folder}",
        {"name": name},
        folder=location,
    )
    return name


def new_table_name(spark: SparkSession, table: str) -> str:
    """Return a qualified name for ``table`` in a newly created database, to avoid collisions."""
    return f"{create_unique_database(spark, table)}.{table}"


def quote_table_name(name: str) -> str:
    """Quote a qualified table name for a view definition, which cannot use parameter markers."""
    return ".".join(
        f"`{part.strip('`').replace('`', '``')}`" for part in name.split(".")
    )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or atomically alter a catalog view; ``OR REPLACE`` would drop it first."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {quote_table_name(name)} AS {query}")


@dataclass(frozen=True)
class Table:
    """A table that is created on first write and evolves its schema to include new columns."""

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table exists, completing an interrupted swap if necessary."""
        return self.spark.catalog.tableExists(self.name) or self._finish_swap()

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of every partition in the catalog, as strings."""
        return [
            tuple(
                unquote(segment.partition("=")[2])
                for segment in row.partition.split("/")
            )
            for row in self._sql("SHOW PARTITIONS IDENTIFIER(:table)").collect()
        ]

    def drop_partitions(self, partitions: Collection[tuple[str, ...]]) -> None:
        """Drop the given partitions and their data through the catalog."""
        spec = ", ".join(f"{name} = {{{name}}}" for name in self.partition_by)
        for values in partitions:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS PARTITION ({spec})",
                {"table": self.name},
                **dict(zip(self.partition_by, values, strict=True)),
            )

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the partition values in ``rows``; bounded by the catalog's partition count."""
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read only the given partitions."""
        return self.read().filter(col(self._partition).isin(list(values)))

    def prepare(self, schema: StructType) -> StructType:
        """Create the table or add missing columns from ``schema``; return the table's schema."""
        partition_columns = ", ".join(self.partition_by)
        if not self.exists():
            self._sql(
                f"CREATE TABLE IDENTIFIER(:table) ({schema.toNullable().toDDL()}) USING parquet"
                " OPTIONS (partitionOverwriteMode 'dynamic')"
                + (
                    f" PARTITIONED BY ({partition_columns})"
                    if partition_columns
                    else ""
                )
            )
        table_schema = self.spark.table(self.name).schema
        if not set(self.partition_by) <= set(table_schema.names):
            raise TableLayoutError(
                f"{self.name} is not partitioned by {partition_columns}"
            )
        new_fields = StructType(
            [field for field in schema if field.name not in table_schema.names]
        )
        if not new_fields:
            return table_schema
        self._sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )
        return self.spark.table(self.name).schema

    def append(self, rows: DataFrame, *, as_dealt: bool = False) -> int:
        """Append ``rows`` as new files and return the row count; ``as_dealt`` skips the shuffle."""
        rows = self._arranged(rows if as_dealt else self._balanced(rows))
        return write_counted(rows, lambda df: df.write.insertInto(self.name))

    def replace(
        self,
        rows: DataFrame,
        sort_by: Sequence[Column | str] = (),
        *,
        as_dealt: bool = False,
    ) -> int:
        """Rebuild the table from ``rows`` and return the row count; ``as_dealt`` skips the shuffle.

        The new table is built separately, so a failed build leaves the old one intact. If the job
        is interrupted between the drop and the rename, the next table access completes the swap.
        """
        target_table = f"{self.name}_{uuid.uuid4().hex}" if self.exists() else self.name

        def write(new: DataFrame) -> None:
            if sort_by:
                new = new.sortWithinPartitions(*self.partition_by, *sort_by)
            writer = new.write.option("partitionOverwriteMode", "dynamic")
            writer.saveAsTable(
                target_table, "parquet", partitionBy=list(self.partition_by) or None
            )

        rows_written = write_counted(rows if as_dealt else self._balanced(rows), write)
        if target_table != self.name:
            self._swap_in(target_table)
        return rows_written

    def replace_partitions(self, rows: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``rows``; truncate any others in ``partitions``."""
        aligned_df = self._arranged(self._balanced(rows))
        self._require_partition_overwrite()
        observation = Observation()
        partition_column = col(self._partition)
        written_partitions = collect_set(
            when(partition_column.isin(list(partitions)), partition_column)
        ).alias("values")
        aligned_df.observe(observation, written_partitions).write.insertInto(
            self.name, overwrite=True
        )
        for value in set(partitions) - set(observation.get["values"]):
            self.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({self._partition} = {{value}})"
                " SELECT * FROM {no_rows}",
                {"table": self.name},
                value=value,
                no_rows=self.spark.createDataFrame(
                    [], aligned_df.drop(self._partition).schema
                ),
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection
    ) -> None:
        """Idempotently upsert ``rows``, replacing all existing rows that match on ``keys``.

        Only ``partitions`` are read and rewritten, so they must cover the old and the new rows.
        ``rows`` is read twice and should be cheap to scan.
        """
        if not self.exists():
            self.append(rows)
        elif not partitions:
            self.prepare(rows.schema)
        else:
            unmatched_df = anti_join(self.read_partitions(partitions), rows, keys)
            self.replace_partitions(
                unmatched_df.unionByName(rows, allowMissingColumns=True), partitions
            )

    def delete(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection
    ) -> None:
        """Rewrite ``partitions``, removing the existing rows that match ``rows`` on ``keys``."""
        unmatched_df = anti_join(self.read_partitions(partitions), rows, keys)
        self.replace_partitions(unmatched_df, partitions)

    @property
    def _partition(self) -> str:
        if len(self.partition_by) != 1:
            raise TableLayoutError(
                f"{self.name} needs one partition column to be changed in part"
            )
        return self.partition_by[0]

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name, **params})

    @property
    def _successor(self) -> str:
        """The name of the fully written replacement table that is waiting to be swapped in."""
        return f"{self.name}__successor"

    def _swap_in(self, temp_table: str) -> None:
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:stale)", stale=self._successor)
        self._rename(temp_table, self._successor)
        self._sql("DROP TABLE IDENTIFIER(:table)")
        self._finish_swap()

    def _finish_swap(self) -> bool:
        if not self.spark.catalog.tableExists(self._successor):
            return False
        self._rename(self._successor, self.name)
        if any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            # The in-memory catalog moves the files but does not update the partition locations.
            self._sql("REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS")
        return True

    def _rename(self, old: str, new: str) -> None:
        self._sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", old=old, new=new
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files; unlike ``repartition``, this splits large partitions."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table schema, since inserts resolve columns by position."""
        columns = [
            (
                field.name
                if field.name in rows.columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in self.prepare(rows.schema)
        ]
        return rows.select(*columns)

    def _require_partition_overwrite(self) -> None:
        """Require dynamic overwrite mode, or a table created elsewhere could be fully truncated."""
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        if not any(
            "partitionoverwritemode=dynamic" in row.data_type.lower() for row in details
        ):
            raise TableLayoutError(
                f"{self.name} lacks the option partitionOverwriteMode 'dynamic'"
            )
