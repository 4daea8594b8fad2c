"""A trip table with atomic writes.

Each write has a name and its own partitions in ``<table>_writes``. Readers query a view that lists
the committed partitions, so a single catalog update commits a write, regardless of its file count.
The view is the only record of what is committed: any partition it does not list is orphaned and
may be dropped. Concurrent writers to a table are not supported.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
)

from pedalhouse.errors import ConvergenceError, TableLayoutError
from pedalhouse.functions.times import month_key
from pedalhouse.session import setting, estimate_task_count
from pedalhouse.sinks.tables import Table, define_view, quote_table_name

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 2**20

# A compacted file can be much smaller than its combined inputs, requiring another round.
MAX_COMPACTION_ROUNDS = 5

# With a single open file (Spark's default), a task sorts all its rows by month before writing.
OPEN_FILES_PER_TASK = 16

_WRITE_NAME_PATTERN = r"[a-z][a-z0-9_.-]*"

# (write name, month). An empty month matches no rows and serves as the write's commit marker.
PartitionKey = tuple[str, str]


def valid_write_name(name: str) -> str:
    """Return ``name`` if it is safe in paths and the view's SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(_WRITE_NAME_PATTERN, name):
        raise ValueError(
            f"A write's name must match {_WRITE_NAME_PATTERN}, unlike {name!r}"
        )
    return name


@dataclass(frozen=True)
class CommittedTrips:
    """Trips partitioned by departure month. Writes are safe to retry after any interruption."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read the committed trips."""
        return Table(self.spark, self.name).read().drop("month_key")

    def counted(self) -> DataFrame:
        """Count the ``copies`` of each distinct trip, with at most one month per task."""
        df = Table(self.spark, self.name).read()
        rows_per_month = dict(df.groupBy("month_key").count().collect())
        if total_rows := sum(rows_per_month.values()):
            rows_per_task = total_rows / estimate_task_count(self.spark, total_rows)
            tasks_per_month = {
                month: math.ceil(n_rows / rows_per_task)
                for month, n_rows in rows_per_month.items()
            }
            df = _repartition_by_month(df, tasks_per_month, F.hash(*df.columns))
        trip_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return trip_counts.drop("month_key", "_task")

    def append(
        self, trips: DataFrame, write_name: str, *, as_dealt: bool = False
    ) -> int:
        """Append ``trips`` unless ``write_name`` is already committed; return the number written.

        ``as_dealt`` skips the shuffle by month: each task writes one file per month in its input.
        Use it for scans of stored trips and the output of ``counted``.
        """
        return self._write(
            trips, write_name, supersedes=lambda month: False, as_dealt=as_dealt
        )

    def replace(
        self, trips: DataFrame, write_name: str, *, as_dealt: bool = False
    ) -> int:
        """Overwrite all rows with ``trips``, which may be derived from this table.

        Idempotent per ``write_name``. Returns the number of rows written.
        """
        return self._write(
            trips, write_name, supersedes=lambda month: True, as_dealt=as_dealt
        )

    def stage(
        self, trips: DataFrame, write_name: str, *, as_dealt: bool = False
    ) -> int:
        """Write ``trips`` to uncommitted partitions, hidden from readers; return the row count."""
        if (valid_write_name(write_name), "") in self._committed():
            raise ValueError(f"{self.name} already has the write {write_name}")
        self.drop_leftovers()
        partition_columns = {
            "write_name": lit(write_name),
            "month_key": month_key("departure"),
        }
        max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
        with setting(trips.sparkSession, max_writers_key, OPEN_FILES_PER_TASK):
            return self._writes.append(
                trips.withColumns(partition_columns), as_dealt=as_dealt
            )

    def drop_leftovers(self) -> None:
        """Drop orphaned partitions from interrupted or superseded writes."""
        if self._writes.exists():
            self._writes.drop_partitions(
                set(self._writes.partitions()) - self._committed()
            )

    def files(self) -> DataFrame:
        """Return ``n_files``, total ``bytes`` and the ``largest`` file size per ``month_key``."""
        committed_trips = self._writes.read().filter(
            _build_partition_filter(self._committed())
        )
        return (
            committed_trips.select(
                "month_key", "_metadata.file_path", "_metadata.file_size"
            )
            .distinct()
            .groupBy("month_key")
            .agg(
                count("*").alias("n_files"),
                F.sum("file_size").alias("bytes"),
                F.max("file_size").alias("largest"),
            )
        )

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> list[int]:
        """Rewrite and return the months whose file sizes differ from ``file_bytes`` by over 2x."""
        too_small = col("n_files") > 1 + 2 * col("bytes") / file_bytes
        too_large = col("largest") > 2 * file_bytes
        rewritten_months: set[int] = set()
        for _ in range(MAX_COMPACTION_ROUNDS):
            candidates = self.files().filter(too_small | too_large).collect()
            if not candidates:
                return sorted(rewritten_months)
            self._rewrite(
                {row.month_key: math.ceil(row.bytes / file_bytes) for row in candidates}
            )
            rewritten_months |= {row.month_key for row in candidates}
        raise ConvergenceError(
            f"The files of {self.name} cannot come near {file_bytes} bytes"
        )

    @property
    def _writes(self) -> Table:
        return Table(self.spark, f"{self.name}_writes", ("write_name", "month_key"))

    def _rewrite(self, files_per_month: dict[int, int]) -> None:
        """Redistribute each month's rows evenly across new files, with one task per file."""
        df = self.spark.table(self.name).filter(
            col("month_key").isin(list(files_per_month))
        )
        self._write(
            _repartition_by_month(
                df, files_per_month, F.hash(monotonically_increasing_id())
            ).drop("_task"),
            f"compaction-{uuid.uuid4().hex[:12]}",
            supersedes=files_per_month.__contains__,
            as_dealt=True,
        )

    def _write(
        self,
        trips: DataFrame,
        write_name: str,
        supersedes: Callable[[int], bool],
        as_dealt: bool = False,
    ) -> int:
        committed, rows_written = self._committed(), 0
        if (write_name, "") in committed:
            log.warning(
                "%s already has the write %s; nothing is written", self.name, write_name
            )
        else:
            retained = {
                key for key in committed if not (key[1] and supersedes(int(key[1])))
            }
            rows_written = self.stage(trips, write_name, as_dealt=as_dealt)
            staged = {key for key in self._writes.partitions() if key[0] == write_name}
            partitions = retained | staged | {(write_name, "")}
            source = quote_table_name(self._writes.name)
            query = f"SELECT * EXCEPT (write_name) FROM {source} WHERE {_build_partition_filter(partitions)}"
            define_view(self.spark, self.name, query)
        self.drop_leftovers()
        return rows_written

    def _committed(self) -> set[PartitionKey]:
        if not self.spark.catalog.tableExists(self.name):
            return set()
        view_ddl = self.spark.sql(
            "SHOW CREATE TABLE IDENTIFIER(:name)", {"name": self.name}
        )
        partitions = set(
            re.findall(rf"'@({_WRITE_NAME_PATTERN})/(-?\d*)'", view_ddl.first()[0])
        )
        if not partitions:
            raise TableLayoutError(f"{self.name} was not made by committed writes")
        return partitions


def _repartition_by_month(
    rows: DataFrame, tasks_per_month: dict[int, int], salt: Column
) -> DataFrame:
    """Repartition into dedicated tasks per month; ``salt`` selects a row's ``_task`` among them."""
    months = list(tasks_per_month)
    task_counts = list(tasks_per_month.values())

    def lookup_by_month(values: list[int]) -> Column:
        return map_from_arrays(lit(months), lit(values))[col("month_key")]

    partition_id = lookup_by_month([0, *accumulate(task_counts[:-1])]) + pmod(
        salt, lookup_by_month(task_counts)
    )
    return rows.withColumn("_task", partition_id).repartitionById(
        sum(task_counts), "_task"
    )


def _build_partition_filter(partitions: set[PartitionKey]) -> str:
    in_list = ", ".join(
        f"'@{write_name}/{month}'" for write_name, month in sorted(partitions)
    )
    return f"concat('@', write_name, '/', month_key) IN ({in_list})"
