"""File system helpers and scratch space on the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from pedalhouse.errors import SharedFolderError

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a warehouse folder shared by all executors."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", context.master
    ):
        raise SharedFolderError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse}/shared-work"


def create_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named folder under the shared root for persistent output."""
    folder = qualify_path(
        spark, f"{get_shared_root(spark)}/pedalhouse/{prefix}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when its ``scratch_scope`` or the application exits."""
    folder = create_unique_folder(spark, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _remove_scratch(spark, folder)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def materialize(
    rows: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch folder and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the result if it is under the broadcast threshold and shuffles it otherwise. The
    result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, prefix)
    rows.write.mode("append").parquet(folder)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized] = folder
    return materialized


def materialize_buckets(
    rows: DataFrame, key: str, n_buckets: int, prefix: str
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so grouping by it needs no further shuffle."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, prefix)
    # The planner only gets bucketing metadata from a catalog table. The files and the resolved
    # DataFrame remain usable after the table is dropped.
    table_name = folder.rpartition("/")[2].replace("-", "_")
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")
    bucketed = spark.table(table_name)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    return bucketed


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``, ignoring any others."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            _remove_scratch(df.sparkSession, folder)


def materialize_and_measure(
    rows: DataFrame,
    prefix: str,
    spark: SparkSession | None = None,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate the named aggregates over them in the same job."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized = materialize(rows.observe(observation, *metrics), prefix, spark)
    return materialized, observation.get


def materialize_partitions(
    rows: DataFrame, key: Column, prefix: str
) -> dict[int, DataFrame]:
    """Partition ``rows`` by a non-null integer ``key`` in a single pass.

    Returns one DataFrame per key value, each scanning only its own partition's files.
    """
    folder = create_scratch_folder(rows.sparkSession, prefix)
    observation = Observation()
    keyed = rows.withColumn("_part", key).observe(
        observation, collect_set("_part").alias("all")
    )
    keyed.write.mode("append").partitionBy("_part").parquet(folder)
    partitioned = rows.sparkSession.read.schema(keyed.schema).parquet(folder)
    key_values = sorted(observation.get["all"])
    return {
        value: partitioned.filter(col("_part") == value).drop("_part")
        for value in key_values
    }
