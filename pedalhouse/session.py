"""Spark session setup for running the jobs directly.

The library works with any session and time zone; these settings only tune performance.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE uses runtime statistics to size shuffles, split skewed joins and choose broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batch loads and streams repeat the same steps, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# This many trips use about 150 MB in a task's hash table or sort buffer.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; if ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("pedalhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to use every core and group or sort ``n_rows`` in bounded memory.

    AQE sizes tasks by compressed bytes, which underestimates rows with repeated names.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def balance_scans_by_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the estimated file open cost, for jobs dominated by parsing time.

    By default each task gets a similar number of small files, and the first gets all the largest.
    """
    return setting(spark, "spark.sql.files.openCostInBytes", "32k")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup on job completion instead of garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
