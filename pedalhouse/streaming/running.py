"""Run streaming jobs against live input or a replayed table.

Each job in this package takes a streaming DataFrame and returns a writer that is not yet started.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pedalhouse.functions.times import epoch_seconds
from pedalhouse.session import setting
from pedalhouse.storage import (
    materialize_and_measure,
    create_scratch_folder,
    scratch_scope,
)

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class MicroBatch(NamedTuple):
    """A micro-batch's rows, batch ID and affected table partitions."""

    rows: DataFrame
    number: int
    partitions: list

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add a ``batch_id`` column so that a replayed batch can overwrite its own partition."""
        return rows.withColumn("batch_id", lit(self.number).cast("long"))


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    partition: str | None = None,
) -> DataStreamWriter:
    """Return a writer that passes new or updated rows to ``handle``, which must be idempotent.

    Each batch is materialized first, collecting the distinct values of the ``partition`` column in
    the same pass. It can then be read repeatedly without rerunning the stateful operators, and in
    the caller's session, where adaptive query execution is enabled.
    """
    spark = stream.sparkSession
    partitions = collect_set(partition or lit(None))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            rows, metrics = materialize_and_measure(
                batch_df, "micro-batch", spark, partitions=partitions
            )
            handle(MicroBatch(rows, batch_id, metrics["partitions"]))

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a job, or resume it if ``checkpoint`` holds an earlier run.

    Late trips are never dropped, so state is unbounded. Unless overridden in the session config,
    it is stored in RocksDB, which spills to disk, with one state partition per core.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    with ExitStack() as stack:
        for key, value in defaults.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, None) or value))
        return writer.option("checkpointLocation", checkpoint).start()


def catch_up(spark: SparkSession, jobs: Mapping[str, DataStreamWriter]) -> None:
    """Run jobs, keyed by checkpoint path, until all available input is processed, then stop."""
    with ExitStack() as stack:
        queries = []
        for checkpoint, writer in jobs.items():
            queries.append(start(spark, writer.trigger(availableNow=True), checkpoint))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def split_by_arrival(
    rows: DataFrame, arrival_column: str, max_batches: int = 3
) -> list[DataFrame]:
    """Split ``rows`` by arrival time into up to ``max_batches`` ordered batches of similar size."""
    seconds = epoch_seconds(col(arrival_column))
    quantiles = [(i + 1) / max_batches for i in range(max_batches)]
    boundaries = sorted(
        set((rows.agg(percentile_approx(seconds, quantiles)).first()[0] or [])[:-1])
    )
    batches = []
    for boundary in boundaries:
        batches.append(rows.filter(seconds <= boundary))
        rows = rows.filter(seconds > boundary)
    return [*batches, rows]


def replay(
    rows: DataFrame,
    arrival_column: str,
    jobs: Sequence[Callable[[DataFrame], DataStreamWriter]],
) -> None:
    """Replay a stored table through streaming jobs in ``arrival_column`` order, as in a backfill.

    Batches are written to a landing folder one at a time. The jobs are stopped after each one and
    resume from their checkpoints for the next.
    """
    spark = rows.sparkSession
    with scratch_scope(spark):
        landing_dir = create_scratch_folder(spark, "inbox")
        stream = spark.readStream.schema(rows.schema).parquet(landing_dir)
        writers = {
            create_scratch_folder(spark, "stream-checkpoint"): job(stream)
            for job in jobs
        }
        for batch in split_by_arrival(rows, arrival_column):
            batch.write.mode("append").parquet(landing_dir)
            catch_up(spark, writers)
