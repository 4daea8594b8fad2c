"""Write binary files from executors, since Spark has no built-in sink for them."""

import logging
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from pedalhouse.storage import qualify_path
from pedalhouse.task_files import whole_file

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each ``(file_name, content)`` row of an archive table to its own file in ``folder``.

    Unsafe file names are skipped with a warning to prevent path traversal.
    """
    name = col("file_name")
    is_unsafe = name.rlike(r"/|^\.{0,2}\z")
    metrics = Observation()
    first_unsafe_name = F.min(when(is_unsafe, name)).alias("first")
    files = archive.observe(
        metrics, count_if(is_unsafe).alias("count"), first_unsafe_name
    )
    write = partial(_write_files, qualify_path(archive.sparkSession, folder))
    write_counts = (
        files.filter(~is_unsafe)
        .select(name, "content")
        .mapInArrow(write, "written long")
    )
    write_counts.write.format("noop").mode("append").save()
    if metrics.get.get("count"):
        log.warning(
            "Left out %(count)d files with unsafe names, such as %(first)r", metrics.get
        )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*batch.columns, strict=True):
            with whole_file(folder, name.as_py()) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"written": [batch.num_rows]})
