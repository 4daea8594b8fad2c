"""List the export files in a folder and read byte ranges from them.

Spark's built-in file sources skip empty files and names starting with ``_``, and cannot open
names containing a colon. Instead, one task lists the folder into a DataFrame, and downstream
tasks read the listed files.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from pedalhouse.errors import NoExportsError
from pedalhouse.functions.file_names import (
    EXPORT_FORMATS,
    file_format,
    file_period,
    load_order,
)
from pedalhouse.operators.sequences import with_position
from pedalhouse.storage import materialize_and_measure, qualify_path
from pedalhouse.task_files import resolve_filesystem, open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 2**26
BYTES_PER_BATCH = 2**23

# Opening a file takes about as long as parsing this many bytes.
OPEN_COST_BYTES = 2**15

_LOOKAHEAD_BYTES = 2**12


@dataclass(frozen=True)
class ExportFiles:
    """A ``listing`` of ``source_file`` and ``size_bytes`` for a fully qualified ``folder``.

    ``work`` maps each file format present to its estimated read cost in bytes.
    """

    folder: str
    listing: DataFrame
    work: dict[str, int]

    @classmethod
    def among(cls, folder: str, listing: DataFrame) -> Self:
        """Select the non-hidden files in ``listing`` that have a lowercase export extension."""
        is_hidden = col("source_file").startswith(".")
        exports = listing.filter(_has_format(*EXPORT_FORMATS) & ~is_hidden)
        cost = col("size_bytes") + OPEN_COST_BYTES
        aggregates = {
            fmt: F.sum(when(_has_format(fmt), cost)) for fmt in EXPORT_FORMATS
        }
        exports, read_costs = materialize_and_measure(exports, "listing", **aggregates)
        return cls(
            folder, exports, {fmt: total for fmt, total in read_costs.items() if total}
        )

    def of_format(self, *formats: str) -> Self:
        read_costs = {fmt: total for fmt, total in self.work.items() if fmt in formats}
        return replace(
            self, listing=self.listing.filter(_has_format(*formats)), work=read_costs
        )

    def dealt(self, splits: DataFrame) -> DataFrame:
        """Repartition files or file splits based on total read cost and default parallelism."""
        parallelism = splits.sparkSession.sparkContext.defaultParallelism
        return splits.repartition(
            max(parallelism, sum(self.work.values()) // BYTES_PER_TASK)
        )

    def read_lines(self, ranges: DataFrame, line_end: bytes) -> DataFrame:
        """Add a ``content`` column with the byte range ``[start, end)`` of each ``source_file``.

        Mid-line offsets advance to the next line, so contiguous ranges have no gaps or overlaps.
        """
        read = partial(_read_ranges, self.folder, re.compile(line_end))
        schema = StructType([*ranges.schema.toNullable()]).add("content", "binary")
        return self.dealt(ranges).mapInArrow(read, schema)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``source_file`` and ``size_bytes`` for a fully qualified ``folder``, non-recursively."""
    trigger = spark.range(1, numPartitions=1)
    return trigger.mapInArrow(
        partial(_list_file_batches, folder), "source_file string, size_bytes long"
    )


def list_exports(spark: SparkSession, folder: str) -> ExportFiles:
    """List the exports directly in ``folder``, raising ``NoExportsError`` if there are none."""
    qualified_folder = qualify_path(spark, folder)
    exports = ExportFiles.among(qualified_folder, list_folder(spark, qualified_folder))
    if not exports.work:
        raise NoExportsError(f"No {', '.join(EXPORT_FORMATS)} file in {folder}")
    return exports


def export_manifest(files: ExportFiles) -> DataFrame:
    """Return each export's format, period, size and 1-based ``load_order``."""
    metadata = files.listing.select(
        "source_file",
        file_format("source_file").alias("file_format"),
        file_period("source_file").alias("period"),
        "size_bytes",
    )
    return with_position(
        metadata, col("period"), load_order("source_file"), "load_order"
    )


def _has_format(*formats: str) -> Column:
    return file_format("source_file").isin(*formats)


def _list_file_batches(
    folder: str, triggers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    for _ in triggers:
        entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        if files := [
            (entry.base_name, entry.size) for entry in entries if entry.is_file
        ]:
            yield pa.record_batch(
                list(zip(*files, strict=True)), ["source_file", "size_bytes"]
            )


def _read_ranges(
    folder: str, line_end: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = batch.schema.append(pa.field("content", pa.binary()))
        buffer, buffered_bytes = [], 0
        for split in batch.to_pylist():
            with open_file(f"{folder}/{split['source_file']}") as file:
                start, end = (
                    _find_line_start(file, split[key], line_end)
                    for key in ("start", "end")
                )
                content = file.read_at(end - start, start)
            buffer.append(split | {"start": start, "end": end, "content": content})
            buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _find_line_start(file: pa.NativeFile, offset: int, line_end: re.Pattern) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if match := line_end.search(file.read_at(_LOOKAHEAD_BYTES, offset - 1)):
            return offset + match.start()
        offset += _LOOKAHEAD_BYTES
    return min(offset, file.size())
