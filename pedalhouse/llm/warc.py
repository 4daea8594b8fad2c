"""Write pages to indexed WARC archives and read selected records back by byte range.

``<folder>/archives`` holds the ``.warc.gz`` files. ``<folder>/index`` is a Parquet table with the
archive, offset, length, URL and digest of every record. Readers look up records in the index and
never scan an archive. Spark commits the index last, so orphan files from failed tasks are never
read.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, sha1, struct, when
from xxhash import xxh3_64_hexdigest

from pedalhouse.llm.corpus import stored, utf8
from pedalhouse.llm.tasks import Rows, chunk_by_size, map_to_rows
from pedalhouse.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
)
from pedalhouse.session import eager_shuffle_cleanup
from pedalhouse.storage import qualify_path, release
from pedalhouse.task_files import open_file, whole_file

_HEADER_SCHEMA = "page_id long, url string, record_type string, payload_digest string, refers_to long"
INDEX_SCHEMA = f"{_HEADER_SCHEMA}, archive string, offset long, length long"
RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary"

# Reading through a short gap is cheaper than issuing a new request to skip it.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**23
BYTES_PER_TASK = 2**26


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**26,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ID becomes the response record and the rest become revisit records. Rows tied for that ID are
    all responses, and null IDs sort lowest. Null HTML is stored as an empty payload, and payloads
    are never truncated. The index keeps each URL unchanged; WARC headers escape its whitespace,
    or use ``about:blank`` if it is missing. Extra columns are ignored, empty input produces an
    empty index, and the write fails if the folder already has an index.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    pages = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    ).withColumn("payload_digest", sha1("payload"))
    canonical_pages = stored(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter((col("copies") > 1) & col("original").isNotNull()),
        "originals",
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records = pages.join(canonical_pages, "payload_digest", "left").select(
        "page_id",
        "url",
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "payload_digest",
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write, f"{folder}/archives", date, archive_bytes)
    with eager_shuffle_cleanup(spark):
        map_to_rows(records, write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    release(canonical_pages)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder`` as a DataFrame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the headers and ``payload`` of each record referenced by ``index_rows``.

    Each task reads archive segments in offset order and fetches nearby records in a single read.
    """
    spark = index_rows.sparkSession
    (total_bytes,) = index_rows.agg(F.sum("length")).first()
    num_tasks = max(
        (total_bytes or 0) // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    locations = (
        index_rows.select("archive", "offset", "length")
        .repartition(num_tasks, "archive", floor(col("offset") / MAX_READ_BYTES))
        .sortWithinPartitions("archive", "offset")
    )
    return map_to_rows(
        locations,
        partial(_read_indexed_records, f"{qualify_path(spark, folder)}/archives"),
        RECORD_SCHEMA,
    )


def read_pages(
    spark: SparkSession, folder: str, condition: Column | str = "true"
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the index rows that match ``condition``.

    Revisit records resolve to the HTML of their response, and each distinct payload is read once.
    """
    index = read_index(spark, folder)
    selected = index.filter(condition).select("page_id", "url", "payload_digest")
    responses = (
        index.filter(col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(F.min(struct("archive", "offset", "length")).alias("first"))
        .join(selected.select("payload_digest").distinct(), "payload_digest")
        .select("first.*")
    )
    payloads = read_records(responses, folder).select("payload_digest", "payload")
    return selected.join(payloads, "payload_digest").select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges into batches, one per read request."""
    batch: list[tuple[int, int]] = []
    for start, end in ranges:
        if batch and (start - batch[-1][1] > max_gap or end - batch[0][0] > max_read):
            yield batch
            batch = []
        batch.append((start, end))
    if batch:
        yield batch


def _write(folder: str, date: str, archive_bytes: int, records: Rows) -> Rows:
    encoded = (
        (record[:-1], encode_record(Record(*record), date)) for record in records
    )
    for chunk_id, entries in enumerate(
        chunk_by_size(encoded, lambda entry: len(entry[1]), archive_bytes)
    ):
        content = b"".join(member for _, member in entries)

        # The file name includes the checksum, so task retries only overwrite identical archives.
        partition_id = TaskContext.get().partitionId()
        archive = (
            f"{partition_id:06}-{chunk_id:03}-{xxh3_64_hexdigest(content)}.warc.gz"
        )
        with whole_file(folder, archive) as stream:
            stream.write(content)
        offset = 0
        for headers, member in entries:
            yield *headers, archive, offset, len(member)
            offset += len(member)


def _read_indexed_records(folder: str, wanted: Rows) -> Rows:
    for archive, entries in groupby(wanted, itemgetter(0)):
        with open_file(f"{folder}/{archive}") as file:
            for ranges in coalesce_ranges(
                (start, start + length) for _, start, length in entries
            ):
                base_offset = ranges[0][0]
                content = file.read_at(ranges[-1][1] - base_offset, base_offset)
                for start, end in ranges:
                    yield decode_record(
                        content[start - base_offset : end - base_offset]
                    )
