"""Read CSV and Excel exports into a single DataFrame, skipping unreadable files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    lit,
    when,
    zeroifnull,
)

from pedalhouse.functions.file_names import file_format
from pedalhouse.sources.csv_records import read_csv_records
from pedalhouse.sources.headers import (
    DEFAULT_RULES,
    HeaderRules,
    conform_records,
    match_headers,
)
from pedalhouse.sources.manifest import ExportFiles
from pedalhouse.sources.workbook_records import read_workbook_records
from pedalhouse.storage import materialize, materialize_and_measure

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("source_file", "status", "n_rows", "error")

# Maximum number of files listed in logs and summaries. The report includes every file.
MAX_LOGGED_FILES = 50


@dataclass(frozen=True)
class Exports:
    """The result of reading a set of exports.

    Attributes:
        rows: rows from all readable files, with ``source_file``, ``row_no`` and string columns.
        n_rows: the total row count.
        report: each file's ``status``, ``n_rows``, ``error`` and ``dropped`` headers.
        n_skipped: the number of files that could not be read.
        first_skipped: errors for the first ``MAX_LOGGED_FILES`` skipped files, keyed by file name.
    """

    rows: DataFrame
    n_rows: int
    report: DataFrame
    n_skipped: int
    first_skipped: dict[str, str]


def read_exports(files: ExportFiles, rules: HeaderRules = DEFAULT_RULES) -> Exports:
    """Parse ``files`` once, validate each one, and log skipped files and dropped headers.

    Records are materialized because an error in the last record still invalidates the whole file.
    """
    records = materialize(_read_records(files), "records")
    is_skipped = col("error").isNotNull()
    is_first_block = col("block") == 0
    blocks, metrics = materialize_and_measure(
        match_headers(_validate_blocks(files, records), rules),
        "verdicts",
        rows=zeroifnull(F.sum(when(is_first_block, col("n_rows")))),
        skipped=count_if(is_first_block & is_skipped),
    )
    report = blocks.filter(is_first_block).select(*REPORT_COLUMNS, "dropped")
    rows = conform_records(records, blocks.filter(~is_skipped), rules)
    return Exports(
        rows, metrics["rows"], report, metrics["skipped"], _log_findings(report)
    )


def inspect_exports(files: ExportFiles) -> DataFrame:
    """Return each file's ``status`` (loaded, empty, skipped), ``n_rows``, ``error`` and ``header``.

    Runs in a single pass without materializing rows. Skipped files have a null header.
    """
    blocks = _validate_blocks(files, _read_records(files))
    return blocks.filter(col("block") == 0).select(*REPORT_COLUMNS, "header")


def _read_records(files: ExportFiles) -> DataFrame:
    if "csv" not in files.work:
        return read_workbook_records(files)
    records = read_csv_records(files)
    return (
        read_workbook_records(files).unionByName(records)
        if "xlsx" in files.work
        else records
    )


def _validate_blocks(files: ExportFiles, records: DataFrame) -> DataFrame:
    """Return each block's ``records_before`` offset and the validation result for its file.

    Every file has a block 0.
    """
    record_stats = records.select(
        "source_file",
        "block",
        "place",
        "error",
        array_size("cells").alias("width"),
        when(col("place") == 0, col("cells")).alias("first_cells"),
    )
    placeholder_blocks = files.listing.select("source_file", lit(0).alias("block"))
    blocks = (
        record_stats.unionByName(placeholder_blocks, allowMissingColumns=True)
        .groupBy("source_file", "block")
        .agg(
            count("place").alias("n_records"),
            F.max("width").alias("width"),
            F.max("error").alias("error"),
            get(collect_list("first_cells"), 0).alias("first_cells"),
        )
    )

    running_window = Window.partitionBy("source_file").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_stats = {
        "records_before": F.sum("n_records").over(running_window) - col("n_records"),
        "n_rows": F.sum("n_records").over(file_window) - 1,
        "widest": F.max("width").over(file_window),
        "failure": F.max("error").over(file_window),
        "header": first("first_cells", ignorenulls=True).over(file_window),
    }
    extension = file_format("source_file")
    is_skipped = col("error").isNotNull()
    has_extra_fields = (extension == "csv") & (col("widest") > array_size("header"))
    error = (
        when(
            ~extension.isin("csv", "xlsx"), "unsupported format; save it as xlsx or csv"
        )
        .when(col("failure").isNotNull(), col("failure"))
        .when(col("header").isNull(), "the file has no header")
        .when(has_extra_fields, "a record has more fields than the header")
    )
    status = (
        when(is_skipped, "skipped")
        .when(col("n_rows") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        blocks.withColumns(file_stats)
        .withColumn("error", error)
        .select(
            "source_file",
            "block",
            "records_before",
            status.alias("status"),
            when(is_skipped, 0).otherwise(col("n_rows")).alias("n_rows"),
            "error",
            when(~is_skipped, col("header")).alias("header"),
        )
    )


def _log_findings(report: DataFrame) -> dict[str, str]:
    """Log up to ``MAX_LOGGED_FILES`` files with errors or dropped headers; return those errors."""
    error = col("error")
    findings = report.filter(error.isNotNull() | (array_size("dropped") > 0))
    files = findings.orderBy(error.isNull(), "source_file").take(MAX_LOGGED_FILES)
    for file in files:
        if file.error:
            log.warning("Skipped %s: %s", file.source_file, file.error)
        else:
            log.info("Dropped the headers %s of %s", file.dropped, file.source_file)
    return {file.source_file: file.error for file in files if file.error}
