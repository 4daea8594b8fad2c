"""The files here, damaged ones included, are made up for the tests."""

import random
from collections import defaultdict
from itertools import count

import pytest
from pyspark.sql.functions import spark_partition_id

from pedalhouse.sources.csv_blocks import BLOCK_BYTES
from pedalhouse.sources.csv_records import read_csv_records, detect_encodings
from pedalhouse.sources.exports import read_exports
from pedalhouse.sources.headers import HeaderRules
from pedalhouse.sources.manifest import list_exports
from tests.support.builders import write_files
from tests.support.comparing import collect_sorted_rows
from tests.support.plain_exports import csv_table, is_utf8

WIDE_HEADER = b"first" + b"," * 60 + b"\n"
CSV_FRAGMENTS = [
    b'"',
    b'"',
    b'""',
    b',"',
    b'",',
    b",",
    b"\n",
    b"\n",
    b"\r\n",
    b"a",
    b" ",
    b"\\",
]
CSV_FRAGMENTS += ["é".encode(), "\u2028".encode(), b"long cell " * 4, b"\r"]


def generate_random_files() -> dict[str, bytes]:
    rng = random.Random(11)
    files = {
        "mark_only.csv": b"\xef\xbb\xbf",
        "open_header.csv": b'"a',
        "blank.csv": b"\n \r\n",
    }
    for i in range(60):
        prefix = rng.choice([b"", b"", b"\xef\xbb\xbf", b"\r\n\n"])
        suffix = rng.choice([b"", b"\n", b'x"\n', b'x"\xe9'])
        files[f"{i}.csv"] = (
            prefix + WIDE_HEADER + b"".join(rng.choices(CSV_FRAGMENTS, k=50)) + suffix
        )
    return files


@pytest.mark.parametrize("block_bytes", [1, 7, 96, 10**6])
def test_quote_and_line_break_parsing_matches_python_reference(
    spark, tmp_path, block_bytes
):
    contents = generate_random_files()
    files = list_exports(spark, write_files(tmp_path, contents))
    records = collect_sorted_rows(read_csv_records(files, block_bytes))

    malformed_files = {name for name, *_, error in records if error}
    rows_by_file = defaultdict(list)
    position_counters = defaultdict(count)
    for name, block, position, cells, _ in records:
        if name not in malformed_files:
            assert position == next(position_counters[name, block])
            rows_by_file[name].append(cells)
    assert len(malformed_files) > 5 and len(rows_by_file) > 25
    assert {name: rows_by_file.get(name) for name in contents} == {
        name: csv_table(content) or None for name, content in contents.items()
    }


def test_encoding_detection_is_independent_of_block_boundaries(spark, tmp_path):
    contents = generate_random_files() | {"empty.csv": b""}
    encodings_df = detect_encodings(
        list_exports(spark, write_files(tmp_path, contents)), block_bytes=2
    )
    assert collect_sorted_rows(
        encodings_df, "source_file", "has_bom", "invalid_lines"
    ) == sorted(
        (
            name,
            content[:3] == b"\xef\xbb\xbf",
            sum(not is_utf8(line) for line in content.split(b"\n")),
        )
        for name, content in contents.items()
    )


def test_large_file_is_parsed_in_parallel(spark, tmp_path):
    files = list_exports(
        spark, write_files(tmp_path, {"a.csv": '1,"two\nlines"\n' * 1000})
    )
    block_partitions_df = (
        read_csv_records(files, 1400).select("block", spark_partition_id()).distinct()
    )
    blocks, partition_ids = map(
        set, zip(*collect_sorted_rows(block_partitions_df), strict=True)
    )
    assert (len(blocks), len(partition_ids)) == (
        10,
        min(10, spark.sparkContext.defaultParallelism),
    )


def test_handles_bom_blank_line_and_trailing_latin_1_byte_at_any_file_size(
    spark, tmp_path
):
    row_template = b'%d,"Caf\xc3\xa9\r\n",' + b"x" * 1000 + b"\r"
    row_counts = {"large.csv": 2 * BLOCK_BYTES // len(row_template), "small.csv": 10}
    header = b"\xef\xbb\xbf\nBike,Return station,Notes\r"
    contents = {
        name: header
        + b"".join(row_template % n for n in range(1, row_count + 1))[:-1]
        + b"\xe9"
        for name, row_count in row_counts.items()
    }
    df = read_exports(list_exports(spark, write_files(tmp_path, contents))).rows
    assert collect_sorted_rows(
        df, "source_file", "row_no", "bike", "return_station"
    ) == [
        (name, n, str(n), "Caf\xc3\xa9\r\n")
        for name in row_counts
        for n in range(1, row_counts[name] + 1)
    ]


def test_columns_header_aliases_and_defaults_are_configurable(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "Vélo, NO ,Other\nNA,7,x\n8,9\n,\n"})
    rules = HeaderRules(["bike", "city"], {"bike": ["Vélo", "no"]}, {"city": "Lyon"})
    exports = read_exports(list_exports(spark, folder), rules)
    assert exports.rows.columns == ["source_file", "row_no", "bike", "city"]
    assert collect_sorted_rows(exports.rows.drop("source_file")) == [
        (1, "7", "Lyon"),
        (2, "8", "Lyon"),
        (3, None, "Lyon"),
    ]
