"""Test round trips of pages through WARC archives and their index."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pedalhouse.llm import queries, sql, warc
from pedalhouse.llm.warc_records import decode_record
from tests.llm.corpora import generate_prose, table
from tests.support.comparing import assert_matches_sql, collect_sorted_rows

LARGE_TEXT = "é" * 500

# Synthetic pages, including header injection and record injection attempts.
PAGES = [
    (1, "http://example.org/1", LARGE_TEXT),
    (2, "http://example.org/2", LARGE_TEXT),
    *[(3, "http://example.org/3", LARGE_TEXT)] * 2,
    (None, "http://example.org/none", LARGE_TEXT),
    (4, "http://example.org/4", "x" * 999),
    (5, "http://example.org/5", "x" * 999),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.org/ä b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
    (9, "http://example.org/long", generate_prose(1, 300_000)),
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    warc.write_archives(
        pages(spark, PAGES), str(output_dir), archive_bytes=600, captured_at=captured_at
    )
    return output_dir


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archive_pages(spark, sample_dir), sql.ARCHIVED_PAGES, sample_dir
    )


def test_revisit_metrics_use_referenced_response(spark, tmp_path):
    arrow_table = pages(spark, [row for row in PAGES if row[0]]).toArrow()
    pq.write_table(arrow_table, tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.archive_pages(spark, str(tmp_path)), sql.ARCHIVED_PAGES, tmp_path
    )


def test_pages_round_trip_with_and_without_filter(spark, folder):
    expected = collect_sorted_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    assert collect_sorted_rows(warc.read_pages(spark, str(folder))) == expected
    assert collect_sorted_rows(
        warc.read_pages(spark, str(folder), "url LIKE '%/2'")
    ) == [PAGES[1]]


def test_large_duplicates_become_revisits_of_max_id_with_empty_payload(spark, folder):
    records_df = warc.read_records(warc.read_index(spark, str(folder)), str(folder))
    revisits = collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to", "payload"
    )
    assert revisits == [(1, 3, b""), (2, 3, b""), (None, 3, b"")]


def test_index_covers_archives_with_contiguous_valid_records(spark, folder):
    headers_by_page, end_offsets = {}, {}
    for entry in warc.read_index(spark, str(folder)).orderBy("offset").collect():
        assert entry.offset == end_offsets.get(entry.archive, 0)
        end_offsets[entry.archive] = entry.offset + entry.length
        content = (folder / "archives" / entry.archive).read_bytes()
        record = gzip.decompress(content[entry.offset : end_offsets[entry.archive]])
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        headers_by_page[entry.page_id] = fields = dict(
            line.split(": ") for line in lines
        )
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert len(block) == int(fields["Content-Length"]) + 4
    assert end_offsets == {
        file.name: file.stat().st_size for file in (folder / "archives").iterdir()
    }
    assert headers_by_page[1]["WARC-Refers-To"] == headers_by_page[3]["WARC-Record-ID"]
    assert (
        headers_by_page[8]["WARC-Target-URI"]
        == "http://example.org/ä%20b%0D%0AWARC-Type:%20revisit"
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 300)]
    reads = list(warc.coalesce_ranges(ranges, max_gap=5, max_read=60))
    assert reads == [ranges[:4], ranges[4:6], ranges[6:]]


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        decode_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n")
        )


def test_empty_input_produces_empty_index(spark, tmp_path):
    index_df = warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).isEmpty()
