"""The responses here, broken ones included, are made up for the tests."""

import io
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from pedalhouse import schemas
from pedalhouse.sources import feed
from tests.support.builders import make_feed_body, frame, make_snapshot, write_files
from tests.support.comparing import collect_sorted_rows

VALID_FEED_BODY = make_feed_body((" 0001 Café", 1.5, None, "third"))
STATIONS = [(" 0001 Café", 1.5, None)]


def collect_stations(snapshots_df) -> list[tuple]:
    return collect_sorted_rows(
        feed.flatten_stations(feed.get_usable_snapshots(snapshots_df))
    )


def test_reports_first_failed_validation(spark):
    expected_by_body = {
        f"\n{VALID_FEED_BODY}\n": ("ok", 1, 0),
        '{"x": 1, "x": 2, ' + VALID_FEED_BODY[1:]: ("ok", 1, 0),
        VALID_FEED_BODY
        + ',"end of the saved response"] junk': ("bad_json", None, None),
        VALID_FEED_BODY + "] junk": ("bad_json", None, None),
        None: ("bad_json", None, None),
        "": ("bad_json", None, None),
        "<html>": ("bad_json", None, None),
        VALID_FEED_BODY[:-1]: ("bad_json", None, None),
        VALID_FEED_BODY + VALID_FEED_BODY: ("bad_json", None, None),
        f"{VALID_FEED_BODY},{VALID_FEED_BODY}": ("bad_json", None, None),
        VALID_FEED_BODY.replace('"', "'"): ("bad_json", None, None),
        "null": ("no_stations", None, None),
        f"[{VALID_FEED_BODY}]": ("no_stations", None, None),
        '{"data": {"stations": {}}}': ("no_stations", None, None),
        make_feed_body(): ("no_stations", None, None),
        '{"data": {"stations": [null, 7, {}]}}': ("bad_station", 3, 3),
        make_feed_body(("A", 1, 2), (7, 1, 2), ("B", 1), ("C", "1", 2)): (
            "bad_station",
            4,
            3,
        ),
        make_feed_body(("A", True, 2), ("B", [1], 2)): ("bad_station", 2, 2),
    }
    snapshots = [
        make_snapshot(snapshot_id, "08:00", body, 304)
        for snapshot_id, body in enumerate(expected_by_body)
    ]
    snapshots.append(
        make_snapshot(len(expected_by_body), "08:00", VALID_FEED_BODY, 500)
    )
    parsed_df = feed.parse_snapshots(
        frame(spark.newSession(), snapshots, schemas.STATION_FEED)
    )
    actual = collect_sorted_rows(
        parsed_df, "snapshot_id", "status", "n_stations", "n_bad"
    )
    assert [row[1:] for row in actual] == [
        *expected_by_body.values(),
        ("bad_status", None, None),
    ]


def test_reads_feed_from_folder_of_saved_responses(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": VALID_FEED_BODY, "b.json": "{", "c.txt": VALID_FEED_BODY}
    )
    assert collect_stations(feed.read_saved_responses(spark, folder)) == STATIONS


@pytest.mark.parametrize(
    ("status", "stations"), [(200, STATIONS), (304, STATIONS), (503, [])]
)
def test_fetched_response_is_validated_like_saved_response(
    spark, monkeypatch, status, stations
):
    def fake_urlopen(url, timeout):
        body = io.BytesIO(VALID_FEED_BODY.encode())
        if status != 200:
            raise HTTPError(url, status, "", {}, body)
        return addinfourl(body, {}, url, status)

    monkeypatch.setattr(feed, "urlopen", fake_urlopen)
    assert (
        collect_stations(feed.fetch_snapshot(spark, "https://example.org/stations"))
        == stations
    )
