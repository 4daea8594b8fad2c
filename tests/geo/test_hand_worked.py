"""Edge case tests for the map reports, with manually calculated expected values."""

import json

from pedalhouse import schemas
from pedalhouse.geo import documents, history, maps
from tests.support.builders import (
    make_feed_body,
    frame,
    make_snapshot,
    make_stations_df,
    make_trip,
    make_trips_df,
)
from tests.support.comparing import collect_sorted_rows


def test_geocoding_uses_latest_location_as_of_departure_and_return(spark):
    snapshots = [
        make_snapshot(9, "08:00", make_feed_body(("Alder", 1, 0), ("Birch", 10, 0))),
        make_snapshot(3, "09:00", make_feed_body(("Alder", 4, 0), ("Alder", 3, 0))),
        make_snapshot(2, "09:00", make_feed_body(("Alder", 2, 0))),
        make_snapshot(4, "10:00", make_feed_body(("Alder", 5, 0)), http_status=500),
        make_snapshot(5, "11:00", make_feed_body(("Alder", None, 0), ("Birch", 20, 0))),
    ]
    trips_df = make_trips_df(
        spark,
        make_trip("07:59:59", "08:00", bike=1),
        make_trip("08:59:59", None, bike=2),
        make_trip("09:00", "10:59:59", "0001 Alder", bike=3),
        *[make_trip("11:00", "11:00", bike=4)] * 2,
        make_trip("12:00", "12:10", "alder", "Cedar", bike=5),
    )
    locations_df = history.materialize_station_locations(
        frame(spark, snapshots, schemas.STATION_FEED)
    )
    geocoded_df = history.geocode_as_of(trips_df, locations_df)
    assert collect_sorted_rows(
        geocoded_df, "bike_id", "departure_longitude", "return_longitude"
    ) == [
        (1, None, 10),
        (2, 1, None),
        (3, 3, 10),
        (4, 3, 20),
        (4, 3, 20),
        (5, None, None),
    ]


def test_week_frames_average_over_weekday_occurrences(spark):
    # The date range is Monday the 1st to Tuesday the 9th; the last day has only an arrival.
    trips_df = make_trips_df(
        spark,
        *[make_trip("08:00", "08:59:59", "Alder", "Alder")] * 2,
        make_trip("2024-01-08 08:30", None),
        make_trip("2024-01-07 23:59", "2024-01-09 00:00", "Alder", "Alder"),
    )
    station_rows = [("Alder", 2, 1), ("Alder", 1, 5), ("Idle", 0, 0), ("Lost", None, 1)]
    frames_df = maps.station_week_frames(
        trips_df, make_stations_df(spark, *station_rows)
    )
    assert collect_sorted_rows(frames_df.groupBy("station").count()) == [
        ("Alder", 168),
        ("Idle", 168),
    ]
    assert collect_sorted_rows(
        frames_df.filter("trips_per_hour IS DISTINCT FROM 0")
    ) == [
        ("Alder", 0, 23, 1, 5, 1, 0, 1.0),
        ("Alder", 1, 8, 1, 5, 3, 2, 2.5),
        ("Alder", 2, 0, 1, 5, 0, 1, 0.5),
    ]


def test_weekdays_outside_date_range_have_null_mean(spark):
    stations_df = make_stations_df(spark, ("Alder", 1, 2))
    frames_df = maps.station_week_frames(make_trips_df(spark, make_trip()), stations_df)
    assert collect_sorted_rows(frames_df.dropna(), "day_of_week") == [(1,)] * 24


def test_export_writes_geojson_and_overwrites_only_previous_export(spark, tmp_path):
    name = 'Café "Z"\t'
    stations_df = make_stations_df(spark, ("Alder", -123.1, 49.25), (name, 0, 1.5))
    (tmp_path / "keep.txt").write_text("mine")
    for day in ("2023-05-01", "2024-01-01"):
        trips_df = make_trips_df(
            spark,
            make_trip(day, None, name, "Alder"),
            make_trip(day, None, name, "Nowhere"),
        )
        documents.write_map_documents(trips_df, stations_df, str(tmp_path))

    def make_feature(geometry_type: str, coordinates: list, **properties) -> dict:
        geometry = {"type": geometry_type, "coordinates": coordinates}
        return {"type": "Feature", "geometry": geometry, "properties": properties}

    (part_file,) = tmp_path.rglob("part-*")
    assert json.loads(part_file.read_text()) == {
        "type": "FeatureCollection",
        "activity_hour": "2024-01-01T00:00:00",
        "features": [
            make_feature("Point", [0, 1.5], name=name, trips=2),
            make_feature(
                "LineString",
                [[-123.1, 49.25], [0, 1.5]],
                name=f"Alder <-> {name}",
                trips=1,
            ),
        ],
    }
    assert (tmp_path / "keep.txt").read_text() == "mine"
