"""Boundary cases for the reports, with manually calculated expected values."""

from datetime import date, timedelta

from pedalhouse.analytics import demand, fleet, stations
from tests.support.builders import at, frame, make_trip, make_trips_df
from tests.support.comparing import collect_sorted_rows


def test_peak_concurrency_spans_hours_and_treats_end_times_as_exclusive(spark):
    trips = make_trips_df(
        spark,
        make_trip("08:00", "08:20"),
        make_trip("08:20", "08:40"),
        *[make_trip("09:50", "11:10", bike=None)] * 2,
        make_trip("11:10", "12:00"),
        make_trip("12:30", "2024-01-02 00:30"),
        make_trip("2024-01-02 00:29:59", "2024-01-02 01:00"),
        make_trip("14:00", "14:00"),
        make_trip("15:00", None),
    )
    assert collect_sorted_rows(demand.compute_peak_concurrent_trips(trips)) == [
        (at("08:00"), 2, 1, at("08:00")),
        (at("09:00"), 2, 2, at("09:50")),
        (at("11:00"), 1, 2, at("11:00")),
        (at("12:00"), 1, 1, at("12:30")),
        (at("2024-01-02"), 1, 2, at("2024-01-02 00:29:59")),
    ]


def test_session_times_out_15_minutes_after_latest_trip_end(spark):
    trips = [
        *[make_trip("08:00", "10:00")] * 2,
        make_trip("08:10", "08:20", origin=None),
        make_trip("10:15", "09:00"),
        make_trip("10:30:01", None),
        make_trip("10:45:01", "10:50"),
        make_trip("10:20", "10:40", bike=2),
        make_trip("10:20", "10:40", bike=None),
    ]
    assert collect_sorted_rows(fleet.sessionize_bike_trips(frame(spark, trips))) == [
        (1, at("08:00"), at("10:15"), 3),
        (1, at("10:30:01"), at("10:50"), 2),
        (2, at("10:20"), at("10:40"), 1),
    ]


def test_anomaly_must_exceed_three_stddevs_from_full_four_week_baseline(spark):
    # Alternating daily counts of 4 and 6 have a mean of 5 and a standard deviation of 1.
    daily_trips = {
        "Jumps": [4, 6] * 14 + [9],
        "On the edge": [4, 6] * 14 + [8],
        "Falls silent": [4, 6] * 14,
        "Never varied": [5] * 28 + [20],
        "Too young": [0, 6] + [4, 6] * 13 + [20],
    }
    trips = [
        make_trip(str(date(2024, 1, 1) + timedelta(day)), origin=station)
        for station, counts in daily_trips.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    assert collect_sorted_rows(
        stations.detect_station_demand_anomalies(make_trips_df(spark, *trips))
    ) == [
        ("Falls silent", date(2024, 1, 29), 0, 5, 1, -5),
        ("Jumps", date(2024, 1, 29), 9, 5, 1, 4),
    ]
