import random
from datetime import timedelta

import pyarrow.parquet as pq

from pedalhouse import schemas
from pedalhouse.analytics import group_rides, queries, sql
from pedalhouse.analytics.group_rides import detect_group_rides
from tests.support.builders import make_arrow_table, at, make_trip, make_trips_df
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


def test_groups_are_transitive_across_midnight_and_require_two_bikes(spark):
    trips = make_trips_df(
        spark,
        *[make_trip("23:58", "2024-01-02 00:20", bike=1)] * 2,
        make_trip("2024-01-02 00:01", "2024-01-02 00:17", bike=2),
        make_trip("2024-01-02 00:04", "2024-01-02 00:14", bike=1),
        make_trip("2024-01-02 00:07:01", "2024-01-02 00:14", bike=3),
        make_trip("08:00", "08:10", bike=4),
        make_trip("08:01", "08:11", bike=4),
        make_trip("08:00", "08:10", "Birch", "Alder", bike=5),
    )
    assert collect_sorted_rows(detect_group_rides(trips)) == [
        (
            "Alder",
            "Birch",
            at("23:58"),
            at("2024-01-02 00:20"),
            1,
            at("2024-01-02 00:20"),
            3,
            2,
        )
    ]


def test_dense_routes_with_few_bikes_match_reference_sql(spark, tmp_path):
    rng, trips = random.Random(4), []
    for i in range(3000):
        times = [
            f"{hour:02}:{rng.randrange(15):02}:{rng.randrange(60):02}"
            for hour in (8, 9)
        ]
        trips.append(
            make_trip(*times, origin=str(i % 100), bike=rng.choice([1, 1, 1, 2, 3]))
        )
    pq.write_table(
        make_arrow_table(trips, schemas.TRIPS), tmp_path / "raw_bike_trips.parquet"
    )
    actual = queries.detect_group_rides(spark, str(tmp_path))
    assert_matches_sql(actual, sql.DETECT_GROUP_RIDES, str(tmp_path))


def test_isolated_rides_and_simple_chains_bypass_the_join(spark, monkeypatch):
    original_join = group_rides.tiled_join
    join_input_counts = []

    def spy_join(left, right, keys):
        join_input_counts.append(left.count() + right.count())
        return original_join(left, right, keys)

    monkeypatch.setattr(group_rides, "tiled_join", spy_join)
    isolated = [make_trip("08:00", f"{hour}:00", bike=hour) for hour in range(10, 20)]
    chain = [
        make_trip(f"08:0{2 * bike}", f"08:2{2 * bike}", bike=bike) for bike in range(4)
    ]
    assert collect_sorted_rows(
        detect_group_rides(make_trips_df(spark, *isolated, *chain))
    ) == [("Alder", "Birch", at("08:00"), at("08:20"), 0, at("08:26"), 4, 4)]
    assert join_input_counts == [0]


def test_sparse_rides_with_tied_timestamps_around_midnight_match_reference_sql(
    spark, tmp_path
):
    rng, trips = random.Random(5), []
    for i in range(4000):
        departed_at = at("23:30") + timedelta(minutes=rng.randrange(60))
        returned_at = departed_at + timedelta(minutes=rng.randrange(1, 15))
        route = str(i % 200)
        trips.append(
            make_trip(
                str(departed_at), str(returned_at), origin=route, bike=rng.randrange(4)
            )
        )
    pq.write_table(
        make_arrow_table(trips, schemas.TRIPS), tmp_path / "raw_bike_trips.parquet"
    )
    actual = queries.detect_group_rides(spark, str(tmp_path))
    assert_matches_sql(actual, sql.DETECT_GROUP_RIDES, str(tmp_path))
