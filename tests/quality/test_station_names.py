from pedalhouse.quality.queries import suggest_station_matches
from tests.support.comparing import assert_same_rows
from tests.support.plain_trips import edit_distance, select


def test_suggestions_match_brute_force_search(spark, data_dir):
    def ascii_lower(name: str) -> str:
        return name.encode().lower().decode()

    known_stations = set(
        select("SELECT station FROM stations", data_dir).station.dropna()
    )
    endpoints = select(
        "SELECT unnest([departure_station, return_station]) AS end FROM trips", data_dir
    )
    expected = []
    for name, endpoint_count in (
        endpoints.end[~endpoints.end.isin(known_stations)].value_counts().items()
    ):
        candidates = [
            station for station in known_stations if abs(len(station) - len(name)) <= 5
        ]
        distances = [
            (edit_distance(ascii_lower(name), ascii_lower(station)), station)
            for station in candidates
        ]
        distance, station = min(
            (d for d in distances if d[0] <= 5), default=(None, None)
        )
        expected.append((name, endpoint_count, station, distance))
    assert_same_rows(suggest_station_matches(spark, data_dir), expected)
