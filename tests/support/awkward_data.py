"""Generate all source tables from small value pools so that ties and duplicates are common.

All data is synthetic, including the invalid cells and the malformed files and responses.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pedalhouse.schemas import CORE_COLUMNS, SOURCE_SCHEMAS
from tests.support.builders import (
    make_arrow_table,
    make_feed_body,
    make_snapshot,
    workbook,
)

STATION_NAMES = [
    "Alder",
    "Birch",
    "Café",
    "alder",
    "Aldr",
    "Zoo 🚲",
    "～ Quay",
    "NaN",
    "B",
    "x" * 310,
]
STORED_STATION_NAMES = [
    *STATION_NAMES,
    *["0001 Alder"] * 12,
    *["0002 Birch"] * 6,
    *["0003\tCafé", "0001 0002 Birch", "001 Alder", "0001 ", "0009 nan", "٠٠٠١ Alder"],
    *[None, "", "nan", " "],
]
FILE_NAMES = [
    "a_2024-01.csv",
    "A_2024-01.csv",
    "b 1+2_2024.xlsx",
    "é/%20=_2023.csv",
    "",
]

# Year end, a leap day, the North American DST gap and overlap, and the Unix epoch boundary.
BUSY_HOURS = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 2),
    datetime(2023, 11, 5, 1),
    datetime(1969, 12, 31, 23),
]

TIME_CELLS = [
    *[
        "2024-03-10 2:30",
        "2024-03-10T02:30:00.000",
        "3/10/2024 2:30:00",
        "\xa003/10/24 02:30\t",
    ],
    *["2023-12-31 23:59:59.5", "12/31/69 0:00", "2024-01-05 10:00", "2024-02-06 11:00"],
    *[
        "2024-02-30 10:00",
        "2024-01-01 24:00",
        "2024-01-01",
        "43101",
        "13/1/2024 1:00",
        "NA",
        None,
    ],
]
NUMBER_CELLS = [
    "12",
    "12.0",
    " 1.2e1",
    "+7",
    "-3",
    "5.",
    ".5",
    "12.5",
    "125e-1",
    "0",
    "1,234",
]
NUMBER_CELLS += ["12d", "inf", "NaN", "", "B-17", None]
TEXT_CELLS = [
    "0001 Alder",
    " 0001 Alder\xa0",
    "Café",
    'Say "hi",\r\n\nthen \\',
    " nan",
    " ",
    "N/A",
]
FLAG_CELLS = [
    "TRUE",
    "t",
    " Yes",
    "y",
    "No",
    "0.0",
    "2",
    "-1e-3",
    "maybe",
    "null",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    trips = _add_duplicates(rng, [_generate_trip(rng) for _ in range(900)])
    incoming_trips = [_generate_trip(rng) for _ in range(200)] + rng.sample(trips, 150)
    tables = {
        "raw_bike_trips": trips,
        "stations": [_station(rng) for _ in range(16)],
        "trip_loads": _generate_trip_loads(rng, _add_duplicates(rng, incoming_trips)),
        "epoch_trips": [_generate_epoch_trip(rng) for _ in range(100)],
        "export_rows": [
            {"source_file": name, "row_no": row_no} | _generate_cells(rng)
            for name in [
                *FILE_NAMES,
                "a_2024-01.xlsx",
                "z_2024-01.xls",
                "c_2024-01.txt",
                "plain",
            ]
            for row_no in range(1, 40)
        ],
        "export_files": _generate_export_files(rng),
        "station_feed": [
            _generate_snapshot(rng, snapshot_id)
            for snapshot_id in rng.sample(range(100), 40)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SOURCE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _generate_trip(rng: random.Random) -> dict:
    random_hour = datetime(2024, 1, 1) + timedelta(
        days=rng.randrange(90), hours=rng.randrange(24)
    )
    base_hour = rng.choice([rng.choice(BUSY_HOURS), random_hour])
    departure = base_hour + timedelta(
        minutes=rng.choice([0, 0, 15, 30, 45, 59.999, 60, 75])
    )
    minutes = rng.choice([None, -20, 0, 0.001, 15, 15, 30, 45, 72 * 60, 20_000])
    return {
        "departure": None if rng.random() < 0.03 else departure,
        "return": None if minutes is None else departure + timedelta(minutes=minutes),
        "bike": rng.choice([None, 1, 1, 1, 2, 3, -4, 2**62]),
        "electric_bike": rng.choice([None, True, False]),
        "departure_station": rng.choice(STORED_STATION_NAMES),
        "return_station": rng.choice(STORED_STATION_NAMES),
        "membership_type": rng.choice(
            [None, "", "nan", "None", "Day", "Day", "day", "Annual"]
        ),
        "covered_distance_m": rng.choice([None, -5, 0, 900.1, 9000, 9001, 4e6]),
        "duration_sec": rng.choice(
            [None, -60, 0, 600, 600, 601, 780, 900, 1020, 1020.5, 9e4]
        ),
        "departure_temperature_c": rng.choice([None, None, -5, -1, 0, 4, 6]),
        "return_temperature_c": rng.choice([None, 3.3]),
        "stopover_duration_sec": rng.choice([None, 0, 700]),
        "number_of_stopovers": rng.choice([None, 0, 1]),
        "source_file": rng.choice(FILE_NAMES),
    }


def _add_duplicates(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Return the trips plus exact duplicates and conflicting rows that share a trip key."""
    keys = ("departure", "bike", "departure_station")
    conflicts = [
        _generate_trip(rng) | {key: trip[key] for key in keys}
        for trip in rng.sample(trips, 60)
    ]
    return trips + rng.choices(trips, k=90) + conflicts


def _generate_trip_loads(rng: random.Random, trips: list[dict]) -> list[dict]:
    entries = []
    for entry_id, trip in zip(
        rng.sample(range(10_000), len(trips)), trips, strict=True
    ):
        hour = (trip["departure"] or BUSY_HOURS[0]).replace(
            minute=0, second=0, microsecond=0
        )
        loaded_at = hour + timedelta(hours=rng.choice([1, 25, 25.0001, 400]))
        file_name = trip["source_file"].replace("A_", "new_")
        entries.append(
            trip
            | {"entry_id": entry_id, "loaded_at": loaded_at, "source_file": file_name}
        )
    return entries


def _generate_epoch_trip(rng: random.Random) -> dict:
    timestamps = [
        "1710037800000000000",
        "1710037800",
        "9999999999999",
        "86400",
        "2024-03-10 02:30:00",
    ]
    timestamps += [
        "2024-02-30",
        "-1710037800",
        " 1710037800",
        "171003780\n",
        "NaT",
        "",
        None,
    ]
    return _generate_trip(rng) | {
        "departure": rng.choice(timestamps),
        "return": rng.choice(timestamps),
        "loaded_at": rng.choice([None, *BUSY_HOURS]),
    }


def _station(rng: random.Random) -> dict:
    return {
        "station": rng.choice(
            [None, "", "Alder", "Alder", "Birch", "CAFE", "Unused", *STATION_NAMES[5:]]
        ),
        "longitude": rng.choice([None, -33.41, -33.41, -33.5, 0.0, 12.25]),
        "latitude": rng.choice([None, 43.6, 43.6, 43.61, -0.01]),
    }


def _generate_snapshot(rng: random.Random, snapshot_id: int) -> dict:
    stations = [
        (
            name,
            rng.choice([None, -33.41, -33.41, -33.41, 2]),
            rng.choice([43.6] * 5 + [None, 1]),
        )
        for name in rng.choices(["Alder", "Alder", "Birch", "Café", " Birch", ""], k=6)
    ]
    valid_body = make_feed_body(*stations)
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        make_feed_body(),
        make_feed_body(*stations, ("Short", 1.0)),
    ]
    invalid_bodies += [
        make_feed_body((7, 1, 2)),
        make_feed_body(("Text", "1", "2")),
        '{"data": null}',
        "null",
    ]
    body = rng.choice(
        [valid_body] * 25
        + invalid_bodies
        + [make_feed_body(("Nowhere", None, None))] * 2
    )
    fetched_at = rng.choice(BUSY_HOURS[:4]) + timedelta(
        minutes=rng.choice([0, 30, 30, 50_000])
    )
    return make_snapshot(
        snapshot_id, fetched_at.isoformat(), body, rng.choice([200] * 6 + [304, 500])
    )


def _generate_cells(rng: random.Random) -> dict:
    pools = dict.fromkeys(CORE_COLUMNS, NUMBER_CELLS) | {"electric_bike": FLAG_CELLS}
    pools |= dict.fromkeys(["departure", "return"], TIME_CELLS)
    pools |= dict.fromkeys(
        ["departure_station", "return_station", "membership_type"], TEXT_CELLS
    )
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_export_table(rng: random.Random) -> list[list]:
    """Return a header with shuffled, missing and duplicate columns, then rows, some truncated."""
    headers = [(name, name) for name in CORE_COLUMNS] + [
        (" Formula ", "membership_type"),
        ("DEPARTURE STATION", "departure_station"),
        ("Return temperature (°C)", "return_temperature_c"),
        ("Notes", "membership_type"),
        ("notes", "bike"),
    ]
    headers = rng.sample(headers, 16)
    rows = [
        [cells[name] for _, name in headers]
        for cells in (_generate_cells(rng) for _ in range(40))
    ]
    return [
        [header for header, _ in headers],
        *[row[: rng.choice([9, 16, 16])] for row in rows],
    ]


def _generate_export_files(rng: random.Random) -> list[dict]:
    def generate_csv(line_terminator: str = "\n") -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            _generate_export_table(rng)
        )
        return buffer.getvalue()

    files = {
        "a_2024-01.csv": generate_csv().encode(),
        "b 1+2%20_2024-01.csv": generate_csv("\r\n").encode("latin-1"),
        "é[1]{x}*_2023.csv": generate_csv("\n\n").encode("utf-8-sig"),
        "a.v2_2024.csv": ("\r\n" + generate_csv()).rstrip("\n").encode(),
        "plain.csv": generate_csv().encode(),
        "a_2024-01.xlsx": workbook(_generate_export_table(rng)),
        "a_2022.xlsx": workbook(_generate_export_table(rng), inline=True),
        "long_2020.csv": (generate_csv() + "," * 16).encode(),
        "open_2020.csv": (generate_csv() + '"never closed\n').encode(),
        "header_2020.csv": b"Departure,Bike\n",
        "zero_2020.csv": b"",
        "cut_2020.xlsx": workbook(_generate_export_table(rng))[:-40],
        "old_2020.xls": b"\xd0\xcf\x11\xe0",
        ".hidden_2020.csv": generate_csv().encode(),
        "upper_2020.CSV": generate_csv().encode(),
    }
    return [
        {"file_name": name, "delivered_at": rng.choice(BUSY_HOURS), "content": content}
        for name, content in files.items()
    ]
