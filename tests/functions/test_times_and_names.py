from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pedalhouse.functions import file_names, measures, stations, times
from tests.support.builders import evaluate_column_function

# Falls in the DST gap: the session time zone skips from 02:00 to 03:00 on this Sunday.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.hour_start, datetime(2024, 3, 10, 2)),
        (times.day_start, datetime(2024, 3, 10)),
        (times.month_start, date(2024, 3, 1)),
        (times.day_of_week, 0),
        (times.is_weekend, True),
        (times.epoch_seconds, 1_710_037_815),
    ],
)
def test_calendar_columns_ignore_session_time_zone(spark, function, expected):
    assert evaluate_column_function(
        spark, function, [DST_GAP_TIME, None], pa.timestamp("us")
    ) == [expected, None]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            times.timestamp_from_epoch_text,
            {
                "1514764800000000000": datetime(2018, 1, 1),
                "86400": datetime(1970, 1, 2),
                "2024-03-10 02:30:00": datetime(2024, 3, 10),
                " 1514764800": None,
                "NaT": None,
            },
        ),
        (
            file_names.file_period,
            {"a_b_2018-01.csv": "2018-01", "a.b_2017.xlsx": "2017", "c": "c"},
        ),
        (file_names.file_format, {"a.b.csv": "csv", "a.CSV": "CSV", "csv": ""}),
        (
            stations.is_named,
            {None: False, "": False, "nan": False, "NaN": True, " ": True},
        ),
        (
            stations.strip_station_code,
            {"0001 Alder": "Alder", "0001\t0002 Alder": "0002 Alder"}
            | {
                name: name
                for name in ("001 Alder", "00001 Alder", "0001Alder", "0001\xa0Alder")
            },
        ),
    ],
)
def test_string_functions_return_expected_values(spark, function, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected),
                strict=True,
            )
        )
        == expected
    )


def test_percent_uses_exact_half_up_rounding(spark):
    pairs = [[part, total] for total in range(1, 201) for part in range(total + 1)]
    expected = [(20_000 * part + total) // (2 * total) / 100 for part, total in pairs]
    percentages = evaluate_column_function(
        spark,
        lambda pair: measures.percent(pair[0], pair[1]),
        [*pairs, [0, 0]],
        pa.list_(pa.int64()),
    )
    assert percentages == [*expected, None]


def test_great_circle_distance_for_identical_and_antipodal_points(spark):
    points_df = spark.range(2).select(
        lit(0).alias("zero"), (col("id") * 180).alias("longitude")
    )
    distances_m = points_df.select(
        stations.great_circle_m("zero", "zero", "longitude", "zero")
    ).collect()
    assert [row[0] for row in distances_m] == pytest.approx([0, 20_015_086.796])
