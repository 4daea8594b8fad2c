"""The junk cells here are made up for the tests."""

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalhouse.functions import cells
from tests.support import plain_exports as plain
from tests.support.builders import evaluate_column_function

EXAMPLES = {
    cells.clean_text: {
        "\xa0Mill Lane\t": "Mill Lane",
        "NA": None,
        " NA": "NA",
        " ": "",
        "": None,
    },
    cells.coerce_integer: {
        "12": 12,
        " 12.0": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "0e99": 0,
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12.5": None,
        "B-17": None,
        "١٢": None,
    },
    cells.coerce_float: {
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "12d": None,
        "1,234": None,
        "1e39": None,
    },
    cells.coerce_whole_float: {
        "600.0": 600,
        "600.5": None,
        "600.000000000000000001": None,
    },
    cells.coerce_boolean: {
        "TRUE": True,
        " y": True,
        "1e-999": True,
        "0e5": False,
        None: False,
    },
    cells.is_whole: {
        "1e3": True,
        "0.0e-9": True,
        "1e-400": False,
        ".5": False,
        "1,234": None,
    },
    cells.coerce_timestamp: {
        "2024-01-07 1:00": datetime(2024, 1, 7, 1),
        "2024-03-10T02:30:05.25": datetime(2024, 3, 10, 2, 30, 5, 250_000),
        "1/7/2024 1:00": datetime(2024, 1, 7, 1),
        "12/31/99 23:59:59\n": datetime(2099, 12, 31, 23, 59, 59),
        "2023-02-29 10:00": None,
        "2024-01-07 24:00": None,
        "2024-01-07 01:00Z": None,
        "2024-01-07": None,
        "43101": None,
    },
}

NUMBER_LIKE = st.text("0001259.eE+- \xa0", max_size=6)
TIME_LIKE = st.from_regex(
    r" ?(20[0-9]{2}-[01][0-9]-[0-3][0-9]|1?[0-9]/[123]?[0-9]/(20)?[0-9]{2})[ T]"
    r"[012]?[0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{0,7})?)?",
    fullmatch=True,
)


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_cell_functions_return_expected_values(spark, function):
    expected = EXAMPLES[function]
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


@pytest.mark.parametrize(
    "coerce", [cells.clean_text, cells.coerce_float, cells.coerce_timestamp]
)
def test_missing_tokens_are_null(spark, coerce):
    assert set(evaluate_column_function(spark, coerce, cells.MISSING_TOKENS)) == {None}


def test_custom_time_layouts_are_fallbacks_for_built_in_layouts(spark):
    layouts = ["dd.MM.yyyy HH:mm", "d/M/yyyy H:mm", "yyMMdd"]
    expected = {
        "07.01.2024 10:00": datetime(2024, 1, 7, 10),
        " 31/12/2023 8:00\t": datetime(2023, 12, 31, 8),
        "1/2/2024 8:00": datetime(2024, 1, 2, 8),
        "240310": datetime(2024, 3, 10),
        "07x01x2024 10:00": None,
        "31/2/2024 8:00": None,
    }
    actual = evaluate_column_function(
        spark, lambda cell: cells.coerce_timestamp(cell, layouts), expected
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize("layout", ["H:mm", "d MMM yyyy", "d/M/yyyy h a", "d/d/M/yyyy"])
def test_rejects_unsupported_time_layouts(layout):
    with pytest.raises(ValueError, match="time layout"):
        cells.layout_rewrite(layout)


@pytest.mark.parametrize(
    ("function", "in_python", "texts"),
    [
        (cells.is_whole, plain.is_whole, NUMBER_LIKE),
        (cells.coerce_integer, plain.as_integer, NUMBER_LIKE),
        (cells.coerce_float, plain.as_float, NUMBER_LIKE),
        (cells.coerce_boolean, plain.as_boolean, NUMBER_LIKE),
        (cells.coerce_timestamp, plain.as_time, TIME_LIKE),
    ],
    ids=["is_whole", "integer", "float", "boolean", "timestamp"],
)
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_parsing_matches_python_reference_on_fuzzed_input(
    spark, function, in_python, texts, data
):
    inputs = data.draw(st.lists(texts, min_size=100, max_size=100))
    actual = zip(inputs, evaluate_column_function(spark, function, inputs), strict=True)
    assert dict(actual) == {text: in_python(text) for text in inputs}
