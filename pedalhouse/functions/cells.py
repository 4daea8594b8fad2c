"""Parse the string cells of an export into typed values. Invalid values become null, not errors.

Spark's casts are too permissive for exports (``12d`` parses as a double, ``43101`` as a year), so
each cast is guarded by a regex. Leading and trailing whitespace is ignored.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    when,
)

# Missing-value markers used by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TRUE_TOKENS = ("true", "t", "yes", "y")

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Non-ISO timestamp formats: each regex maps to a replacement that puts the fields in ISO order.
MONTH_FIRST_LAYOUTS = {
    r"(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d(?::\d\d)?)": "$3-$1-$2 $4",
    r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d(?::\d\d)?)": "20$3-$1-$2 $4",
}

# Regex for each field of a timestamp format such as d/M/yyyy H:mm.
_LAYOUT_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    **{2 * letter: r"\d\d" for letter in "yMdHms"},
    **dict.fromkeys("MdHms", r"\d\d?"),
}

_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_ZERO_NUMBER = rf"(?=[-+.0]*+[1-9]){_NUMBER}"


def missing_to_null(cell: Column) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(cell: Column) -> Column:
    """Replace missing-value markers with null, then trim. The result may be an empty string."""
    return trim_white_space(missing_to_null(cell))


def coerce_timestamp(cell: Column, added_layouts: Sequence[str] = ()) -> Column:
    """Parse an ISO or month-first value as ``timestamp_ntz``, falling back to ``added_layouts``."""

    def rewrite_to_iso(pattern: str, template: str) -> Column:
        full_pattern = _full_match_pattern(pattern)
        return when(
            cell.rlike(full_pattern), regexp_replace(cell, full_pattern, template)
        )

    month_first = [rewrite_to_iso(*layout) for layout in MONTH_FIRST_LAYOUTS.items()]
    candidates = [coalesce(_extract_full_match(cell, _ISO_TIME), *month_first)]
    candidates += [rewrite_to_iso(*layout_rewrite(layout)) for layout in added_layouts]
    return coalesce(*[candidate.try_cast("timestamp_ntz") for candidate in candidates])


def layout_rewrite(layout: str) -> tuple[str, str]:
    """The pattern and template for a layout such as ``d/M/yyyy H:mm``, whose time is optional."""
    pattern, fields = "", []
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|.", layout):
        if token in _LAYOUT_FIELDS and token[0] not in fields:
            pattern += f"({_LAYOUT_FIELDS[token]})"
            fields.append(token[0])
        elif token.isascii() and token.isalpha() and token != "T":
            raise ValueError(
                f"The time layout {layout!r} cannot have the field {token!r}"
            )
        else:
            pattern += re.escape(token)
    if not set("yMd") <= set(fields):
        raise ValueError(f"The time layout {layout!r} needs a year, a month and a day")
    groups = dict.fromkeys("Hms", "00") | {
        name: f"${n}" for n, name in enumerate(fields, start=1)
    }
    century = "" if "yyyy" in layout else "20"
    return pattern, century + "{y}-{M}-{d} {H}:{m}:{s}".format(**groups)


def coerce_integer(cell: Column) -> Column:
    """Parse a 64-bit integer, accepting notations such as ``12``, ``12.0`` and ``1.2e1``."""

    def cast_to_long(number: Column) -> Column:
        # The decimal cast treats zero with a large exponent as an overflow.
        zero = when(number.cast("double") == 0, 0)
        return coalesce(number.try_cast("decimal(19, 0)").try_cast("long"), zero)

    return _parse_if_integral(cell, cast_to_long)


def coerce_float(cell: Column) -> Column:
    """Parse a 32-bit float, returning null on overflow."""
    return _finite_float(_extract_full_match(cell, _NUMBER))


def coerce_whole_float(cell: Column) -> Column:
    """Like ``coerce_float``, but return null for fractional values."""
    return _parse_if_integral(cell, _finite_float)


def coerce_boolean(cell: Column) -> Column:
    """Return true for ``TRUE_TOKENS`` or a non-zero number; anything else, even null, is false."""
    truthy_pattern = _full_match_pattern(
        f"(?i:{'|'.join(TRUE_TOKENS)})|{_NON_ZERO_NUMBER}"
    )
    return cell.rlike(truthy_pattern).eqNullSafe(True)


def is_whole(cell: Column) -> Column:
    """Check whether a value is integral from its digits, without rounding; null if non-numeric."""
    return _eval_once(_extract_full_match(cell, _NUMBER), _has_no_fraction)


def _has_no_fraction(number: Column) -> Column:
    significant_length = length(
        replace(regexp_extract(number, "^[^eE]*[1-9]", 0), lit("."))
    )
    integer_part_length = length(regexp_extract(number, "^[^.eE]*", 0))
    exponent = regexp_extract(number, "[eE](.*)", 1).cast("double")
    return (
        when(number.rlike(r"^[+-]?(?:\d*+\.?0*+\z|[0.]++[eE])"), True)
        .when(
            number.rlike("[eE]"), integer_part_length + exponent >= significant_length
        )
        .when(number.isNotNull(), False)
    )


def _parse_if_integral(cell: Column, parse: Callable[[Column], Column]) -> Column:
    return _eval_once(
        _extract_full_match(cell, _NUMBER),
        lambda text: when(_has_no_fraction(text), parse(text)),
    )


def _finite_float(number: Column) -> Column:
    float_value = number.cast("double").cast("float")
    return _eval_once(
        float_value, lambda value: when(F.abs(value) < float("inf"), value)
    )


def _full_match_pattern(pattern: str) -> str:
    return rf"^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def _extract_full_match(cell: Column, pattern: str) -> Column:
    """Return the trimmed value if it fully matches ``pattern``, otherwise null."""
    return nullif(regexp_extract(cell, _full_match_pattern(f"({pattern})"), 1), lit(""))


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly.

    The lambda also prevents codegen from fusing all of a row's casts into a single method, which
    would be too large for the JVM to JIT-compile and would run several times slower.
    """
    return get(transform(array(value), func), 0)
