"""Parse CSV text into records and fields.

A field is quoted only if it starts with a quote. Inside quotes, ``""`` is an escaped quote, and
commas and line breaks are literal. After the closing quote, or in an unquoted field, everything up
to the next comma is literal. Backslash is not an escape character. LF and CR each terminate a line,
so CRLF produces an extra blank line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
LINE_END = rb"[\r\n]"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)[\r\n]"


def decode(content: Column, is_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if ``is_utf8``, otherwise as Latin-1, which accepts any byte."""
    return when(is_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and tabs. Blank lines are not records."""
    return ltrim(line, lit(" \t")) == ""


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends in an unterminated quoted field."""
    return text.contains('"') & text.rlike(rf'^(?:{_CELL}[,\r\n])*+"{_QUOTED_TEXT}\z')


def first_record_length(text: Column) -> Column:
    """Return the length of the first record, including its line terminator; null if incomplete."""
    return nullifzero(length(regexp_extract(text, f"^{_RECORD}", 0)))


def split_records(text: Column) -> Column:
    """Split text into records and blank lines, stopping at the first unterminated quote."""
    return regexp_extract_all(concat(text, lit("\n")), lit(rf"\G{_RECORD}"), 1)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(cell, pattern, 2))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
