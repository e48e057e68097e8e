"""Strict parsing of CSV records stored in a string column.

Spark's CSV reader tolerates malformed quoting and parses 'NaN' or '1e3' as numbers. Accounting data
requires such lines to be rejected, and its separator varies from row to row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType

COMMA = ","
SEMICOLON = ";"
NULL_MARKER = "NA"
TRUE_VALUES = ("T", "TRUE", "True", "true")
FALSE_VALUES = ("F", "FALSE", "False", "false")

# Possessive quantifiers never backtrack, so any field matches in linear time without stack growth.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{QUOTED_CONTENT_PATTERN}"'
_ISO_DATE = "(?:[0-9]{4}|[+-][0-9]{4,7})-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"


def split_record(line: Column, separator: Column) -> Column:
    """Split a line into unquoted, trimmed fields, or return null if it violates RFC 4180.

    Any separator other than a semicolon is treated as a comma.
    """
    return when(separator == SEMICOLON, _split(line, SEMICOLON)).otherwise(
        _split(line, COMMA)
    )


def is_missing(text: Column) -> Column:
    """Return whether a field is empty or equals the null marker."""
    return (text == "") | (text == NULL_MARKER)


def text_or_null(text: Column) -> Column:
    """Replace empty strings and the null marker with null."""
    return when(~is_missing(text), text)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))


def parse_amount(text: Column, separator: Column) -> Column:
    """Parse digits with an optional minus and decimals. Return null on invalid input or overflow.

    The decimal mark is a comma in semicolon-separated records and a point in all others.
    """
    matches_comma, matches_point = (text.rlike(_amount_pattern(mark)) for mark in ",.")
    is_valid = when(separator == SEMICOLON, matches_comma).otherwise(matches_point)
    amount = when(is_valid, replace(text, lit(","), lit(".")).cast("double"))
    return when(F.abs(amount) < float("inf"), amount)


def parse_flag(text: Column) -> Column:
    """Parse a boolean from `TRUE_VALUES` or `FALSE_VALUES`. Return null on any other input."""
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def parse_date(text: Column) -> Column:
    """Parse a full ISO date, such as 2024-02-29. Return null on any other input."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and no time zone. Return null on any other input."""
    is_timestamp = text.rlike(rf"\A{_ISO_DATE}(?:[T ]{_ISO_TIME})?\z")
    return when(is_timestamp, text.try_cast("timestamp_ntz"))


def separator_of(heading: Column) -> Column:
    """Detect the most frequent separator in a header line, ignoring quoted fields."""
    unquoted_text = regexp_replace(heading, _QUOTED, "")
    n_semicolons, n_commas = (
        regexp_count(unquoted_text, lit(sep)) for sep in (SEMICOLON, COMMA)
    )
    return when(n_semicolons > n_commas, SEMICOLON).otherwise(COMMA)


def _split(line: Column, separator: str) -> Column:
    """Split a line, skipping the expensive regexes in the common case of no quotes or padding."""
    field = f'(?>{_QUOTED}|[^"{separator}]*+)'
    is_well_formed = line.rlike(rf"\A{field}(?:{separator}{field})*+\z")
    fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field}){separator}")
    )
    has_padding = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains(f"{separator} ")
        | line.contains(f" {separator}")
    )
    return when(~line.contains('"') & ~has_padding, split(line, separator)).when(
        is_well_formed, transform(fields, lambda raw: trim(_unquote(raw)))
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _amount_pattern(decimal_mark: str) -> str:
    return rf"\A-?[0-9]++(?:[{decimal_mark}][0-9]++)?\z"
