"""Strict parsers from strings to typed values. Each returns null for invalid input and never raises.

Spark's built-in casts are too lenient for type inference: they accept '5f' as a number and '2015' as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings parsed as booleans, case-insensitively.
TRUE_WORDS = ("yes", "y", "true", "t")
FALSE_WORDS = ("no", "n", "false", "f")

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = (
    rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_boolean(text: Column) -> Column:
    lowercased = F.lower(text)
    return F.when(
        lowercased.isin(*TRUE_WORDS, *FALSE_WORDS), lowercased.isin(*TRUE_WORDS)
    )


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing commas. Zero-padded codes such as 007 return null."""
    digits = _strip_commas(text)
    return F.when(
        is_full_match(digits, "[+-]?[0-9]++") & ~text.rlike(r"\A0[^1-9]*+[1-9]"),
        digits.try_cast("bigint"),
    )


def read_float(text: Column) -> Column:
    digits = _strip_commas(text)
    number = F.when(is_full_match(digits, "(?i)[+-]?nan"), float("nan")).otherwise(
        digits.try_cast("double")
    )
    return F.when(
        is_full_match(digits, f"(?i){DECIMAL_PATTERN}|[+-]?(?:nan|inf|infinity)"),
        number,
    )


def read_timestamp_ntz(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd or MM/dd/yyyy date, with an optional time, as a timestamp without time zone."""
    iso_text = F.regexp_replace(text, r"\A(..)/(..)/(....)", "$3-$1-$2")
    matches_format = F.octet_length(text).isin(10, 19) & is_full_match(
        text, f"(?:{_DATE_PATTERN})(?:[ T]{_TIME_PATTERN})?"
    )
    return F.when(matches_format, iso_text.try_cast("timestamp_ntz"))


def read_date(text: Column) -> Column:
    return read_timestamp_ntz(text).cast("date")


def read_timestamp(text: Column) -> Column:
    """Parse a timestamp, returning null if the time is missing or midnight."""
    return F.when(has_time_of_day(text), read_timestamp_ntz(text))


def has_time_of_day(text: Column) -> Column:
    """Check whether a string accepted by ``read_timestamp_ntz`` has a time other than midnight."""
    return text.contains(":") & ~text.endswith("00:00:00")


def read_finite(text: Column) -> Column:
    """Parse a plain finite decimal number, such as a coordinate, ignoring surrounding spaces."""
    digits = F.trim(text)
    return F.when(
        is_full_match(digits, DECIMAL_PATTERN),
        finite_or_null(digits.try_cast("double")),
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) < float("inf"), number)


def round_to_long(number: Column) -> Column:
    """Round half to even, returning null if the result overflows a 64-bit integer."""
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), F.rint(number).cast("bigint")
    )


def _strip_commas(text: Column) -> Column:
    return F.trim(F.replace(text, F.lit(","), F.lit("")))


# In order of precedence: a column is inferred as the first type that parses all of its values.
READERS = {
    "boolean": read_boolean,
    "integer": read_integer,
    "float": read_float,
    "timestamp": read_timestamp,
    "date": read_date,
}
