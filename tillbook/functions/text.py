"""Parsers for the numbers and timestamps that connectors deliver as strings.

Each returns null for invalid input, regardless of the session's ANSI mode or time zone.
`tillbook.staging.readability` reports such values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column
from tillbook.functions.money import AMOUNT_TYPE, zero_if_null

# A plain cast would also accept non-ASCII digits, and would fail on an extreme exponent.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?0*\d{1,4})?\s*\z"

# Amounts that equal or underflow to 0 but whose exponent is out of range for the cast.
ZERO_OR_UNDERFLOW_PATTERN = r"^\s*[+-]?(?:(?:0+\.?0*|\.0+)[eE][+-]?\d+|(?:\d+\.?\d*|\.\d+)[eE]-0*[1-9]\d{4,})\s*\z"

# Captures the local date and time; a trailing UTC offset is accepted but not captured.
TIMESTAMP_PATTERN = (
    r"^\s*(?!0000)(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?)"
    r"(?:Z|[+-]\d\d:\d\d)?\s*\z"
)


def read_decimal(text: Column | str) -> Column:
    """Parse an amount to four decimal places, rounding half away from zero."""
    text = as_column(text)
    return F.coalesce(
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(AMOUNT_TYPE)),
    )


def read_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer; `3.7` and `3.0` are both invalid."""
    return as_column(text).try_cast("int")


def read_id(text: Column | str) -> Column:
    """Parse a 64-bit integer ID."""
    return as_column(text).try_cast("bigint")


def read_time(text: Column | str) -> Column:
    """Parse an ISO date or timestamp as `timestamp_ntz`. Any UTC offset is dropped, not applied."""
    return F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def read_date(text: Column | str) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring any UTC offset."""
    return read_time(text).cast("date")


def decimal_or_zero(text: Column | str) -> Column:
    """Parse with `read_decimal`, defaulting to 0 for missing or invalid values."""
    return zero_if_null(read_decimal(text))


def integer_or_zero(text: Column | str) -> Column:
    """Parse with `read_integer`, defaulting to 0 for missing or invalid values."""
    return zero_if_null(read_integer(text))


def words(text: Column | str) -> Column:
    """Tokenize a string into its distinct lowercase words and symbols."""
    casefolded = F.lower(F.upper(text))
    return F.array_distinct(
        F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+|\p{S}"), 0)
    )


def prefix_features(prefix: str, values: Column) -> Column:
    """Format non-null array elements as `prefix=value` features; empty for a null array."""
    features = F.transform(
        F.array_compact(values), lambda value: F.concat(F.lit(f"{prefix}="), value)
    )
    return F.coalesce(features, F.array())
