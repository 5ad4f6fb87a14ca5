"""Column expressions for tokenization, strict integer parsing and string formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, LF, CR and form feed separate tokens. Other whitespace does not.
TOKEN_SEPARATORS = r"[ \t\n\r\f]"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Report formats: a two-digit week, and a change with 8 decimals padded to 14 characters.
WEEK_DIGITS = 2
CHANGE_FORMAT = "%014.8f"


def tokens(text: Column | str) -> Column:
    """Split text into non-empty tokens, preserving order, case and punctuation."""
    return F.array_remove(F.split(text, TOKEN_SEPARATORS), "")


def leading_fields(line: Column | str, n_fields: int) -> Column:
    """Split a line on commas into its first `n_fields` fields and any remainder, without unquoting or trimming."""
    return F.split(line, ",", n_fields + 1)


def is_safe_unquoted_field(text: Column) -> Column:
    """Check whether a value can be written to a comma-separated line without quoting."""
    return ~(text.contains(",") | text.contains("\r") | text.contains("\n"))


def is_integer(text: Column) -> Column:
    """Check whether a string is ASCII digits with an optional sign. Unlike Spark's cast, this rejects whitespace."""
    return text.rlike(INTEGER_PATTERN)


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse a string as `int` or `bigint`, returning null if it is malformed or out of range."""
    return F.when(is_integer(text), text.try_cast(data_type))


def format_week(week: Column) -> Column:
    """Format a week number as a zero-padded string, such as 07."""
    return F.lpad(week.cast("string"), WEEK_DIGITS, "0")


def format_change(change: Column) -> Column:
    """Format a change as a zero-padded string, such as 00012.50000000."""
    return F.format_string(CHANGE_FORMAT, change)


def format_csv_line(*fields: Column | str) -> Column:
    """Join non-null values with commas, without quoting."""
    return F.concat_ws(",", *fields)


def format_report_line(key: Column | str, value: Column | str) -> Column:
    """Format a key and value as a tab-separated report line."""
    return F.concat_ws("\t", key, value)
