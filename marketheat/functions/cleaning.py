"""Parse raw feed values into typed columns. Invalid values become null instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketheat.functions.columns import quoted

ZIP_LENGTH = 5

# There is no year 0000, and clients cannot represent it.
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_MONTH_SUFFIXES = [
    f"{month:02}{suffix}" for month in range(1, 13) for suffix in ("", ".0")
]


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Other values are not trimmed or modified."""
    return F.when(text != "", text)


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast the numeric column ``name`` to double, replacing NaN and infinite values with null."""
    return F.expr(f"if({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def all_finite(columns: Iterable[str]) -> Column:
    """Return whether a row has a finite value in all of ``columns``."""
    return F.expr(f"({' AND '.join(map(_is_finite_sql, columns))}) IS TRUE")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept 'NaN', '1d' or '0x1p3'."""
    number = text.try_cast("double")
    return F.when(
        matches_pattern(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_bracketed_number(text: Column) -> Column:
    """Parse a number like '( 3.10)'. Parentheses are ignored and never indicate a negative."""
    return parse_number(F.translate(text, "()", ""))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse '202605', or '202605.0' from a spreadsheet export, as the first day of the month.

    Avoids a regex because this runs on every row of the largest feed. The string comparison
    rejects year 0000 and any leading sign or whitespace that the cast would accept.
    """
    year_month = text.substr(1, 6).try_cast("int")
    is_valid_month = F.substr(text, F.lit(5)).isin(_MONTH_SUFFIXES) & (text >= "0001")
    return F.when(
        is_valid_month,
        F.make_date((year_month / 100).cast("int"), year_month % 100, F.lit(1)),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, requiring an offset so the session time zone has no effect."""
    with_seconds = F.regexp_replace(text, r"(?<=[T ][0-9]{2}:[0-9]{2})(?=[Z+-])", ":00")
    pattern = f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}"
    return F.when(
        matches_pattern(with_seconds, pattern), with_seconds.try_cast("timestamp")
    )


def pad_zip(code: Column) -> Column:
    """Left-pad a ZIP code with zeros. Unlike plain ``lpad``, longer codes are not truncated."""
    return F.when(F.length(code) >= ZIP_LENGTH, code).when(
        code != "", F.lpad(code, ZIP_LENGTH, "0")
    )


def zip_in_label(label: Column) -> Column:
    """The first run of five or more digits in a label like 'Zip Code: 01234'."""
    return F.regexp_substr(label, F.lit(f"[0-9]{{{ZIP_LENGTH},}}"))


def state_of(market_name: Column) -> Column:
    """Extract the state after the last ', ' in a name like 'town, st'; null if there is no ', '."""
    return F.when(
        market_name.contains(", "), F.trim(F.substring_index(market_name, ", ", -1))
    )
