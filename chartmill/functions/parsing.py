"""Parse exported strings into typed values. Malformed input yields null regardless of ANSI mode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PADDED_DATE_PATTERN = r"(?s)\s*\d{4}(-\d\d?(-\d\d?([T ].*)?)?)?\s*"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_AMOUNT_PATTERN = r"-?\d{1,10}(\.\d\d?)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column | str) -> Column:
    """Parse a `YYYY`, `YYYY-M` or `YYYY-M-D` date, ignoring any trailing time and time zone."""
    return F.try_to_date(F.regexp_substr(text, F.lit(rf"\A{_PADDED_DATE_PATTERN}\z")))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with optional time and time zone (default UTC) into a timestamp."""
    text = F.trim(text)
    with_timezone = (
        F.when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(_is_full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return F.try_to_timestamp(with_timezone).cast("timestamp")


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal amount such as `-140.25`.

    Thousands separators, exponents and more than two decimal places yield null.
    """
    text = F.trim(text)
    return F.when(_is_full_match(text, _AMOUNT_PATTERN), text).cast("decimal(12,2)")


def age_at(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age on `as_of_date` in 365-day years, truncated toward zero; may be negative."""
    return (F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR).cast("int")


def start_of_day(day: dt.date) -> Column:
    """Return midnight UTC on `day`, regardless of the session time zone."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
