"""Extraction, resolution and validation of report snapshot dates."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    expr,
    find_in_set,
    lit,
    lpad,
    nullifzero,
    quarter,
    regexp_extract,
    struct,
    substring,
    upper,
    when,
)

from musterbook.functions.text import WHITESPACE, clean_text

# Banner date pattern and accepted month abbreviations. A space in the pattern matches any run of whitespace.
BANNER_DATE_PATTERN = "Data As Of ([A-Za-z]+) ([0-9]{4})"
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_BANNER_REGEX = "(?i)" + BANNER_DATE_PATTERN.replace(" ", f"[{WHITESPACE}]+")


def date_literal(value: date) -> Column:
    """Return a date literal, built from a string to avoid time zone and legacy calendar shifts."""
    return expr(f"DATE'{value.isoformat()}'")


def utc_timestamp_literal(now: datetime | None = None) -> Column:
    """Return ``now`` as a TIMESTAMP_NTZ literal in UTC. Defaults to the current time."""
    now = now or datetime.now(UTC)
    naive = now.astimezone(UTC).replace(tzinfo=None) if now.tzinfo else now
    return expr(f"TIMESTAMP_NTZ'{naive.isoformat()}'")


def extract_banner_date(banner: Column | str) -> Column:
    """Extract the first day of the banner's month as an unvalidated YYYY-MM-DD string.

    Uses only the first pattern match and the first three letters of the month name.
    """
    month_name, year = (
        regexp_extract(banner, _BANNER_REGEX, group) for group in (1, 2)
    )
    month = nullifzero(
        find_in_set(upper(substring(month_name, 1, 3)), lit(",".join(MONTHS)))
    )
    return concat(year, lit("-"), lpad(month, 2, "0"), lit("-01"))


def _matches_iso_format(date_str: Column) -> Column:
    return date_str.rlike(rf"\A{ISO_DATE_PATTERN}\z")


def parse_iso_date(date_str: Column) -> Column:
    """Parse a strict YYYY-MM-DD string. Return null for other formats, invalid dates and year 0000."""
    return when(
        _matches_iso_format(date_str) & ~date_str.startswith("0000"),
        date_str.try_cast("date"),
    )


def get_date_error(date_str: Column) -> Column:
    """Return ``bad_format`` or ``bad_date`` if ``parse_iso_date`` rejects the string, or null if it is valid."""
    return when(~_matches_iso_format(date_str), "bad_format").when(
        parse_iso_date(date_str).isNull(), "bad_date"
    )


def report_date_from_banner(banner: Column | str) -> Column:
    """The month that a banner names: "Site list - Data As Of December 2025" gives 2025-12-01."""
    return parse_iso_date(extract_banner_date(banner))


def resolve_snapshot_date(
    banner_date: Column, requested_date: Column, today: Column
) -> Column:
    """Return ``struct(day, source)`` from the banner date, the requested date or today, in order of precedence.

    ``day`` is still a string. An invalid requested date does not fall back to today; it fails validation later.
    """
    requested_date = clean_text(requested_date)
    source = (
        when(banner_date.isNotNull(), "report_header")
        .when(requested_date.isNotNull(), "request")
        .otherwise("fallback_now")
    )
    date_str = coalesce(banner_date, requested_date, today.cast("string"))
    return struct(date_str.alias("day"), source.alias("source"))


def validate_snapshot_date(date_str: Column, today: Column) -> Column:
    """Validate a snapshot date string and return ``struct(date, error)``. Blank values default to today."""
    date_str = coalesce(clean_text(date_str), today.cast("string"))
    return struct(
        parse_iso_date(date_str).alias("date"), get_date_error(date_str).alias("error")
    )


def build_calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Build the time dimension attributes for a date. Month names are in English."""
    return {
        "month": F.month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "year": F.year(date_col),
    }


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)
