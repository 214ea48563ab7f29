"""ISO-8601 parsing and time arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, then 'T' or one space, then HH:MM:SS with an optional
# fraction of up to six digits, then an optional 'Z' or +HH:MM / -HH:MM.  A
# date alone is midnight UTC.  \A and \z anchor the whole string (a trailing
# newline does not sneak through as it would with '$').
_ISO_TEXT = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into a UTC instant; any other text or NULL gives NULL.

    The offset is applied, text without one is read as UTC, and invalid
    calendar values (such as February 30) give NULL instead of an error, so a
    job never fails on device text even with ANSI mode on.
    """
    s = _col(text)
    # Once the text matches the pattern, its shape follows from its length and
    # last characters: 10 characters is a date alone; a trailing 'Z' or a
    # sign six characters from the end is an offset.
    has_offset = (F.substring(s, -1, 1) == F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    with_zone = (
        F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(has_offset, s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(_ISO_TEXT), F.try_to_timestamp(with_zone))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, fraction dropped."""
    return F.unix_seconds(_col(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(_col(d), "Mon"), 7)
