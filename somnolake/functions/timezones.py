"""IANA time-zone validation and local wall-clock conversion."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geographic areas of the IANA database; a region zone is 'Area/Location'.
_REGION_AREAS = (
    "Africa",
    "America",
    "Antarctica",
    "Arctic",
    "Asia",
    "Atlantic",
    "Australia",
    "Europe",
    "Indian",
    "Pacific",
)


def region_zone_names() -> list[str]:
    """Region zone names known to this Python's tz database, sorted.

    A static, bounded list (a few hundred names) that does not grow with the
    data, so it travels inside the plan as an IN-set literal.
    """
    return sorted(
        z for z in zoneinfo.available_timezones() if "/" in z and z.split("/", 1)[0] in _REGION_AREAS
    )


def is_valid_region_zone(zone: Column | str) -> Column:
    """True when the exact text (case-sensitive) is an IANA region zone; NULL for NULL."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return z.isin(region_zone_names())


def local_wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an instant in a zone, as TIMESTAMP_NTZ, daylight saving applied.

    NULL when the zone is NULL or not a valid region zone, so a bad zone never
    raises.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.when(is_valid_region_zone(z), F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(t)))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant as TIMESTAMP_NTZ, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
