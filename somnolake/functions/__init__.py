"""Column-level functions: every one returns a native Spark ``Column``."""

from somnolake.functions.clinical import event_count, event_rate, round_half_up, severity_band
from somnolake.functions.hashing import salted_hash
from somnolake.functions.timestamps import (
    epoch_seconds,
    hours_between,
    parse_iso_timestamp,
    utc_date,
    week_start,
)
from somnolake.functions.timezones import is_valid_region_zone, local_wall_clock

__all__ = [
    "epoch_seconds",
    "event_count",
    "event_rate",
    "hours_between",
    "is_valid_region_zone",
    "local_wall_clock",
    "parse_iso_timestamp",
    "round_half_up",
    "salted_hash",
    "severity_band",
    "utc_date",
    "week_start",
]
