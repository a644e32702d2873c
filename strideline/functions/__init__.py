"""Column expressions: time parsing, dates and strict JSON line parsing."""

from .timestamps import (
    epoch_seconds_to_ts,
    leading_date,
    parse_device_time,
    utc_date,
)

__all__ = ["epoch_seconds_to_ts", "leading_date", "parse_device_time", "utc_date"]
