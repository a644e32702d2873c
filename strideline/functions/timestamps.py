"""Time and date column expressions that never depend on the session time zone.

Every instant is built from integer arithmetic on epoch seconds, so the same
input gives the same instant whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col_of

# Largest epoch second whose microsecond value fits in a 64-bit integer.
_MAX_EPOCH_SECONDS = 9_223_372_036_854

# yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction, optional zone.
DEVICE_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"
)
_LEADING_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})"

_SECONDS_PER_DAY = 86_400
_MICROS = 1_000_000


def epoch_seconds_to_ts(col: Column | str) -> Column:
    """Instant from whole seconds since 1970-01-01 UTC; never rescaled.

    Values in milliseconds by mistake stay far in the future instead of being
    guessed back; only values that cannot be represented at all give NULL.
    """
    c = col_of(col)
    return F.when(
        c.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(c)
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_SECONDS_PER_DAY * _MICROS)).cast("int"))


def leading_date(col: Column | str) -> Column:
    """The leading ``yyyy-MM-dd`` of a string as a date when it is a real day, else NULL."""
    c = col_of(col)
    head = F.regexp_extract(c, _LEADING_DATE_PATTERN, 1)
    year_ok = F.substring(head, 1, 4) != F.lit("0000")
    return F.when((head != F.lit("")) & year_ok, F.try_to_date(head, "yyyy-MM-dd"))


def parse_device_time(col: Column | str, source_zone: str = "UTC") -> Column:
    """Parse a device time string into an instant.

    Accepts ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
    fraction of a second and an optional zone ``Z`` or ``+-HH:mm``. A string
    without a zone is a wall time in ``source_zone``. Anything else, including
    impossible dates and times, gives NULL.

    One regular-expression test checks the shape; every part then sits at a
    fixed position (or at the end, for the zone), so the rest is substring
    arithmetic inside generated code; only the calendar check uses a date parser.
    """
    c = col_of(col)
    matched = c.rlike(DEVICE_TIME_PATTERN)
    days = F.unix_date(F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).cast("long")
    hour, minute, second = (F.substring(c, pos, 2).try_cast("int") for pos in (12, 15, 18))
    tail = F.substring(c, 20, F.length(c))
    has_zone_offset = (F.length(tail) >= 6) & F.substring(tail, -6, 1).isin("+", "-")
    zone = (
        F.when(tail.endswith(F.lit("Z")), F.lit("Z"))
        .when(has_zone_offset, F.substring(tail, -6, 6))
        .otherwise(F.lit(""))
    )
    fraction = F.when(
        F.substring(tail, 1, 1) == F.lit("."),
        F.substring(tail, 2, F.length(tail) - 1 - F.length(zone)),
    ).otherwise(F.lit(""))
    frac_micros = F.when(fraction == F.lit(""), F.lit(0).cast("long")).otherwise(
        F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("long")
    )
    offset_hours = F.substring(zone, 2, 2).try_cast("int")
    offset_minutes = F.substring(zone, 5, 2).try_cast("int")
    offset_sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        offset_sign * (offset_hours * 3600 + offset_minutes * 60)
    )
    clock_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    zone_ok = zone.isin("", "Z") | ((offset_hours <= 23) & (offset_minutes <= 59))
    wall_seconds = (
        days * _SECONDS_PER_DAY
        + hour.cast("long") * 3600
        + minute.cast("long") * 60
        + second.cast("long")
    )
    wall_micros = wall_seconds * _MICROS + frac_micros
    if source_zone.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        without_zone = F.timestamp_micros(wall_micros)
    else:
        without_zone = F.to_utc_timestamp(F.timestamp_micros(wall_micros), source_zone)
    with_zone = F.timestamp_micros((wall_seconds - offset_seconds) * _MICROS + frac_micros)
    year_ok = F.substring(c, 1, 4) != F.lit("0000")
    valid = matched & year_ok & days.isNotNull() & clock_ok & zone_ok
    return F.when(valid, F.when(zone == F.lit(""), without_zone).otherwise(with_zone))
