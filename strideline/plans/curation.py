"""Curation: align valid phone readings with device readings through the registry.

The phone feed is keyed by the owner's email and the device feed by serial;
the registry bridges them. The validation plan already carries the owner's
serial, name and birth date on each surviving reading, so the registry is
joined once per run, not twice. The device join is an equi-join on
(serialNumber, instant): both sides are hash-partitioned on the pair, so even
the busiest device is spread over many partitions by its instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_device_time, utc_date
from ..operators.align import among, keep_nearest, pairs_within
from ..operators.consent import normalize_customers
from ..operators.quality import axis_reason, with_event_ts
from ..schemas import AXES, CURATED_COLUMNS
from .validation import Validation, key_level, prepare_subjects

_MICROS = 1_000_000
_ZONE_STEP = 900  # seconds; time zones differ by whole quarter hours


def normalize_device_readings(step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Add ``sensor_ts``: the device time string read as an instant (see ``parse_device_time``)."""
    return step.withColumn("sensor_ts", parse_device_time("sensorReadingTime", source_zone))


def _readings(step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Device readings with a serial and their parsed instant (NULL when unreadable).

    Joins match the instant null-safely against phone instants that are never
    NULL, instead of filtering on it: a filter on the parsed instant would be
    inferred from the join and pushed, with the whole parse, below any
    redistribution of the input, into the scan's own tasks.
    """
    parsed = step if "sensor_ts" in step.columns else normalize_device_readings(step, source_zone)
    return parsed.filter(F.col("serialNumber").isNotNull()).select(
        F.col("serialNumber").alias("_serial"), "sensor_ts", "distanceFromObject"
    )


def align_exact(readings_with_subject: DataFrame, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Pair each phone reading with every device reading of its serial at the same instant.

    Repeated device rows repeat output rows; NULL distances are kept; NULL
    serials and instants never match. Returns the curated columns, unsorted.
    """
    dev = _readings(step, source_zone)
    left = readings_with_subject.filter(F.col("event_ts").isNotNull())
    cond = (left["serialNumber"] == dev["_serial"]) & left["event_ts"].eqNullSafe(dev["sensor_ts"])
    return left.join(dev, cond, "inner").select(*CURATED_COLUMNS)


def curated_readings(events: DataFrame, customers: DataFrame, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """The rows that ``align_exact`` gives for valid readings, where no counts of rejected ones are needed.

    The owner is joined to the device readings, which are narrower than the phone readings.
    Those are shuffled only once, by owner and instant, to find repeats and then partners.
    """
    owners = prepare_subjects(customers).filter("consent_ts IS NOT NULL AND serialNumber IS NOT NULL")
    dev = _readings(step, source_zone)
    # Coalesced, so that no filter on the parsed instant is inferred (see ``_readings``).
    consented = F.coalesce(dev["sensor_ts"] >= owners["consent_ts"], F.lit(False))
    owned = dev.join(owners, (dev["_serial"] == owners["serialNumber"]) & consented)
    owned = owned.withColumn("_instant", F.coalesce("sensor_ts", F.timestamp_seconds(F.lit(0))))
    passing = with_event_ts(events).withColumn("axis_reason", axis_reason()).filter("axis_reason IS NULL AND event_ts IS NOT NULL")
    kept = key_level(passing.drop("timestamp")).select("user", "event_ts", *AXES)
    return kept.join(owned, (kept["user"] == owned["email"]) & (kept["event_ts"] == owned["_instant"])).select(*CURATED_COLUMNS)


def of_consenting(events: DataFrame, customers: DataFrame) -> DataFrame:
    """The phone readings of consenting device owners, and of a few others.

    Only these can become curated rows, so large feeds need not shuffle the rest.
    """
    owners = prepare_subjects(customers).filter("consent_ts IS NOT NULL AND serialNumber IS NOT NULL")
    return among(events, ["user"], owners.select("email")).filter("_among").drop("_among")


def curate(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Curated table: valid readings aligned with device readings, sorted by serial and instant."""
    return align_exact(v.valid_with_subject(), step, source_zone).orderBy("serialNumber", "event_ts")


def resolve_device(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Each reading of a known owner with the owner's identity and device serial."""
    ev = events if "event_ts" in events.columns else with_event_ts(events)
    subjects = normalize_customers(customers).select(
        F.col("email").alias("_email"), "customerName", "birthDay_date", "serialNumber"
    )
    # The registry is hashed, so the readings of a busy account need no sort.
    joined = ev.join(subjects.hint("shuffle_hash"), ev["user"] == subjects["_email"], "inner")
    return joined.select(
        F.col("_email").alias("email"), "customerName", "birthDay_date", "serialNumber", "event_ts", "x", "y", "z"
    )


def align_readings(events: DataFrame, customers: DataFrame, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Unvalidated alignment: every reading of a known owner with device rows at the same instant."""
    return align_exact(resolve_device(events, customers), step, source_zone)


def _device_key_marks(step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Distinct (serial, instant) pairs that have at least one device reading."""
    dev = _readings(step, source_zone)
    return dev.select("_serial", "sensor_ts").distinct().withColumn("_has_reading", F.lit(True))


def with_pair_counts(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """The key-level frame of a validation with ``pairs``: the curated rows that each valid reading makes."""
    dev = _readings(step, source_zone).groupBy("_serial", "sensor_ts").agg(F.count(F.lit(1)).alias("_device_rows"))
    keyed = v.survivors
    cond = (keyed["serialNumber"] == dev["_serial"]) & keyed["event_ts"].eqNullSafe(dev["sensor_ts"])
    valid = (F.col("group_rows") > 0) & F.col("reason").isNull()
    pairs = F.when(valid, F.coalesce(F.col("_device_rows"), F.lit(0))).otherwise(F.lit(0))
    return keyed.join(dev, cond, "left").withColumn("pairs", pairs).drop("_serial", "sensor_ts", "_device_rows")


def with_match_flag(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Valid readings with ``matched``: some device reading of the serial at that instant."""
    valid = v.valid_with_subject()
    marks = _device_key_marks(step, source_zone)
    cond = (valid["serialNumber"] == marks["_serial"]) & valid["event_ts"].eqNullSafe(marks["sensor_ts"])
    joined = valid.join(marks, cond, "left")
    return joined.select(*[valid[c] for c in valid.columns], F.coalesce(F.col("_has_reading"), F.lit(False)).alias("matched"))


def unmatched_events(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Valid readings with no device reading at the same instant: the loss curation hides."""
    flagged = with_match_flag(v, step, source_zone)
    return flagged.filter(~F.col("matched")).select("user", "event_ts", "serialNumber")


def alignment_coverage_by_device(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Per serial (NULL serials as one group): valid, matched and unmatched readings."""
    flagged = with_match_flag(v, step, source_zone)
    agg = flagged.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("valid_events"), F.count_if(F.col("matched")).alias("matched_events")
    )
    return agg.select(
        "serialNumber",
        "valid_events",
        "matched_events",
        (F.col("valid_events") - F.col("matched_events")).alias("unmatched_events"),
        (F.col("matched_events") / F.col("valid_events")).cast("double").alias("match_rate"),
    )


def curated_stats_by_device(curated: DataFrame) -> DataFrame:
    """Per device: rows, time range, distinct owners and distance statistics."""
    return curated.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_ts").alias("min_ts"),
        F.max("event_ts").alias("max_ts"),
        F.count_distinct("email").alias("users"),
        F.avg("distanceFromObject").alias("avg_distance"),
        F.count_if(F.col("distanceFromObject").isNull()).alias("null_distance_rows"),
    )


def curated_daily_device_summary(curated: DataFrame) -> DataFrame:
    """Per device and UTC day: motion and distance features for analysis."""
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    return curated.groupBy("serialNumber", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("distanceFromObject").alias("avg_distance"),
        F.min("distanceFromObject").alias("min_distance"),
        F.max("distanceFromObject").alias("max_distance"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.avg("z").alias("mean_z"),
        F.avg(magnitude).alias("mean_magnitude"),
    )


def curated_table_stats(curated: DataFrame) -> DataFrame:
    """One row: curated rows, first and last instant and exact distinct devices."""
    return curated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_ts").alias("min_ts"),
        F.max("event_ts").alias("max_ts"),
        F.count_distinct("serialNumber").alias("devices"),
    )


def preview(table: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of any output or feed in a fixed order (NULLs first).

    Rows are ordered by device, instant, owner, distance and axes as far as the table has
    them, then by its other columns.
    """
    first = ["serialNumber", "event_ts", "email", "distanceFromObject", "x", "y", "z"]
    order = [c for c in first if c in table.columns] + [c for c in table.columns if c not in first]
    return table.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def first_rows(table: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns from left to right, NULLs last."""
    return table.orderBy(*[F.col(c).asc_nulls_last() for c in table.columns]).limit(n)


def nearest_readings(v: Validation, step: DataFrame, max_gap_seconds: int = 3, source_zone: str = "UTC") -> DataFrame:
    """Align each valid reading with its device's nearest reading within ``max_gap_seconds``.

    Candidates come from a bucketed range join on (serial, time bucket); the
    chosen instant is the nearest, the earlier on a tie, and every device row
    at that instant is kept.
    """
    valid = v.valid_with_subject()
    dev = _readings(step, source_zone)
    pairs = pairs_within(
        valid, dev, "serialNumber", "_serial", F.unix_micros("event_ts"), F.unix_micros("sensor_ts"),
        int(max_gap_seconds) * _MICROS,
    )
    return nearest_columns(keep_nearest(pairs, ["user", "event_ts"]))


def nearest_columns(chosen: DataFrame) -> DataFrame:
    """Curated columns of nearest pairs with the device instant and the gap in whole seconds."""
    return chosen.select(
        *CURATED_COLUMNS,
        "sensor_ts",
        F.floor(F.col("_gap_us") / _MICROS).cast("long").alias("gap_seconds"),
    )


def device_clock_offset(
    v: Validation,
    step: DataFrame,
    max_zone_hours: int = 14,
    max_skew_seconds: int = 10,
    source_zone: str = "UTC",
) -> DataFrame:
    """Estimate each device's clock offset against its owner's phone.

    Two stages, both aggregates over keyed joins:

    1. Zone: for every shift of whole quarter hours up to ``max_zone_hours`` (the
       steps in which time zones differ), count the quarter hours in which the
       owner's phone and the shifted device both have readings. Distinct
       (serial, quarter hour) pairs are joined within that range, and the
       shifts are counted as they are found. The shift with most coinciding
       quarter hours wins.
    2. Skew: after the zone shift, count for every gap of up to
       ``max_skew_seconds`` the phone readings with a device reading at that gap.
       The most common gap is the skew.

    Ties go to the smaller shift or gap, then to the device being slow.

    Returns one row per device with valid phone readings: the hour and second
    parts, the total offset in seconds, how many phone readings have a device
    reading at exactly that offset and at offset zero, and a status of
    ``aligned``, ``skewed``, ``wrong_zone`` or ``unmatched``.
    """
    valid = v.valid_with_subject().filter(F.col("serialNumber").isNotNull() & F.col("event_ts").isNotNull())
    phone = valid.select("serialNumber", F.unix_seconds("event_ts").alias("_sec"))
    dev = _readings(step, source_zone).select("_serial", F.unix_seconds("sensor_ts").alias("_dev_sec")).distinct()
    phone_slots = phone.select("serialNumber", F.floor(F.col("_sec") / _ZONE_STEP).alias("_slot")).distinct()
    dev_slots = dev.select("_serial", F.floor(F.col("_dev_sec") / _ZONE_STEP).alias("_dev_slot")).distinct()
    furthest = max_zone_hours * 3600 // _ZONE_STEP
    near = pairs_within(
        phone_slots, dev_slots, "serialNumber", "_serial", F.col("_slot"), F.col("_dev_slot"), furthest, gaps_per_bucket=2
    )
    hits = near.groupBy("serialNumber", F.col("_gap_us").alias("_shift")).agg(F.count(F.lit(1)).alias("_slots"))
    zone = hits.groupBy("serialNumber").agg(
        F.max_by("_shift", F.struct(F.col("_slots"), -F.abs(F.col("_shift")), -F.col("_shift"))).alias("_shift")
    )
    zone = zone.select("serialNumber", (F.col("_shift") * _ZONE_STEP).cast("long").alias("_zone_sec"))

    readings = phone.join(zone, "serialNumber", "left")
    shifted_us = (F.col("_sec") + F.coalesce(F.col("_zone_sec"), F.lit(0))) * _MICROS
    pairs = pairs_within(
        readings, dev, "serialNumber", "_serial", shifted_us, F.col("_dev_sec") * _MICROS, int(max_skew_seconds) * _MICROS
    )
    gaps = pairs.groupBy("serialNumber", F.floor(F.col("_gap_us") / _MICROS).alias("_gap")).agg(F.count(F.lit(1)).alias("_n"))
    skew = gaps.groupBy("serialNumber").agg(
        F.max_by("_gap", F.struct(F.col("_n"), -F.abs(F.col("_gap")), -F.col("_gap"))).alias("second_offset"),
        F.max("_n").alias("matched_readings"),
    )

    totals = with_match_flag(v, step, source_zone).filter(F.col("serialNumber").isNotNull()).groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("phone_readings"), F.count_if(F.col("matched")).alias("unshifted_matches")
    )
    out = totals.join(zone, "serialNumber", "left").join(skew, "serialNumber", "left")
    zone_sec = F.coalesce(F.col("_zone_sec"), F.lit(0))
    k = F.col("second_offset")
    status = (
        F.when(k.isNull(), F.lit("unmatched"))
        .when(zone_sec != 0, F.lit("wrong_zone"))
        .when(k != 0, F.lit("skewed"))
        .otherwise(F.lit("aligned"))
    )
    return out.select(
        "serialNumber",
        "phone_readings",
        F.when(k.isNotNull(), zone_sec / 3600).alias("hour_offset"),
        k.cast("int").alias("second_offset"),
        F.when(k.isNotNull(), zone_sec + k).alias("offset_seconds"),
        F.coalesce(F.col("matched_readings"), F.lit(0)).alias("matched_readings"),
        F.coalesce(F.col("unshifted_matches"), F.lit(0)).alias("unshifted_matches"),
        (F.coalesce(F.col("matched_readings"), F.lit(0)) / F.col("phone_readings")).alias("match_rate"),
        status.alias("status"),
    )


def skew_corrected_curation(v: Validation, step: DataFrame, source_zone: str = "UTC", **offset_options) -> DataFrame:
    """Curate after correcting each device's clock by its estimated offset.

    Devices that run a few seconds fast, or write local time in the wrong
    zone, lose most of their pairs in the exact alignment. Their offsets are
    estimated with ``device_clock_offset``; each device reading's instant is
    moved back by its device's offset and then aligned exactly, as in
    ``curate``. Devices without an estimate keep their instants. Returns the
    curated columns plus ``sensor_ts`` (as written by the device) and
    ``offset_seconds``, sorted by serial and instant.
    """
    offsets = device_clock_offset(v, step, source_zone=source_zone, **offset_options).select(
        F.col("serialNumber").alias("_offset_serial"), F.coalesce(F.col("offset_seconds"), F.lit(0)).alias("offset_seconds")
    )
    dev = _readings(step, source_zone)
    dev = dev.join(offsets, dev["_serial"] == offsets["_offset_serial"], "left").select(
        "_serial",
        F.col("sensor_ts").alias("_device_ts"),
        F.coalesce(F.col("offset_seconds"), F.lit(0)).alias("offset_seconds"),
        "distanceFromObject",
    )
    dev = dev.withColumn("_corrected_ts", F.timestamp_micros(F.unix_micros("_device_ts") - F.col("offset_seconds") * _MICROS))
    left = v.valid_with_subject().filter(F.col("event_ts").isNotNull())
    cond = (left["serialNumber"] == dev["_serial"]) & left["event_ts"].eqNullSafe(dev["_corrected_ts"])
    joined = left.join(dev, cond, "inner")
    return joined.select(
        *CURATED_COLUMNS, F.col("_device_ts").alias("sensor_ts"), "offset_seconds"
    ).orderBy("serialNumber", "event_ts")
