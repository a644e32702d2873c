"""Data-quality profiles of the raw feeds, run before or beside curation.

Each profile is one or two aggregates. Where a profile counts distinct values
inside a group, rows are first collapsed per (group, value) so that repeated
copies are combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_seconds_to_ts, leading_date
from .curation import normalize_device_readings


def customers_without_consent(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Customers who never consented, with how many readings (any quality) they sent."""
    per_user = events.filter(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("_rows"))
    never = customers.filter(F.col("shareWithResearchAsOfDate").isNull()).select(
        "email", "customerName", epoch_seconds_to_ts("registrationDate").alias("registration_ts")
    )
    joined = never.join(per_user, never["email"] == per_user["user"], "left")
    return joined.select(
        "email", "customerName", "registration_ts", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("event_rows")
    )


def trimmed_lower(col: str) -> F.Column:
    """Text for loose comparison: without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def unknown_user_counts(events: DataFrame, customers: DataFrame) -> DataFrame:
    """User strings matching no email exactly, and whether trimming and lower-casing would match."""
    per_user = events.groupBy("user").agg(F.count(F.lit(1)).alias("rows"))
    emails = customers.filter(F.col("email").isNotNull()).select(F.col("email").alias("_email"))
    unknown = per_user.join(emails, per_user["user"] == emails["_email"], "left_anti")
    loose = customers.filter(F.col("email").isNotNull()).select(trimmed_lower("email").alias("_loose")).distinct()
    flagged = unknown.join(loose, trimmed_lower("user") == loose["_loose"], "left")
    return flagged.select(
        "user", "rows", (F.col("user").isNotNull() & F.col("_loose").isNotNull()).alias("loose_match")
    )


def shared_serial_numbers(customers: DataFrame) -> DataFrame:
    """Serials registered to more than one customer, with those customers' emails."""
    return (
        customers.filter(F.col("serialNumber").isNotNull())
        .groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("email")).alias("emails"))
        .filter(F.col("customers") > 1)
    )


def device_reading_duplicates(step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Device instants with more than one reading, and how many distinct distances they carry."""
    parsed = normalize_device_readings(step, source_zone).filter(F.col("sensor_ts").isNotNull())
    per_value = parsed.groupBy("serialNumber", "sensor_ts", "distanceFromObject").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("serialNumber", "sensor_ts")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distances"))
        .filter(F.col("rows") > 1)
    )


def device_time_parse_failures(step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Device time strings that cannot be read as an instant, per device and string."""
    parsed = normalize_device_readings(step, source_zone)
    return (
        parsed.filter(F.col("sensor_ts").isNull())
        .groupBy("serialNumber", "sensorReadingTime")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def birthdate_parse_failures(customers: DataFrame) -> DataFrame:
    """Customers whose birth date text is present but is not a real ``yyyy-MM-dd`` day."""
    return customers.filter(F.col("birthDay").isNotNull() & leading_date("birthDay").isNull()).select(
        "email", "birthDay"
    )
