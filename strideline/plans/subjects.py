"""Which hand-off files hold data about which person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .handoff import handed_off
from .profiles import trimmed_lower


def subject(name: str) -> Column:
    """The person that an email or user string names; NULL for an empty one."""
    return F.nullif(trimmed_lower(name), F.lit("")).alias("subject")


def subject_file_index(parsed: DataFrame) -> DataFrame:
    """One row per subject and file with the number of lines that belong to the subject.

    Customer and phone lines belong to the person they name. A device line belongs to
    everybody who is registered with its serial, in any file. Malformed lines belong to
    nobody.
    """
    customers = handed_off(parsed, "customers", keep_keys=True).select(subject("email"), "file_name", "serialNumber")
    phone = handed_off(parsed, "accelerometer", keep_keys=True).select(subject("user"), "file_name")
    named = customers.select("subject", "file_name").union(phone).dropna()
    own = named.groupBy("subject", "file_name").agg(F.count("*").alias("lines"))
    # Counted per device and file first, so a busy device joins as few rows.
    device = handed_off(parsed, "step_trainer", keep_keys=True).groupBy("serialNumber", "file_name").agg(F.count("*").alias("lines"))
    owners = customers.select("subject", "serialNumber").dropna().distinct()
    through_device = device.join(owners, "serialNumber").select("subject", "file_name", "lines")
    return own.unionByName(through_device).groupBy("subject", "file_name").agg(F.sum("lines").alias("lines"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index so that one subject is found in one file, by its value range and Bloom filter."""
    ordered = index.repartitionByRange("subject").sortWithinPartitions("subject", "file_name")
    ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#subject", "true").parquet(path)


def files_of(index: DataFrame, email: str) -> DataFrame:
    """The files that hold lines of one person, in any spelling of case and outer white space."""
    return index.filter(F.col("subject") == F.lit(email.strip().lower()))
