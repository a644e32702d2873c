"""A tree of digests over the curated table, from days to months to the whole.

Two versions of the table differ exactly where their digests differ, so an auditor finds
what changed by comparing a few digests and then reads only the days concerned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date
from ..schemas import CURATED_COLUMNS

# Rows of a day are hashed in groups of about this many, so no task holds a whole busy day.
GROUP_ROWS = 100_000


def _stored(name: str) -> Column:
    """A column's value as text that doesn't depend on settings."""
    if name == "event_ts":
        return F.unix_micros(name).cast("string")
    if name == "birthDay_date":
        return F.unix_date(name).cast("string")
    return F.col(name).cast("string")


def row_digest() -> Column:
    """SHA-256 of all columns; each value comes after its length, and NULL has none."""
    parts = [
        F.coalesce(F.concat(F.octet_length(_stored(c)).cast("string"), F.lit(":"), _stored(c)), F.lit("-"))
        for c in CURATED_COLUMNS
    ]
    return F.sha2(F.concat_ws(",", *parts), 256)


def _digest_of(*parts: str) -> Column:
    """SHA-256 over the sorted parts of each member of a group."""
    members = F.array_sort(F.collect_list(F.concat_ws(":", *[F.col(p).cast("string") for p in parts])))
    return F.sha2(F.array_join(members, ","), 256)


def day_digests(curated: DataFrame) -> DataFrame:
    """One row per UTC day (``yyyy-MM-dd``) with its rows and digest.

    The digest covers its distinct rows and how often each occurs, in no order. They
    are dealt out by their digest to groups, as many as the day's number of distinct rows
    asks for.
    """
    day = F.date_format(utc_date("event_ts"), "yyyy-MM-dd").alias("day")
    # Digests are shuffled as bytes, half as long as their text.
    digests = curated.select(day, F.unhex(row_digest()).alias("row"))
    rows = digests.groupBy("day", "row").agg(F.count("*").alias("copies"))
    sizes = rows.groupBy("day").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"), F.sum("copies").alias("rows"))
    group = F.pmod(F.conv(F.hex(F.substring("row", 1, 4)), 16, 10).cast("long"), F.col("groups")).alias("group")
    dealt = rows.join(sizes, "day").select("day", "rows", group, "row", "copies")
    member = F.struct("row", "copies")
    listed = F.transform(F.array_sort(F.collect_list(member)), lambda m: F.concat(F.lower(F.hex(m.row)), F.lit(":"), m.copies.cast("string")))
    groups = dealt.groupBy("day", "rows", "group").agg(F.sha2(F.array_join(listed, ","), 256).alias("digest"))
    days = groups.groupBy("day", "rows").agg(_digest_of("group", "digest").alias("digest"))
    return days.select(F.col("day").alias("node"), "rows", "digest")


def audit_tree(days: DataFrame) -> DataFrame:
    """The days and the nodes above them: a month's digest covers its days', that of ``all`` the months'.

    ``all`` is there even without any day.
    """
    months = days.withColumn("month", F.expr("left(node, length(node) - 3)")).groupBy("month").agg(
        F.sum("rows").alias("rows"), _digest_of("node", "digest").alias("digest")
    )
    months = months.withColumnRenamed("month", "node")
    whole = months.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"), _digest_of("node", "digest").alias("digest"))
    return days.unionByName(months).unionByName(whole.withColumn("node", F.lit("all"))).select("node", "rows", "digest")
