"""Customers behind phone user strings that match no email because of a typo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profiles import trimmed_lower


def _with_deletions(names: DataFrame, name: str) -> DataFrame:
    """Each name once for itself and once for each character left out of its comparable form.

    ``shared`` is a hash of what is left; texts that differ may share it.
    """
    text = trimmed_lower(name)
    places = F.sequence(F.lit(0), F.length(text))
    left_out = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))
    hashes = F.transform(left_out, lambda part: F.xxhash64(part))
    return names.withColumn("shared", F.explode(F.array_distinct(hashes)))


def email_typo_links(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Unknown users and the customer emails at most one inserted, deleted or replaced character away.

    Case and surrounding white space don't count. Two texts that close agree after leaving
    out at most one character of each, so only such pairs are compared. ``rows`` is the
    number of readings with that user string.
    """
    emails = customers.select("email").dropna().distinct()
    users = events.filter(F.col("user").isNotNull()).groupBy("user").agg(F.count("*").alias("rows"))
    unknown = users.join(emails, users["user"] == emails["email"], "left_anti")
    # Each name gives many rows, which size estimates don't know: without the hint they may be broadcast.
    pairs = _with_deletions(unknown, "user").join(_with_deletions(emails, "email").hint("merge"), "shared")
    edits = F.levenshtein(trimmed_lower("user"), trimmed_lower("email"))
    near = pairs.withColumn("edits", edits).filter(F.col("edits") <= 1)
    return near.select("user", "email", "edits", "rows").distinct()
