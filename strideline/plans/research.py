"""Curated readings without personal data, for release to researchers."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_seconds_to_ts, utc_date
from ..session import checkpointed

READING_COLUMNS = ("event_ts", "x", "y", "z", "distanceFromObject")


def pseudonym(value: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text column in hexadecimal: stable, and not computable without ``secret``.

    The secret travels inside the function, so that it is in no plan and no log.
    """

    @F.pandas_udf("string")
    def keyed_hash(values: pd.Series) -> pd.Series:
        known = {v: hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values.dropna().unique()}
        return values.map(known)

    return keyed_hash(F.col(value))


def without_personal_data(curated: DataFrame, secret: str) -> DataFrame:
    """One row per curated row: a pseudonym for the owner and the birth year only."""
    return curated.select(
        pseudonym("email", secret).alias("subject_id"), F.year("birthDay_date").alias("birth_year"), *READING_COLUMNS
    )


def _cuts(people: DataFrame, date: str, k: int) -> DataFrame:
    """Per group, the most even cut by ``date`` with at least k people on both sides."""
    counts = people.filter(F.col(date).isNotNull()).groupBy("group", date).agg(F.count("*").alias("n"))
    by_date = Window.partitionBy("group").orderBy(date)
    whole = Window.partitionBy("group")
    sides = counts.withColumns({"upto": F.sum("n").over(by_date), "all": F.sum("n").over(whole)})
    smaller = F.least("upto", F.col("all") - F.col("upto"))
    best = F.max(F.struct(smaller.alias("smaller"), F.lit(date).alias("by"), F.col(date).alias("last"))).alias("cut")
    return sides.filter(smaller >= k).groupBy("group").agg(best)


def anonymous_groups(people: DataFrame, k: int) -> DataFrame:
    """Put people in groups of at least k by their ``birth`` and ``registered`` dates.

    Starts with one group for people with a birth date and one for those without, and
    cuts every group in two, each time as evenly as one of the dates allows, until no
    group can be cut. Groups smaller than k are left out. Adds the groups' smallest and
    largest dates. A group's window holds one row per date, however many people it has.
    """
    people = checkpointed(people.withColumn("group", F.when(F.col("birth").isNull(), "0").otherwise("1")))
    while True:
        cuts = _cuts(people, "birth", k).unionByName(_cuts(people, "registered", k))
        cuts = checkpointed(cuts.groupBy("group").agg(F.max("cut").alias("cut")))
        if cuts.isEmpty():
            break
        date = F.when(F.col("cut.by") == "birth", F.col("birth")).otherwise(F.col("registered"))
        side = F.when(F.col("cut").isNull(), "").when(date <= F.col("cut.last"), "0").otherwise("1")
        people = people.join(cuts, "group", "left").withColumn("group", F.concat("group", side)).drop("cut")
        people = checkpointed(people)
    ranges = people.groupBy("group").agg(
        F.count("*").alias("n"),
        F.min("birth").alias("birth_from"),
        F.max("birth").alias("birth_to"),
        F.min("registered").alias("registered_from"),
        F.max("registered").alias("registered_to"),
    )
    return people.join(ranges.filter(F.col("n") >= k), "group").drop("group", "n", "birth", "registered")


def k_anonymous(curated: DataFrame, customers: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row per curated row of people who share their dates' ranges with at least k - 1 others."""
    registered = customers.select(
        F.col("email").alias("_email"), utc_date(epoch_seconds_to_ts("registrationDate")).alias("registered")
    )
    people = curated.select("email", F.col("birthDay_date").alias("birth")).distinct()
    people = people.join(registered, people["email"] == registered["_email"], "left").drop("_email")
    ranges = ["birth_from", "birth_to", "registered_from", "registered_to"]
    return curated.join(anonymous_groups(people, k), "email").select(
        pseudonym("email", secret).alias("subject_id"), *ranges, *READING_COLUMNS
    )
