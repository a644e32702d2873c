"""A JSON Lines hand-off after parsing: merged into the standing feeds, or traced line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CUSTOMERS_SCHEMA
from ..sources.landing import LINE_KEYS, malformed_lines, typed_feed
from .curation import with_pair_counts
from .validation import build_validation


def handed_off(parsed: DataFrame, feed: str, keep_keys: bool = False) -> DataFrame:
    """The typed rows of one feed, without its empty and malformed lines."""
    return typed_feed(parsed.filter(F.col("status") == F.lit("object")), feed, keep_keys)


def merge_customers(standing: DataFrame, new: DataFrame) -> DataFrame:
    """The registry after a hand-off, with ``added`` and ``updated`` marking what it changed.

    Per exact email the row with the latest ``lastUpdateDate`` stays (NULL is earliest).
    On a tie that is the standing row, then the first line of the hand-off. Handed-off
    customers without an email are left out; standing ones stay as they are.
    """
    names = CUSTOMERS_SCHEMA.fieldNames()
    nowhere = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
    both = standing.filter(F.col("email").isNotNull()).select(*names, F.lit(False).alias("new")).withColumns(nowhere)
    both = both.unionByName(new.filter(F.col("email").isNotNull()).select(*names, *LINE_KEYS, F.lit(True).alias("new")))
    latest_first = F.struct(
        F.col("lastUpdateDate").isNull().alias("undated"),
        F.bitwise_not("lastUpdateDate").alias("age"),
        "new",
        *LINE_KEYS,
        *[c for c in names if c != "email"],
    )
    merged = both.groupBy("email").agg(F.min(latest_first).alias("row"), F.bool_and("new").alias("added"))
    kept = merged.select(
        *[F.col("email") if c == "email" else F.col(f"row.{c}").alias(c) for c in names],
        "added",
        (F.col("row.new") & ~F.col("added")).alias("updated"),
    )
    without_email = standing.filter(F.col("email").isNull()).select(
        *names, F.lit(False).alias("added"), F.lit(False).alias("updated")
    )
    return kept.unionByName(without_email)


def not_merged(parsed: DataFrame) -> DataFrame:
    """Malformed lines and customers without an email, as stored, with the reason."""
    malformed = malformed_lines(parsed).withColumn("reason", F.lit("malformed"))
    customers = parsed.filter((F.col("feed") == F.lit("customers")) & (F.col("status") == F.lit("object")))
    nameless = handed_off(customers, "customers", keep_keys=True).filter(F.col("email").isNull()).select(*LINE_KEYS)
    lines = customers.join(nameless, list(LINE_KEYS), "left_semi").select("feed", *LINE_KEYS, "line")
    return malformed.unionByName(lines.withColumn("reason", F.lit("no_email")))


def reading_lineage(parsed: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """The fate of every phone-reading line and the number of curated rows made from it.

    ``fate`` is ``empty`` or ``malformed``, else the first validation rule that the
    reading fails, else ``curated`` or ``unmatched``.
    """
    keys = list(LINE_KEYS)
    v = build_validation(
        handed_off(parsed, "accelerometer", keep_keys=True), handed_off(parsed, "customers")
    )
    kept = with_pair_counts(v, handed_off(parsed, "step_trainer"), source_zone).filter(F.col("group_rows") > 0)
    kept = kept.select(*keys, F.col("reason").alias("_reason"), F.col("pairs").alias("_pairs"), F.lit(True).alias("_kept"))
    failed = v.events.filter(F.col("axis_reason").isNotNull()).select(*keys, "axis_reason")
    lines = parsed.filter(F.col("feed") == F.lit("accelerometer")).select(*keys, "status")
    fate = (
        F.when(F.col("status") != F.lit("object"), F.col("status"))
        .when(F.col("axis_reason").isNotNull(), F.col("axis_reason"))
        .when(F.col("_kept").isNull(), F.lit("duplicate"))
        .when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_pairs") > 0, F.lit("curated"))
        .otherwise(F.lit("unmatched"))
    )
    traced = lines.join(failed, keys, "left").join(kept, keys, "left").withColumn("fate", fate)
    curated_rows = F.when(F.col("fate") == F.lit("curated"), F.col("_pairs")).otherwise(F.lit(0))
    return traced.select(*keys, "fate", curated_rows.cast("long").alias("curated_rows"))
