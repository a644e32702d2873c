"""Walks: runs of curated readings without a long pause, the unit in which gait is compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def day_parts(curated: DataFrame, max_pause_seconds: int = 300) -> DataFrame:
    """The parts of walks that lie within one UTC day, one row each, with their distances counted.

    Readings are only ordered within an owner's day, so a busy account is spread over many
    tasks. Each part has its first and last instant, the number of distinct instants and the
    sum of their magnitudes, and the number of curated rows per distinct distance.
    """
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    points = curated.select(
        "email", F.floor(F.unix_seconds("event_ts") / _DAY).alias("day"), "event_ts", magnitude.alias("_magnitude"), "distanceFromObject"
    )
    in_day = Window.partitionBy("email", "day").orderBy("event_ts", F.col("_magnitude").asc_nulls_last())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("_before", F.lag("event_ts").over(in_day))
    pause = F.unix_seconds("event_ts") - F.unix_seconds("_before")
    begins = F.col("_before").isNull() | (pause > max_pause_seconds)
    points = points.withColumn("part_start", F.max(F.when(begins, F.col("event_ts"))).over(so_far))
    new_instant = F.col("_before").isNull() | (F.col("_before") != F.col("event_ts"))
    part = ["email", "day", "part_start"]
    counts = points.groupBy(*part, "distanceFromObject").agg(
        F.max("event_ts").alias("part_end"),
        F.count_if(new_instant).alias("readings"),
        F.sum(F.when(new_instant, F.col("_magnitude"))).alias("magnitudes"),
        F.count(F.lit(1)).alias("n"),
    )
    known = F.when(F.col("distanceFromObject").isNotNull(), F.struct(F.col("distanceFromObject").alias("distance"), "n"))
    return counts.groupBy(*part).agg(
        F.max("part_end").alias("part_end"),
        F.sum("readings").alias("readings"),
        F.sum("magnitudes").alias("magnitudes"),
        F.collect_list(known).alias("distances"),
    )


def _carried_over(parts: DataFrame, max_pause_seconds: int) -> DataFrame:
    """The first parts of days that go on with an earlier day's walk, with the start of that walk."""
    by_day = Window.partitionBy("email").orderBy("day")
    days = parts.groupBy("email", "day").agg(
        F.min("part_start").alias("part_start"), F.max("part_start").alias("_last_start"), F.max("part_end").alias("_end")
    )
    pause = F.unix_seconds("part_start") - F.unix_seconds(F.lag("_end").over(by_day))
    days = days.withColumn("_goes_on", F.coalesce(pause <= max_pause_seconds, F.lit(False)))
    begun = F.when(~F.col("_goes_on") | (F.col("_last_start") != F.col("part_start")), F.col("_last_start"))
    days = days.withColumn("_walk_start", F.max(begun).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    return days.filter("_goes_on").select("email", "part_start", "_walk_start")


def join_parts(parts: DataFrame, max_pause_seconds: int = 300) -> DataFrame:
    """One row per owner and walk out of ``day_parts``; see ``walk_sessions``."""
    walk = ["email", "walk_start"]
    walks = parts.join(_carried_over(parts, max_pause_seconds), ["email", "part_start"], "left")
    walks = walks.withColumn("walk_start", F.coalesce("_walk_start", "part_start")).groupBy(*walk).agg(
        F.max("part_end").alias("walk_end"),
        F.sum("readings").alias("readings"),
        (F.sum("magnitudes") / F.sum("readings")).alias("mean_magnitude"),
        F.flatten(F.collect_list("distances")).alias("distances"),
    )
    motion = [*walk, "walk_end", "readings", "mean_magnitude"]
    distances = walks.select(*motion, F.explode_outer("distances").alias("_of")).select(*motion, "_of.*")
    baseline = F.percentile("distance", 0.5, F.col("n")).over(Window.partitionBy(*walk))
    distances = distances.withColumn("baseline_distance", baseline)
    off = F.abs(F.col("distance") - F.col("baseline_distance"))
    return distances.groupBy(*motion, "baseline_distance").agg(F.percentile(off, 0.5, F.col("n")).alias("distance_spread")).select(
        *walk,
        "walk_end",
        (F.unix_seconds("walk_end") - F.unix_seconds("walk_start")).alias("duration_seconds"),
        "readings",
        "mean_magnitude",
        "baseline_distance",
        "distance_spread",
    )


def walk_sessions(curated: DataFrame, max_pause_seconds: int = 300) -> DataFrame:
    """One row per owner and walk, with its motion and distance.

    A new walk begins where more than ``max_pause_seconds`` have passed since the
    owner's previous instant. Motion counts each instant once. ``baseline_distance`` is
    the exact median distance over all curated rows of the walk and ``distance_spread``
    the exact median of the absolute differences from it. Both come from counts per
    distinct distance, so a walk may have any length.
    """
    return join_parts(day_parts(curated, max_pause_seconds), max_pause_seconds)
