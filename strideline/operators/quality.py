"""Row-quality rules for phone readings: completeness, range and repeats.

Rules are column expressions so that a whole rule chain is evaluated in one
pass inside whole-stage code generation. Repeats are resolved with an
aggregate rather than a window: ``min(struct(...))`` per key is combined on the
map side before the shuffle, so a key (or a burst of re-uploaded copies) that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_seconds_to_ts
from ..schemas import AXES, DEFAULT_MAX_G, DEFAULT_MIN_G


def with_event_ts(events: DataFrame, source: str = "timestamp", target: str = "event_ts") -> DataFrame:
    """Add the reading instant from epoch seconds (``normalize_phone_events``)."""
    return events.withColumn(target, epoch_seconds_to_ts(source))


def any_axis_null(axes: Sequence[str] = AXES) -> Column:
    cond = F.lit(False)
    for a in axes:
        cond = cond | F.col(a).isNull()
    return cond


def all_axes_in_range(min_g: float = DEFAULT_MIN_G, max_g: float = DEFAULT_MAX_G, axes: Sequence[str] = AXES) -> Column:
    """True when every axis lies in [min_g, max_g]; NULL, NaN and infinities fail.

    NaN sorts above every number in Spark, so ``NaN <= max_g`` is false.
    """
    cond = F.lit(True)
    for a in axes:
        cond = cond & F.coalesce((F.col(a) >= F.lit(min_g)) & (F.col(a) <= F.lit(max_g)), F.lit(False))
    return cond


def axis_reason(min_g: float = DEFAULT_MIN_G, max_g: float = DEFAULT_MAX_G, axes: Sequence[str] = AXES) -> Column:
    """``null_axis`` or ``out_of_range`` for the first axis rule a row fails, else NULL."""
    return F.when(any_axis_null(axes), F.lit("null_axis")).when(
        ~all_axes_in_range(min_g, max_g, axes), F.lit("out_of_range")
    )


def require_not_null(events: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Keep rows whose axes are all present. NaN counts as present."""
    return events.filter(~any_axis_null(axes))


def require_in_range(
    events: DataFrame,
    min_g: float = DEFAULT_MIN_G,
    max_g: float = DEFAULT_MAX_G,
    axes: Sequence[str] = AXES,
) -> DataFrame:
    """Keep rows whose axes all lie within the inclusive bounds; never repairs values."""
    return events.filter(all_axes_in_range(min_g, max_g, axes))


def key_survivors(
    events: DataFrame,
    keys: Sequence[str] = ("user", "event_ts"),
    order: Sequence[str] = AXES,
    size_col: str = "group_rows",
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values, plus the group size.

    Ties on ``order`` are broken by the remaining columns, ascending, so the
    survivor is a function of the rows alone and not of input order or
    partitioning. NULL keys group together; within ``order`` NULL sorts first
    and NaN last. The aggregate is partially evaluated before the shuffle.
    """
    rest = [c for c in events.columns if c not in keys and c not in order]
    fields = [*order, *rest]
    return events.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in fields])).alias("_survivor"),
        F.count(F.lit(1)).alias(size_col),
    ).select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in fields], size_col)


def dedupe_events(
    events: DataFrame,
    keys: Sequence[str] = ("user", "event_ts"),
    order: Sequence[str] = AXES,
) -> DataFrame:
    """Keep one row per key, the one with the smallest ``order`` values."""
    survivors = key_survivors(events, keys, order, size_col="_group_rows")
    return survivors.select(*events.columns)


def duplicate_event_groups(events: DataFrame, keys: Sequence[str] = ("user", "timestamp"), payload: Sequence[str] = AXES) -> DataFrame:
    """Keys that occur more than once, with their size and number of distinct payloads.

    Copies are first collapsed per (key, payload) so that a burst of identical
    re-uploads is combined on the map side.
    """
    per_payload = events.groupBy(*keys, *payload).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_payload.groupBy(*keys)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("payloads"))
        .filter(F.col("rows") > 1)
    )
