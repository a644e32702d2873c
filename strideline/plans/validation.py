"""Validation of phone readings: tag every reading once with the first rule it fails.

Rule order (a reading is charged to the first rule it fails):

1. ``null_axis``      x, y or z is NULL
2. ``out_of_range``   an axis outside [min_g, max_g] (inclusive), NaN or infinite
3. ``duplicate``      another reading passing 1-2 shares (user, event_ts) and has a
                      smaller (x, y, z); NULL keys are equal
4. ``no_consent``     no customer email equals the user exactly, or that customer
                      never consented
5. ``null_event_ts``  the reading has no instant
6. ``pre_consent``    the reading precedes its owner's consent

Plan shape. One scan and one aggregate per (user, event_ts): the aggregate
counts the key's readings failing each axis rule and passing them, and keeps
the smallest passing payload as the survivor. Spark combines it on the map
side, so neither a hot account nor a burst of re-uploaded copies (nor the one
key that all unreadable rows share) is ever gathered into one task. The
registry is joined to that key-level frame, one row per key rather than per
reading, and its device and identity columns ride along for curation. Every
counter is a function of the key, so each summary -- overall, per user, per
day -- is a single aggregate over the key-level frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date
from ..operators.consent import consent_reason, normalize_customers
from ..operators.quality import axis_reason, with_event_ts
from ..schemas import DEFAULT_MAX_G, DEFAULT_MIN_G, REJECT_REASONS

EVENT_COLUMNS = ("user", "timestamp", "x", "y", "z", "event_ts")
SUBJECT_COLUMNS = ("email", "customerName", "birthDay_date", "serialNumber")
COUNTER_COLUMNS = tuple(f"{r}_rows" for r in REJECT_REASONS)
ROW_ID = "_row_id"


@dataclass(frozen=True)
class Validation:
    """The tagged pieces of one validation plan (all lazy).

    ``events``    every input reading with ``event_ts`` and ``axis_reason``
    ``survivors`` one row per (user, event_ts): ``null_axis_rows``,
                  ``out_of_range_rows``, ``group_rows`` (readings passing the
                  axis rules), the surviving payload when ``group_rows > 0``,
                  the owner's registry columns, ``consent_ts`` and ``reason``
                  (the consent rule the survivor fails; NULL when valid or
                  when the key has no survivor)
    """

    events: DataFrame
    survivors: DataFrame
    event_columns: tuple[str, ...]

    def kept(self) -> DataFrame:
        """Keys with a survivor."""
        return self.survivors.filter(F.col("group_rows") > 0)

    def valid(self) -> DataFrame:
        """Valid readings: input columns and ``event_ts``, one row per (user, event_ts)."""
        return self.kept().filter(F.col("reason").isNull()).select(*self.event_columns)

    def valid_with_subject(self) -> DataFrame:
        """Valid readings with the owner's registry columns, ready for device alignment."""
        return self.kept().filter(F.col("reason").isNull()).select(
            *self.event_columns, *[c for c in SUBJECT_COLUMNS if c not in self.event_columns]
        )


def prepare_subjects(customers: DataFrame) -> DataFrame:
    """Registry columns the validation and curation joins need, keyed by ``email``."""
    parsed = customers if "consent_ts" in customers.columns else normalize_customers(customers)
    return parsed.select(*SUBJECT_COLUMNS, "consent_ts")


def key_level(
    events: DataFrame,
    keys: Sequence[str] = ("user", "event_ts"),
    order: Sequence[str] = ("user", "event_ts", "x", "y", "z"),
) -> DataFrame:
    """Per key: axis-rule tallies, passing readings and the smallest passing payload.

    ``events`` carries ``axis_reason``. Ties on ``order`` are broken by the
    remaining columns, so the survivor does not depend on input order.
    """
    rest = [c for c in events.columns if c not in keys and c not in order and c != "axis_reason"]
    fields = [*(c for c in order if c not in keys), *rest]
    passing = F.col("axis_reason").isNull()
    keyed = events.groupBy(*keys).agg(
        F.min(F.when(passing, F.struct(*[F.col(c) for c in fields]))).alias("_survivor"),
        F.count_if(passing).alias("group_rows"),
        F.count_if(F.col("axis_reason") == F.lit("null_axis")).alias("null_axis_rows"),
        F.count_if(F.col("axis_reason") == F.lit("out_of_range")).alias("out_of_range_rows"),
    )
    return keyed.select(
        *keys, *[F.col(f"_survivor.{c}").alias(c) for c in fields], "group_rows", "null_axis_rows", "out_of_range_rows"
    )


def build_validation(
    events: DataFrame,
    customers: DataFrame,
    min_g: float = DEFAULT_MIN_G,
    max_g: float = DEFAULT_MAX_G,
    keys: Sequence[str] = ("user", "event_ts"),
    row_id: str | None = None,
) -> Validation:
    """Tag readings with the validation rules (see module docstring).

    ``events`` holds at least ``user``, ``timestamp``, ``x``, ``y``, ``z``;
    extra columns ride along. ``row_id`` names a column that is unique per
    reading; when given, survivors carry it so row-level tags can be joined
    back exactly.
    """
    ev = events if "event_ts" in events.columns else with_event_ts(events)
    event_columns = tuple(c for c in ev.columns if c != row_id)
    ev = ev.withColumn("axis_reason", axis_reason(min_g, max_g))
    keyed = key_level(ev, keys=keys)
    subjects = prepare_subjects(customers).withColumnRenamed("email", "_email")
    gated = keyed.join(subjects, keyed["user"] == subjects["_email"], "left")
    gated = gated.withColumn("email", F.col("_email")).drop("_email").withColumn(
        "reason", F.when(F.col("group_rows") > 0, consent_reason(F.col("event_ts"), F.col("consent_ts")))
    )
    return Validation(events=ev, survivors=gated, event_columns=event_columns)


def validate_events(
    events: DataFrame,
    customers: DataFrame,
    min_g: float = DEFAULT_MIN_G,
    max_g: float = DEFAULT_MAX_G,
    keys: Sequence[str] = ("user", "event_ts"),
) -> DataFrame:
    """Valid readings: complete, in range, one per ``keys``, at or after consent."""
    return build_validation(events, customers, min_g, max_g, keys).valid()


def tag_reject_reasons(
    events: DataFrame,
    customers: DataFrame,
    min_g: float = DEFAULT_MIN_G,
    max_g: float = DEFAULT_MAX_G,
    row_id: str | None = None,
) -> DataFrame:
    """Every input reading with ``event_ts`` and ``reject_reason`` (NULL when valid).

    Among identical copies exactly one can survive; which one is decided by a
    per-row id. Without ``row_id`` the id is assigned right after the input is
    read, which is stable when the input is a file scan (the same files give
    the same splits and order on every evaluation and task retry).
    """
    rid = row_id or ROW_ID
    base = events if row_id else events.withColumn(ROW_ID, F.monotonically_increasing_id())
    v = build_validation(base, customers, min_g, max_g, row_id=rid)
    kept = v.kept().select(F.col(rid).alias("_kept_id"), F.col("reason").alias("_kept_reason"))
    joined = v.events.join(kept, v.events[rid] == kept["_kept_id"], "left")
    reject = (
        F.when(F.col("axis_reason").isNotNull(), F.col("axis_reason"))
        .when(F.col("_kept_id").isNull(), F.lit("duplicate"))
        .otherwise(F.col("_kept_reason"))
    )
    out_cols = [c for c in v.event_columns]
    if row_id:
        out_cols = [rid, *out_cols]
    return joined.select(*out_cols, reject.alias("reject_reason"))


def counter_aggs() -> list[Column]:
    """Totals over the key-level frame: input rows, rows per reason and valid rows."""
    has = F.col("group_rows") > 0
    reason = F.col("reason")
    # A survivor can itself repeat a reading that was validated earlier.
    repeated = reason.eqNullSafe(F.lit("duplicate"))
    total = F.col("null_axis_rows") + F.col("out_of_range_rows") + F.col("group_rows")
    aggs = [
        F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("null_axis_rows"), F.lit(0)).cast("long").alias("null_axis_rows"),
        F.coalesce(F.sum("out_of_range_rows"), F.lit(0)).cast("long").alias("out_of_range_rows"),
        F.coalesce(F.sum(F.greatest(F.col("group_rows") - F.when(repeated, 0).otherwise(1), F.lit(0))), F.lit(0))
        .cast("long").alias("duplicate_rows"),
    ]
    for r in REJECT_REASONS[3:]:
        aggs.append(F.count_if(has & (reason == F.lit(r))).alias(f"{r}_rows"))
    aggs.append(F.count_if(has & reason.isNull()).alias("valid_rows"))
    return aggs


def counters(v: Validation, dims: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Per-dimension totals, the six reason counters and valid rows.

    Dimensions must be functions of the key (user, event_ts).
    """
    if dims:
        return v.survivors.groupBy(*[c.alias(name) for name, c in dims]).agg(*counter_aggs())
    return v.survivors.agg(*counter_aggs())


def validation_summary(v: Validation) -> DataFrame:
    """One row: total_rows, dropped_rows and the six reason counters."""
    return select_summary(counters(v))


def select_summary(counts: DataFrame) -> DataFrame:
    """The summary's columns out of ``counters``."""
    return counts.select(
        "total_rows", (F.col("total_rows") - F.col("valid_rows")).alias("dropped_rows"), *COUNTER_COLUMNS
    )


def rule_counts(v: Validation) -> DataFrame:
    """Exactly seven rows (the six reasons and ``valid``) with their row counts."""
    c = counters(v)
    names = [*REJECT_REASONS, "valid"]
    pairs = ", ".join(f"'{n}', {n}_rows" for n in names)
    return c.selectExpr(f"stack({len(names)}, {pairs}) as (reason, rows)")


def daily_validation_counts(v: Validation) -> DataFrame:
    """Counters per UTC date of the reading instant (NULL instants form one row)."""
    return counters(v, [("event_date", utc_date("event_ts"))])


def rejects_by_user(v: Validation) -> DataFrame:
    """Counters per exact user string (NULL users form one row)."""
    return counters(v, [("user", F.col("user"))])


def pre_consent_loss_by_customer(v: Validation, customers: DataFrame) -> DataFrame:
    """Per consenting customer: readings lost to ``pre_consent`` against readings kept."""
    per_user = (
        v.kept().filter(F.col("reason").isNull() | (F.col("reason") == F.lit("pre_consent")))
        .groupBy("user")
        .agg(
            F.count_if(F.col("reason") == F.lit("pre_consent")).alias("_pre"),
            F.count_if(F.col("reason").isNull()).alias("_valid"),
        )
    )
    consenting = prepare_subjects(customers).filter(F.col("consent_ts").isNotNull()).select("email", "consent_ts")
    joined = consenting.join(per_user, consenting["email"] == per_user["user"], "left")
    return joined.select(
        "email",
        "consent_ts",
        F.coalesce(F.col("_pre"), F.lit(0)).cast("long").alias("pre_consent_rows"),
        F.coalesce(F.col("_valid"), F.lit(0)).cast("long").alias("valid_rows"),
    )
