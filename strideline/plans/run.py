"""The full curation run: validate, align, write three outputs, report metrics.

Plan of one run:

1. Check that customer emails are unique (one aggregate, stops early).
2. Write ``customers_parsed``.
3. Build the key-level validation (dedupe aggregate + registry join) once and
   write it as a working table, so every later output reads the same
   duplicate survivors and nothing upstream is evaluated twice.
4. Write ``accelerometer_validated`` and the sorted ``curated`` table from it.
5. Return the run metrics as a one-row DataFrame; written-row counts are
   observed during the writes, so no output is read back to count it.

Outputs are written with ``overwrite``: a rerun after a failure replaces
them instead of appending.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.consent import assert_unique_emails, consent_reason, normalize_customers
from ..schemas import DEFAULT_MAX_G, DEFAULT_MIN_G, REJECT_REASONS
from ..sources.tables import read_parquet, write_parquet
from ..operators.quality import axis_reason, with_event_ts
from .curation import align_exact, normalize_device_readings, with_pair_counts
from .validation import COUNTER_COLUMNS, Validation, build_validation, counter_aggs, counters, prepare_subjects

METRIC_COLUMNS = ("customers", "accelerometer_raw", "accelerometer_validated", "curated", "accelerometer_dropped")


def normalize_feeds(
    customers: DataFrame, events: DataFrame, step: DataFrame, source_zone: str = "UTC"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds with their parsed dates and instants (lazy projections only)."""
    return (
        normalize_customers(customers),
        with_event_ts(events),
        normalize_device_readings(step, source_zone),
    )


def run_counts(v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """One row: the validation counters and ``curated``, from one pass over the key-level frame."""
    pairs = F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("curated")
    return with_pair_counts(v, step, source_zone).agg(*counter_aggs(), pairs)


def run_metrics(customers: DataFrame, v: Validation, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Headline counts of a run without writing its outputs."""
    zero = F.lit(0).cast("long")
    counts = run_counts(v, step, source_zone).select(zero.alias("customers"), "total_rows", "valid_rows", "curated")
    registry = customers.agg(F.count(F.lit(1)).alias("customers")).select(
        "customers", *[zero.alias(c) for c in ("total_rows", "valid_rows", "curated")]
    )
    sums = registry.unionByName(counts).agg(*[F.sum(c).alias(c) for c in counts.columns])
    return sums.select(
        "customers",
        F.col("total_rows").alias("accelerometer_raw"),
        F.col("valid_rows").alias("accelerometer_validated"),
        "curated",
        (F.col("total_rows") - F.col("valid_rows")).alias("accelerometer_dropped"),
    )


@dataclass(frozen=True)
class RunSetting:
    """Axis bounds and dedupe keys of a run, under a name."""

    setting: str
    min_g: float = DEFAULT_MIN_G
    max_g: float = DEFAULT_MAX_G
    keys: tuple[str, ...] = ("user", "event_ts")


RUN_SETTINGS = (
    RunSetting("standard"),
    RunSetting("exact_repeats", keys=("user", "event_ts", "x", "y", "z")),
    RunSetting("wide_range", -16.0, 16.0),
)


def compare_run_settings(
    customers: DataFrame,
    events: DataFrame,
    step: DataFrame,
    settings: Sequence[RunSetting] = RUN_SETTINGS,
    source_zone: str = "UTC",
) -> DataFrame:
    """One row per setting with the counts that a full run under it would give.

    Settings whose keys include user and instant are counted together, so the readings are
    shuffled once for all of them. Others choose survivors of their own and are run apart.
    """
    together = [s for s in settings if {"user", "event_ts"} <= set(s.keys)]
    parts = [_counts_together(customers, events, step, together, source_zone)] if together else []
    for s in settings:
        if s not in together:
            counts = run_counts(build_validation(events, customers, s.min_g, s.max_g, s.keys), step, source_zone)
            parts.append(counts.select(F.lit(s.setting).alias("setting"), *counts.columns))
    return reduce(DataFrame.unionByName, parts).select(
        "setting",
        "total_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("dropped_rows"),
        *COUNTER_COLUMNS,
        F.col("valid_rows").alias("accelerometer_validated"),
        "curated",
    )


def _counts_together(
    customers: DataFrame, events: DataFrame, step: DataFrame, settings: Sequence[RunSetting], source_zone: str
) -> DataFrame:
    """``run_counts`` for each setting, from one frame with a row per user and instant.

    The consent rules and the device readings depend on user and instant only. So each
    setting just needs the number of survivors there: the different values of its other keys.
    """
    found = with_event_ts(events).withColumn("_null_axis", axis_reason().eqNullSafe(F.lit("null_axis")))
    bounds = sorted({(s.min_g, s.max_g) for s in settings})
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if("_null_axis").alias("null_axis")]
    for i, pair in enumerate(bounds):
        found = found.withColumn(f"_passing{i}", axis_reason(*pair).isNull())
        aggs.append(F.count_if(f"_passing{i}").alias(f"group{i}"))
    for i, s in enumerate(settings):
        others = [k for k in s.keys if k not in ("user", "event_ts")]
        if others:
            passing = F.col(f"_passing{bounds.index((s.min_g, s.max_g))}")
            aggs.append(F.count_distinct(F.when(passing, F.struct(*others))).alias(f"kept{i}"))
    keyed = found.groupBy("user", "event_ts").agg(*aggs)
    subjects = prepare_subjects(customers).select("email", "serialNumber", "consent_ts")
    gated = keyed.join(subjects, keyed["user"] == subjects["email"], "left").withColumn(
        "reason", consent_reason(F.col("event_ts"), F.col("consent_ts"))
    )
    # Whether a reading is there at all differs between settings, so pairs are counted for all instants.
    every = Validation(events=found, survivors=gated.withColumn("group_rows", F.lit(1)), event_columns=())
    paired = with_pair_counts(every, step, source_zone)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    rows = []
    for i, s in enumerate(settings):
        group, reason = F.col(f"group{bounds.index((s.min_g, s.max_g))}"), F.col("reason")
        kept = F.col(f"kept{i}") if f"kept{i}" in keyed.columns else F.least(group, F.lit(1))
        counts = {
            "total_rows": total(F.col("n")),
            "null_axis_rows": total(F.col("null_axis")),
            "out_of_range_rows": total(F.col("n") - F.col("null_axis") - group),
            "duplicate_rows": total(group - kept),
            **{f"{r}_rows": total(F.when(reason == F.lit(r), kept)) for r in REJECT_REASONS[3:]},
            "valid_rows": total(F.when(reason.isNull(), kept)),
            "curated": total(kept * F.col("pairs")),
        }
        rows.append(F.struct(F.lit(s.setting).alias("setting"), *[c.alias(name) for name, c in counts.items()]))
    return paired.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def run_sensor_curation(
    spark: SparkSession,
    customers: DataFrame,
    events: DataFrame,
    step: DataFrame,
    output_base: str,
    min_g: float = DEFAULT_MIN_G,
    max_g: float = DEFAULT_MAX_G,
    source_zone: str = "UTC",
    keys: Sequence[str] = ("user", "event_ts"),
) -> DataFrame:
    """Run the whole curation and write its outputs under ``output_base``.

    Writes ``customers_parsed``, ``accelerometer_validated`` and ``curated``
    (sorted by serialNumber, event_ts), plus the working table
    ``_validation`` that all outputs share. Returns the run metrics.
    """
    base = output_base.rstrip("/")
    assert_unique_emails(customers)

    def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
        # Counting rows as they are written saves one read-back job per output.
        observation = Observation(name)
        return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation

    parsed, parsed_rows = observed(normalize_customers(customers), "customers_parsed")
    write_parquet(parsed, f"{base}/customers_parsed")
    parsed_back = read_parquet(spark, f"{base}/customers_parsed")

    v = build_validation(events, parsed_back, min_g, max_g, keys)
    write_parquet(v.survivors, f"{base}/_validation")
    shared = Validation(
        events=v.events, survivors=read_parquet(spark, f"{base}/_validation"), event_columns=v.event_columns
    )

    valid, valid_rows = observed(shared.valid(), "accelerometer_validated")
    write_parquet(valid, f"{base}/accelerometer_validated")
    # Observed after the sort: below it, the range-partitioning sample pass
    # would count every row twice.
    curated = align_exact(shared.valid_with_subject(), step, source_zone).orderBy("serialNumber", "event_ts")
    curated, curated_rows = observed(curated, "curated")
    write_parquet(curated, f"{base}/curated")

    raw = int(counters(shared).select("total_rows").first()["total_rows"])
    validated = int(valid_rows.get["rows"])
    row = (int(parsed_rows.get["rows"]), raw, validated, int(curated_rows.get["rows"]), raw - validated)
    schema = ", ".join(f"{c} bigint" for c in METRIC_COLUMNS)
    return spark.createDataFrame([row], schema)
