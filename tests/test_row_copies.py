"""Time joins copy few rows before their shuffle, and jobs store only the columns that they use."""

from __future__ import annotations

from pyspark.sql import functions as F

from strideline import jobs
from strideline.plans import curation
from strideline.plans.validation import Validation

from .conftest import tables_dir


def _copied_rows(spark, df) -> int:
    """Rows that come out of all explodes while ``df`` runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = df._jdf.queryExecution()
        run.toRdd().count()
        nodes, rows = [run.executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Generate":
                rows += node.metrics().apply("numOutputRows").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return rows
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_clock_offsets_copy_no_reading_for_every_zone(spark):
    at = F.timestamp_seconds(F.col("id") * 900)
    empty = [F.lit(None).cast("string").alias(c) for c in ("email", "customerName", "birthDay_date")]
    survivors = spark.range(100).select(
        F.lit("a").alias("user"), at.alias("event_ts"), F.lit("s").alias("serialNumber"), *empty,
        F.lit(1).alias("group_rows"), F.lit(None).cast("string").alias("reason"),
    )
    step = spark.range(100).select(F.lit("s").alias("serialNumber"), at.alias("sensor_ts"), F.lit(1).alias("distanceFromObject"))
    found = curation.device_clock_offset(Validation(survivors, survivors, ("user", "event_ts")), step)
    assert _copied_rows(spark, found) <= 1_000
    assert [(r.offset_seconds, r.matched_readings) for r in found.collect()] == [(0, 100)]


def test_linear_fit_stores_only_its_columns(spark, monkeypatch):
    stored = []

    def write(df, path):
        stored.append(df.columns)
        return write_parquet(df, path)

    write_parquet = jobs.write_parquet
    monkeypatch.setattr(jobs, "write_parquet", write)
    assert jobs.distance_linear_fit(spark, tables_dir("sf0.001")).count() == 1
    assert stored == [["x", "y", "z", "distanceFromObject"]]
