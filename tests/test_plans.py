"""Plan-level properties: laziness, output order and save modes."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from strideline import jobs
from strideline.plans import analytics, curation, profiles, validation
from strideline.sources.tables import read_feed, read_parquet, write_parquet

from .conftest import tables_dir


def test_building_plans_starts_no_job(spark):
    base = tables_dir("sf0.001")
    customers = read_feed(spark, base, "customers")
    events = read_feed(spark, base, "accelerometer")
    step = read_feed(spark, base, "step_trainer")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-building", "building plans only")
    try:
        v = validation.build_validation(events, customers)
        frames = [
            v.valid(), validation.validation_summary(v), validation.rule_counts(v), validation.daily_validation_counts(v),
            validation.rejects_by_user(v), validation.tag_reject_reasons(events, customers),
            curation.curate(v, step), curation.nearest_readings(v, step), curation.alignment_coverage_by_device(v, step),
            curation.curated_daily_device_summary(curation.curate(v, step)), profiles.unknown_user_counts(events, customers),
            analytics.approx_distinct_devices(curation.curate(v, step)),
        ]
        assert all(f.columns for f in frames)
        assert tracker.getJobIdsForGroup("plan-building") == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_curated_rows_are_in_serial_and_instant_order(spark):
    table = jobs.curate_readings(spark, tables_dir("sf0.01")).select(
        "serialNumber", F.unix_micros("event_ts").alias("us")
    ).toArrow()
    keys = list(zip(table.column("serialNumber").to_pylist(), table.column("us").to_pylist()))
    assert len(keys) > 1000
    assert keys == sorted(keys)


def test_write_modes(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.range(5)
    write_parquet(df, path)
    write_parquet(df, path, mode="append")
    assert read_parquet(spark, path).count() == 10
    write_parquet(df, path)
    assert read_parquet(spark, path).count() == 5
    with pytest.raises(Exception, match="(?i)already exists"):
        write_parquet(df, path, mode="error")
    write_parquet(df, path, mode="ignore")
    assert read_parquet(spark, path).count() == 5
    assert pc.sum(read_parquet(spark, path).toArrow().column("id")).as_py() == 10


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_and_curation_scan_each_feed_once(spark):
    base = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = _executed(jobs.validation_summary(spark, base))
        curated = _executed(jobs.curate_readings(spark, base))
        metrics = _executed(jobs.run_metrics_job(spark, base))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert summary.count("accelerometer.parquet") == 1
    # Besides the redistribution of a thinly split input (REPARTITION_BY_NUM),
    # at most: keyed aggregate, both sides of the registry join, final total.
    assert summary.count("Exchange") - summary.count("REPARTITION_BY_NUM") <= 4
    assert curated.count("accelerometer.parquet") == 1
    assert metrics.count("accelerometer.parquet") == 1
    assert curated.count("step_trainer.parquet") == 1


def test_normalize_feeds_adds_parsed_columns(spark):
    from strideline.plans.run import normalize_feeds

    base = tables_dir("sf0.001")
    customers, events, step = normalize_feeds(
        read_feed(spark, base, "customers"), read_feed(spark, base, "accelerometer"), read_feed(spark, base, "step_trainer")
    )
    assert customers.columns[-4:] == ["birthDay_date", "registration_ts", "last_update_ts", "consent_ts"]
    assert events.columns[-1] == "event_ts" and step.columns[-1] == "sensor_ts"
    assert events.count() == read_feed(spark, base, "accelerometer").count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_of_a_busy_account_are_not_sorted_to_find_their_owner(spark):
    plan = _plan(jobs.resolve_device(spark, tables_dir("sf0.001")))
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_curated_rows_shuffle_the_phone_readings_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large registry
    try:
        plan = _plan(jobs.curate_readings(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Phone readings by owner and instant; device readings by serial, then by owner and instant; the registry by serial.
    assert plan.count("Exchange hashpartitioning(") == 4


def test_settings_are_compared_in_one_pass_over_the_readings(spark):
    plan = _plan(jobs.compare_settings(spark, tables_dir("sf0.001")))
    assert plan.count("accelerometer.parquet") == 1
