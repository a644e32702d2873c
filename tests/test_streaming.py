"""Streaming jobs: final results equal the batch results, and reruns resume exactly."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strideline import jobs
from strideline.session import work_path

from .conftest import  tables_dir


def _stage_in_two_arrivals(spark, tmp_path):
    """Copy the smallest tables into a folder, the phone readings split into two files."""
    src = tables_dir("sf0.001")
    first, second = str(tmp_path / "first"), str(tmp_path / "all")
    for folder in (first, second):
        os.makedirs(folder, exist_ok=True)
    # The second arrival holds the newest readings, so nothing in it is later
    # than the stream's lateness tolerance.
    events = spark.read.parquet(f"{src}/accelerometer.parquet")
    cut = events.filter(F.col("timestamp") < 4_000_000_000).approxQuantile("timestamp", [0.8], 0.0)[0]
    is_late = F.coalesce((F.col("timestamp") >= cut) & (F.col("timestamp") < 4_000_000_000), F.lit(False))
    early = events.filter(~is_late)
    late = events.filter(is_late)
    for name in ("customers", "step_trainer"):
        pq.write_table(spark.read.parquet(f"{src}/{name}.parquet").toArrow(), f"{second}/{name}.parquet")
    pq.write_table(early.toArrow(), f"{second}/accelerometer-0001.parquet")
    return second, early, late


def stream_cols():
    return ["total_rows", "dropped_rows", "null_axis_rows", "out_of_range_rows", "duplicate_rows",
            "no_consent_rows", "null_event_ts_rows", "pre_consent_rows"]


CUSTOMER = (
    "customerName string, email string, phone string, birthDay string, serialNumber string, registrationDate bigint, "
    "lastUpdateDate bigint, shareWithResearchAsOfDate bigint, shareWithPublicAsOfDate bigint, shareWithFriendsAsOfDate bigint"
)
EVENTS = "user string, timestamp bigint, x double, y double, z double"
DAY = 86_400


def _made_up_feeds(spark, folder):
    """Made-up readings in files out of time order: years apart, repeated, in the future and without a time."""
    folder.mkdir()
    now = 1_750_000_000
    files = [
        [now, now + 1, 60_000_000_000, None],
        [now - 700 * DAY, now - 700 * DAY + 1, now + 1, 60_000_000_000],
        [now - 90 * DAY, now - 700 * DAY, None, now + 5],
    ]
    for n, times in enumerate(files):
        rows = [("a@x.test", t, 0.1, 0.2, 0.3) for t in times]
        pq.write_table(spark.createDataFrame(rows, EVENTS).toArrow(), str(folder / f"accelerometer-{n}.parquet"))
        named = [t for t in times if t and t < 10**10]
        dev = [(datetime.fromtimestamp(t, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"), "SN1", n) for t in named]
        schema = "sensorReadingTime string, serialNumber string, distanceFromObject int"
        # Device readings arrive in the opposite order.
        pq.write_table(spark.createDataFrame(dev, schema).toArrow(), str(folder / f"step_trainer-{9 - n}.parquet"))
    registry = spark.createDataFrame([("T", "a@x.test", None, None, "SN1", 0, 0, 0, None, None)], CUSTOMER)
    pq.write_table(registry.toArrow(), str(folder / "customers.parquet"))
    return str(folder)


def _as_one_table(spark, folder, whole):
    for name in ("accelerometer", "step_trainer", "customers"):
        spark.read.parquet(f"{folder}/{name}*.parquet").write.parquet(f"{whole}/{name}.parquet")
    return whole


def test_work_folders_are_the_same_in_the_next_session(spark, tmp_path):
    before = work_path(spark, "streams")
    context, previous = spark.sparkContext, spark.sparkContext.getCheckpointDir()
    context.setCheckpointDir(os.path.dirname(previous.removeprefix("file:")))  # as a new session does
    assert context.getCheckpointDir() != previous and work_path(spark, "streams") == before
