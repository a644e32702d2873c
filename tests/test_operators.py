"""Single operators on the smallest inputs that show their rule. Emails are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strideline.functions.timestamps import leading_date, parse_device_time
from strideline.operators import consent, quality
from strideline.plans import validation
from strideline.plans.run import run_sensor_curation
from strideline.schemas import ACCELEROMETER_SCHEMA
from strideline.sources.tables import read_json_lines

from .test_rules import CUSTOMERS, EVENTS, customer


# A made-up walk: the phone reads every ten seconds, and some readings are spoilt.
WALKER = "walker@x.test"


def walk(spark, spoilt):
    """Twelve readings of one walk, with the given seconds replaced by other (x, y, z)."""
    rows = [(WALKER, 1000 + s, *spoilt.get(s, (0.01 * s, -0.5, 1.0))) for s in range(0, 120, 10)]
    return spark.createDataFrame(rows, EVENTS)


def seconds(df):
    return sorted(r.timestamp - 1000 for r in df.collect())


def test_a_loose_sensor_axis_removes_only_its_readings(spark):
    events = walk(spark, {30: (None, -0.5, 1.0), 40: (0.4, None, None), 70: (float("nan"), -0.5, 1.0)})
    assert seconds(quality.require_not_null(events)) == [0, 10, 20, 50, 60, 70, 80, 90, 100, 110]


def test_range_follows_the_given_bounds(spark):
    events = walk(spark, {0: (2.0, -2.0, 2.0), 50: (2.001, 0.0, 0.0), 60: (0.0, 0.0, -7.5), 110: (float("-inf"), 0.0, 0.0)})
    assert seconds(quality.require_in_range(events, -2.0, 2.0)) == [0, 10, 20, 30, 40, 70, 80, 90, 100]
    assert 50 in seconds(quality.require_in_range(events))


def test_an_upload_repeated_by_two_phones_leaves_one_reading_per_owner_and_second(spark):
    once = walk(spark, {})
    other = once.withColumn("user", F.lit("second@x.test"))
    kept = quality.dedupe_events(quality.with_event_ts(once.union(other).union(once).union(other.limit(3))))
    assert {(r.user, r["count"]) for r in kept.groupBy("user").count().collect()} == {(WALKER, 12), ("second@x.test", 12)}


def test_dedupe_orders_null_first_and_nan_last(spark):
    nan = float("nan")
    rows = [("a@x.test", 10, nan, 0.0, 0.0), ("a@x.test", 10, 1.0, 0.0, 0.0), ("a@x.test", 10, None, 5.0, 0.0),
            (None, None, 2.0, 0.0, 0.0), (None, None, 1.0, 0.0, 0.0)]
    kept = quality.dedupe_events(quality.with_event_ts(spark.createDataFrame(rows, EVENTS))).collect()
    assert sorted((str(r.user), r.x, r.y) for r in kept) == [("None", 1.0, 0.0), ("a@x.test", None, 5.0)]


def test_consent_given_in_the_middle_of_a_walk(spark):
    events = quality.with_event_ts(walk(spark, {}))
    customers = spark.createDataFrame([customer(WALKER, 1055)], CUSTOMERS)
    assert seconds(consent.consent_gate(events, customers)) == [60, 70, 80, 90, 100, 110]
    looked = consent.consent_lookup(events, customers).select(F.unix_seconds("consent_ts").alias("c"))
    assert [r.c for r in looked.collect()] == [1055] * 12
    withdrawn = spark.createDataFrame([customer(WALKER, None)], CUSTOMERS)
    assert seconds(consent.consent_gate(events, withdrawn)) == []


def test_full_run_fails_on_repeated_email(spark, tmp_path):
    customers = spark.createDataFrame([customer("a@x.test", 1), customer("a@x.test", 1, serial="SN9")], CUSTOMERS)
    events = spark.createDataFrame([("a@x.test", 10, 0.1, 0.2, 0.3)], EVENTS)
    step = spark.createDataFrame([], "sensorReadingTime string, serialNumber string, distanceFromObject int")
    with pytest.raises(consent.DuplicateEmailError, match="occurs on 2 rows"):
        run_sensor_curation(spark, customers, events, step, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_malformed_json_line_is_charged_to_null_axis(spark, tmp_path):
    path = tmp_path / "accelerometer.json"
    path.write_text('{"user": "a@x.test", "timestamp": 10, "x": 0.1, "y": 0.2, "z": 0.3}\n{"user": "a@x.t\n')
    events = read_json_lines(spark, str(path), ACCELEROMETER_SCHEMA)
    customers = spark.createDataFrame([customer("a@x.test", 0)], CUSTOMERS)
    s = validation.validation_summary(validation.build_validation(events, customers)).first()
    assert (s.total_rows, s.null_axis_rows, s.dropped_rows) == (2, 1, 1)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unreadable_times_are_null_in_either_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2024-13-01 00:00:00", "2024-13-01T00:00:00"), ("xx", "2024-02-30T00:00:00"),
                                    ("", "12:00:00"), ("1990-01-02 00:00:00", "2024-01-01T00:00:00Z")],
                                   "b string, t string")
        rows = df.select(leading_date("b").cast("string").alias("d"), F.unix_seconds(parse_device_time("t")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert [(r.d, r.s) for r in rows] == [(None, None), (None, None), (None, None), ("1990-01-02", 1704067200)]


def test_device_times_end_where_the_string_ends(spark):
    long_fraction = "2024-05-01T10:00:00." + "1" * 90 + "+02:00"
    df = spark.createDataFrame([("2024-05-01T10:00:00\n",), (long_fraction,)], "t string")
    assert [r[0] for r in df.select(F.unix_seconds(parse_device_time("t"))).collect()] == [None, 1714550400]


def test_full_run_with_other_dedupe_keys_and_its_written_tables(spark, tmp_path):
    events = walk(spark, {20: (0.1, -0.5, 1.0)})
    customers = spark.createDataFrame([customer(WALKER, 0)], CUSTOMERS)
    step = spark.createDataFrame([("1970-01-01T00:16:50", "SN1", 44)], "sensorReadingTime string, serialNumber string, distanceFromObject int")
    for keys, validated in ((("user", "event_ts"), 12), (("user", "event_ts", "x"), 12)):
        metrics = run_sensor_curation(spark, customers, events.union(events), step, str(tmp_path / "out"), keys=keys).first()
        assert (metrics.accelerometer_raw, metrics.accelerometer_validated, metrics.curated) == (24, validated, 1)
    written = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in ("customers_parsed", "accelerometer_validated", "curated")}
    assert [r.email for r in written["customers_parsed"].collect()] == [WALKER]
    assert seconds(written["accelerometer_validated"]) == list(range(0, 120, 10))
    assert [(r.email, r.distanceFromObject) for r in written["curated"].collect()] == [(WALKER, 44)]
