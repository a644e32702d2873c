"""Validation rules on small hand-built inputs, including odd rows.

Emails and names below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strideline.functions.timestamps import leading_date, parse_device_time
from strideline.operators import consent, quality
from strideline.plans import curation, validation

EVENTS = "user string, timestamp bigint, x double, y double, z double"
CUSTOMERS = (
    "customerName string, email string, phone string, birthDay string, serialNumber string, "
    "registrationDate bigint, lastUpdateDate bigint, shareWithResearchAsOfDate bigint, "
    "shareWithPublicAsOfDate bigint, shareWithFriendsAsOfDate bigint"
)
NAN = float("nan")
INF = float("inf")


def customer(email, consent_at, serial="SN1", birth="1990-01-02 00:00:00"):
    return ("Test Person", email, None, birth, serial, 0, 0, consent_at, None, None)


def summary(spark, events, customers):
    v = validation.build_validation(spark.createDataFrame(events, EVENTS), spark.createDataFrame(customers, CUSTOMERS))
    return validation.validation_summary(v).first().asDict(), v


def test_each_reading_is_charged_once_however_many_axes_fail(spark):
    # Made-up readings: every combination of a present, missing and excessive axis.
    axis = (0.0, None, 7.0)
    rows = [("a@x.test", 9 * i + 3 * j + k, axis[i], axis[j], axis[k]) for i in range(3) for j in range(3) for k in range(3)]
    s, v = summary(spark, rows, [customer("a@x.test", 0)])
    assert (s["total_rows"], s["null_axis_rows"], s["out_of_range_rows"]) == (27, 27 - 8, 7)
    assert [r.timestamp for r in v.valid().collect()] == [0]


def test_bounds_belong_to_the_range_but_nothing_beyond_does(spark):
    values = (-INF, -5.0000001, -5.0, 0.0, 5.0, 5.0000001, INF, NAN)
    rows = [("a@x.test", i, 0.0, value, 0.0) for i, value in enumerate(values)]
    s, v = summary(spark, rows, [customer("a@x.test", 0)])
    assert s["out_of_range_rows"] == 5
    assert sorted(r.y for r in v.valid().collect()) == [-5.0, 0.0, 5.0]


def test_null_axis_wins_over_out_of_range(spark):
    s, _ = summary(spark, [("a@x.test", 1, None, 9.0, 1.0)], [customer("a@x.test", 0)])
    assert s["null_axis_rows"] == 1 and s["out_of_range_rows"] == 0


def test_the_smallest_valid_payload_survives_a_burst(spark):
    # Made-up burst: one second sent with all payloads of a grid, the smallest of which is out of range.
    grid = [(float(x), float(y), 0.0) for x in (-9, -2, 3) for y in (4, 1)]
    s, v = summary(spark, [("a@x.test", 50, *payload) for payload in grid * 2], [customer("a@x.test", 0)])
    assert (s["out_of_range_rows"], s["duplicate_rows"], s["dropped_rows"]) == (4, 7, 11)
    assert [(r.x, r.y) for r in v.valid().collect()] == [(-2.0, 1.0)]


def test_owners_are_matched_exactly_and_time_decides_last(spark):
    # Made-up accounts; each sends one reading a second from 7 to 12.
    customers = [customer("Early@x.test", 7), customer("mid@x.test", 10, serial="SN2"), customer("never@x.test", None, serial="SN3")]
    users = ["Early@x.test", "early@x.test", "mid@x.test", " mid@x.test", "never@x.test", "guest@x.test", None]
    rows = [(user, t, 0.0, 0.0, 0.0) for user in users for t in (*range(7, 13), None)]
    s, v = summary(spark, rows, customers)
    assert (s["no_consent_rows"], s["null_event_ts_rows"], s["pre_consent_rows"]) == (5 * 7, 2, 3)
    kept = sorted((r.user, r.timestamp) for r in v.valid().collect())
    assert kept == [("Early@x.test", t) for t in range(7, 13)] + [("mid@x.test", t) for t in (10, 11, 12)]
    assert sum(s[c] for c in validation.COUNTER_COLUMNS) == s["dropped_rows"]


def test_rule_counts_has_seven_rows_even_when_empty(spark):
    v = validation.build_validation(spark.createDataFrame([], EVENTS), spark.createDataFrame([], CUSTOMERS))
    rows = {r.reason: r.rows for r in validation.rule_counts(v).collect()}
    assert rows == {r: 0 for r in [*validation.REJECT_REASONS, "valid"]}
    assert validation.validation_summary(v).first().total_rows == 0


def test_tags_cover_every_row_once_and_match_the_valid_rows(spark):
    rows = [("a@x.test", 10, 1.0, 1.0, 1.0)] * 3 + [("a@x.test", 10, 0.0, 1.0, 1.0), ("a@x.test", 5, 1.0, 1.0, 1.0),
                                                   (None, None, None, None, None), ("b@x.test", 10, 1.0, 1.0, 1.0)]
    events = spark.createDataFrame(rows, EVENTS)
    customers = spark.createDataFrame([customer("a@x.test", 8)], CUSTOMERS)
    tagged = validation.tag_reject_reasons(events, customers).collect()
    assert len(tagged) == len(rows)
    reasons = sorted(str(r.reject_reason) for r in tagged)
    assert reasons == sorted(["duplicate"] * 3 + ["None", "pre_consent", "null_axis", "no_consent"])
    kept = [r for r in tagged if r.reject_reason is None]
    assert [(r.x, r.y, r.z) for r in kept] == [(0.0, 1.0, 1.0)]


def test_validation_is_idempotent_and_partitioning_free(spark):
    rows = [(f"u{i % 3}@x.test", i % 7, float(i % 5) - 2, float(i % 4) - 1, float(i % 3)) for i in range(200)]
    customers = spark.createDataFrame([customer(f"u{i}@x.test", 2) for i in range(3)], CUSTOMERS)
    events = spark.createDataFrame(rows, EVENTS)
    first = sorted(validation.validate_events(events, customers).collect())
    shuffled = sorted(validation.validate_events(events.repartition(7).orderBy(F.rand(3)), customers).collect())
    again = sorted(validation.validate_events(
        validation.validate_events(events, customers).drop("event_ts"), customers).collect())
    assert first == shuffled == again
    assert all(r.event_ts is not None for r in first)


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [("a@x.test", 1775316600, 1.0, 1.0, 1.0), ("a@x.test", 1775320200, 1.0, 1.0, 1.0)]
    customers = spark.createDataFrame([customer("a@x.test", 1775316600)], CUSTOMERS)
    step = spark.createDataFrame([("2026-04-04T15:30:00", "SN1", 42), ("2026-04-05T02:30:00+11:00", "SN1", 43)],
                                 "sensorReadingTime string, serialNumber string, distanceFromObject int")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Australia/Sydney", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            v = validation.build_validation(spark.createDataFrame(rows, EVENTS), customers)
            cur = curation.curate(v, step).select(F.unix_seconds("event_ts").alias("s"), "distanceFromObject")
            results.append((v.valid().count(), sorted(cur.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == 2


def test_device_time_parsing(spark):
    cases = [
        ("2026-02-21T14:29:40", "+11:00", 1771644580),
        ("2026-02-21T03:29:40", "UTC", 1771644580),
        ("2026-02-21 03:29:40Z", "Australia/Sydney", 1771644580),
        ("2026-02-21T14:29:40+11:00", "UTC", 1771644580),
        ("2026-02-21T03:29:40.000", "UTC", 1771644580),
        ("2026-02-30T03:29:40", "UTC", None),
        ("0000-01-01T00:00:00", "UTC", None),
        ("2026-13-45T25:61:00", "UTC", None),
        ("not-synced", "UTC", None),
        ("", "UTC", None),
        ("NaT", "UTC", None),
        (None, "UTC", None),
    ]
    for text, zone, expected in cases:
        df = spark.createDataFrame([(text,)], "s string").select(F.unix_seconds(parse_device_time("s", zone)).alias("t"))
        assert df.first().t == expected, (text, zone)


def test_leading_date(spark):
    cases = [("1989-11-20 00:00:00", "1989-11-20"), ("0000-00-00 00:00:00", None), ("20/11/1989", None),
             ("", None), (None, None), ("2023-02-29 00:00:00", None), ("2024-02-29", "2024-02-29")]
    for text, expected in cases:
        got = spark.createDataFrame([(text,)], "s string").select(leading_date("s").cast("string").alias("d")).first().d
        assert got == expected, text


def test_millisecond_epochs_are_not_rescaled(spark):
    df = spark.createDataFrame([("a@x.test", 1771644580000, 0.0, 0.0, 0.0)], EVENTS)
    assert quality.with_event_ts(df).select(F.unix_seconds("event_ts")).first()[0] == 1771644580000


def test_duplicate_emails_fail_loudly(spark):
    customers = spark.createDataFrame([customer("a@x.test", 1), customer("a@x.test", 2)], CUSTOMERS)
    with pytest.raises(consent.DuplicateEmailError, match="a@x.test"):
        consent.assert_unique_emails(customers)


def test_curation_multiplies_repeated_device_rows_and_keeps_null_distance(spark):
    customers = spark.createDataFrame([customer("a@x.test", 0)], CUSTOMERS)
    events = spark.createDataFrame([("a@x.test", 100, 1.0, 1.0, 1.0), ("a@x.test", 200, 1.0, 1.0, 1.0)], EVENTS)
    step = spark.createDataFrame(
        [("1970-01-01T00:01:40", "SN1", 5), ("1970-01-01T00:01:40", "SN1", None), ("1970-01-01T00:03:21", "SN1", 7)],
        "sensorReadingTime string, serialNumber string, distanceFromObject int",
    )
    cur = curation.curate(validation.build_validation(events, customers), step).collect()
    assert sorted((r.distanceFromObject is None, r.distanceFromObject) for r in cur) == [(False, 5), (True, None)]


def test_nearest_reading_prefers_earlier_on_tie(spark):
    customers = spark.createDataFrame([customer("a@x.test", 0)], CUSTOMERS)
    events = spark.createDataFrame([("a@x.test", 100, 1.0, 1.0, 1.0), ("a@x.test", 500, 1.0, 1.0, 1.0)], EVENTS)
    step = spark.createDataFrame(
        [("1970-01-01T00:01:38", "SN1", 1), ("1970-01-01T00:01:42", "SN1", 2), ("1970-01-01T00:08:24", "SN1", 3)],
        "sensorReadingTime string, serialNumber string, distanceFromObject int",
    )
    got = curation.nearest_readings(validation.build_validation(events, customers), step, 3).collect()
    assert [(r.distanceFromObject, r.gap_seconds) for r in got] == [(1, -2)]


def test_plans_hold_no_python_udf_or_cartesian_product(spark):
    customers = spark.createDataFrame([customer("a@x.test", 0)], CUSTOMERS)
    events = spark.createDataFrame([("a@x.test", 100, 1.0, 1.0, 1.0)], EVENTS)
    step = spark.createDataFrame([("1970-01-01T00:01:40", "SN1", 5)], "sensorReadingTime string, serialNumber string, distanceFromObject int")
    v = validation.build_validation(events, customers)
    for df in (validation.validation_summary(v), validation.tag_reject_reasons(events, customers),
               curation.curate(v, step), validation.daily_validation_counts(v), curation.nearest_readings(v, step)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_calendar_arithmetic_agrees_with_date_parsing(spark):
    days = spark.range(-100000, 120000).select(F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    real = days.select(F.date_format("d", "yyyy-MM-dd").alias("s"), "d")
    odd = spark.createDataFrame(
        [(f"{y:04d}-{m:02d}-{d:02d}",) for y in (1900, 1999, 2000, 2023, 2024) for m in (0, 2, 4, 13) for d in (0, 29, 30, 31, 32)],
        "s string",
    ).select("s", F.try_to_date("s", "yyyy-MM-dd").alias("d"))
    for frame in (real, odd):
        mismatched = frame.filter(~leading_date("s").eqNullSafe(F.col("d")))
        assert mismatched.count() == 0, mismatched.limit(5).collect()
    times = real.select(
        F.concat("s", F.lit("T01:02:03")).alias("t"), (F.unix_date("d").cast("long") * 86400 + 3723).alias("expected")
    )
    assert times.filter(F.unix_seconds(parse_device_time("t")) != F.col("expected")).count() == 0


def test_clock_offsets_are_found_and_corrected(spark):
    # Made-up devices: one on time, two 2 s and 6 s fast, two writing local time 11 and 5.5 hours ahead.
    shift = {"ON": 0, "FAST": 2, "FASTER": 6, "ZONE": 11 * 3600, "HALF": 19_800}
    customers = spark.createDataFrame(
        [customer(f"{name.lower()}@x.test", 0, serial=name) for name in shift],
        CUSTOMERS,
    )
    instants = [1_700_000_000 + 37 * i for i in range(300)]
    events = spark.createDataFrame([(u, t, 0.1, 0.2, 0.3) for u in (f"{name.lower()}@x.test" for name in shift) for t in instants], EVENTS)
    step = spark.createDataFrame(
        [(s, t + shift[s], i % 50) for s in shift for i, t in enumerate(instants)],
        "serialNumber string, sec long, distanceFromObject int",
    ).select(
        F.date_format(F.timestamp_seconds("sec"), "yyyy-MM-dd'T'HH:mm:ss").alias("sensorReadingTime"), "serialNumber", "distanceFromObject"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        step = spark.createDataFrame(step.collect(), step.schema)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    v = validation.build_validation(events, customers)
    offsets = {r.serialNumber: (r.offset_seconds, r.status) for r in curation.device_clock_offset(v, step).collect()}
    assert offsets == {
        "ON": (0, "aligned"), "FAST": (2, "skewed"), "FASTER": (6, "skewed"), "ZONE": (39600, "wrong_zone"), "HALF": (19800, "wrong_zone"),
    }
    assert curation.curate(v, step).count() == 300
    corrected = curation.skew_corrected_curation(v, step)
    assert corrected.count() == 1500
    assert corrected.filter(F.unix_seconds("sensor_ts") - F.unix_seconds("event_ts") != F.col("offset_seconds")).count() == 0


def test_hot_key_of_copies_is_combined_before_the_shuffle(spark):
    # One made-up key holds a third of all rows, all identical copies.
    hot = spark.range(0, 10000).select(F.lit("hot@x.test").alias("user"), F.lit(50).cast("long").alias("timestamp"),
                                       F.lit(1.0).alias("x"), F.lit(1.0).alias("y"), F.lit(1.0).alias("z"))
    rest = spark.range(0, 20000).select(F.concat(F.lit("u"), (F.col("id") % 97).cast("string"), F.lit("@x.test")).alias("user"),
                                        F.col("id").alias("timestamp"), F.lit(0.5).alias("x"), F.lit(0.5).alias("y"), F.lit(0.5).alias("z"))
    events = hot.unionByName(rest).repartition(8)
    customers = spark.createDataFrame([customer("hot@x.test", 0)] + [customer(f"u{i}@x.test", 0) for i in range(97)], CUSTOMERS)
    v = validation.build_validation(events, customers)
    s = validation.validation_summary(v).first()
    assert (s.total_rows, s.duplicate_rows, s.dropped_rows) == (30000, 9999, 9999)
    summary_plan = validation.validation_summary(v)._jdf.queryExecution().executedPlan().toString()
    valid_plan = v.valid()._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(" in summary_plan
    assert "partial_min(" in valid_plan
    assert [r.x for r in v.valid().filter(F.col("user") == "hot@x.test").collect()] == [1.0]
