"""Incremental refresh against full curation after random hand-offs. All rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from strideline.plans import refresh
from strideline.plans.curation import align_exact
from strideline.plans.validation import build_validation
from strideline.operators.consent import normalize_customers
from strideline.schemas import ACCELEROMETER_SCHEMA, CURATED_COLUMNS, CUSTOMERS_SCHEMA, STEP_TRAINER_SCHEMA
from strideline.sources.tables import conform

from .conftest import spark_rows

START = 1_767_000_000  # close to the end of a month


def _customer(i, draw):
    serial = draw.choice([f"S{i}", f"S{i % 3}", None])
    consent = draw.choice([None, START, START + 200_000])
    return (f"Name {draw.randrange(2)}", f"u{i}@example.org", None, "1990-01-02 00:00:00", serial, START, START, consent, None, None)


def _reading(draw):
    at = START + draw.randrange(6) * 100_000
    return (draw.choice(["u0@example.org", "u1@example.org", "u2@example.org", "guest", None]), at, draw.choice([0.5, 1.0, None]), 0.0, 9.0 * (draw.random() < 0.1))


def _device(draw):
    days, seconds = divmod(START + draw.randrange(6) * 100_000 - START, 86_400)
    clock = 33_600 + seconds + 0
    date = [29, 30, 31, 1, 2, 3, 4][days + (clock >= 86_400)]
    clock %= 86_400
    month = "2025-12" if date > 20 else "2026-01"
    time = f"{month}-{date:02d}T{clock // 3600:02d}:{clock // 60 % 60:02d}:{clock % 60:02d}"
    return (draw.choice([time, "not-synced"]), draw.choice(["S0", "S1", "S2"]), draw.choice([40, 50, None]))


def _curated(feeds):
    return align_exact(build_validation(feeds.events, feeds.customers).valid_with_subject(), feeds.step)


def test_changes_lead_from_each_table_to_the_next(spark, tmp_path):
    draw = random.Random(8)

    def feeds(customers, events, step):
        return refresh.Feeds(
            spark.createDataFrame(list(customers.values()), CUSTOMERS_SCHEMA),
            spark.createDataFrame(events, ACCELEROMETER_SCHEMA),
            spark.createDataFrame(step, STEP_TRAINER_SCHEMA),
        )

    customers = {i: _customer(i, draw) for i in range(3)}
    events, step = [_reading(draw) for _ in range(60)], [_device(draw) for _ in range(40)]
    before = feeds(customers, events, step)
    published = str(tmp_path / "published")
    assert not refresh.is_published(spark, published)
    refresh.publish(_curated(before), published)
    seen = 0
    for handoff in ("a", "b", "nothing new", "c"):
        new_events, new_step = [], []
        if handoff != "nothing new":
            customers = customers | {i: _customer(i, draw) for i in (draw.randrange(3), 3)}
            new_events, new_step = [_reading(draw) for _ in range(8)], [_device(draw) for _ in range(5)]
            events, step = events + new_events, step + new_step
        after = feeds(customers, events, step)
        new = feeds(customers, new_events, new_step)
        emails = refresh.changed_customers(before.customers, after.customers)
        registries = [normalize_customers(f.customers) for f in (before, after)]
        instants = refresh.touched_instants(registries, new.events, new.step)
        changes = refresh.curated_changes(before, after, emails, instants)
        changes.write.parquet(str(tmp_path / handoff))
        changes = spark.read.parquet(str(tmp_path / handoff))
        rows = Counter(spark_rows(_curated(before)))
        for *row, copies in spark_rows(changes):
            rows[tuple(row)] += copies
            seen += 1
        expected = Counter(spark_rows(_curated(after)))
        assert {row: n for row, n in rows.items() if n} == expected
        assert (changes.count() == 0) == (handoff == "nothing new")
        assert refresh.apply_changes(changes, handoff, published)
        assert not refresh.apply_changes(changes, handoff, published)
        found = refresh.published_curated(spark, published).select(*CURATED_COLUMNS)
        assert Counter(spark_rows(found)) == expected
        before = after
    assert seen > 10


def test_months_without_changes_keep_their_edition(spark, tmp_path):
    row = "'a' email, 'n' customerName, date'2000-01-01' birthDay_date, 's' serialNumber"
    values = "0D x, 0D y, 0D z, 1 distanceFromObject"
    curated = spark.sql(f"SELECT {row}, explode(array(timestamp'2025-01-05', timestamp'2025-02-05')) event_ts, {values}")
    refresh.publish(curated, str(tmp_path))
    gone = curated.where("month(event_ts) = 2").selectExpr("*", "-1L copies_change")
    refresh.apply_changes(gone, "handoff", str(tmp_path))
    left = refresh.published_curated(spark, str(tmp_path)).collect()
    assert [(r.event_month, r.edition) for r in left] == [("2025-01", "first")]


def test_only_readings_that_can_change_are_shuffled(spark):
    """Made-up feeds: 2,000 customers with one reading each, of whom one changed and one sent another reading."""
    customers = spark.range(2_000).selectExpr(
        "'n' customerName", "concat('u', id) email", "'s' serialNumber", "0L registrationDate", "0L lastUpdateDate",
        "0L shareWithResearchAsOfDate",
    )
    customers = conform(customers, CUSTOMERS_SCHEMA)
    events = spark.range(2_000).selectExpr("concat('u', id) user", "1000L timestamp", "0D x", "0D y", "0D z")
    emails = spark.sql("SELECT 'u5' email")
    instants = spark.sql("SELECT 'u6' email, timestamp_seconds(1000) event_ts")
    step = spark.createDataFrame([], STEP_TRAINER_SCHEMA)
    judged = refresh.judged_again(refresh.Feeds(customers, events, step), emails, instants)
    users = {r.user for r in judged.collect()}
    assert {"u5", "u6"} <= users and len(users) < 10
