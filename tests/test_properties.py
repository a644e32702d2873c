"""Random small feeds: Spark's validation against a plain-Python statement of the rules.

All rows are generated for the test.
"""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strideline.plans import validation

from .test_rules import CUSTOMERS, EVENTS, customer

USERS = ["a@x.test", "A@x.test", "b@x.test", "c@x.test", " a@x.test", None]
AXES = [None, 0.0, 1.5, -1.5, 5.0, -5.0, 5.000001, float("nan"), float("inf"), -float("inf"), 0.25]

events_strategy = st.lists(
    st.tuples(
        st.sampled_from(USERS),
        st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
        st.sampled_from(AXES), st.sampled_from(AXES), st.sampled_from(AXES),
    ),
    max_size=40,
)
consent_strategy = st.fixed_dictionaries(
    {"a@x.test": st.one_of(st.none(), st.integers(0, 6)), "b@x.test": st.one_of(st.none(), st.integers(0, 6))}
)


def _sort_key(v):
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def brute_force(rows, consents):
    reasons = [None] * len(rows)
    for i, (_, _, x, y, z) in enumerate(rows):
        if x is None or y is None or z is None:
            reasons[i] = "null_axis"
        elif not all(-5.0 <= a <= 5.0 for a in (x, y, z)):
            reasons[i] = "out_of_range"
    groups = {}
    for i, (u, t, x, y, z) in enumerate(rows):
        if reasons[i] is None:
            groups.setdefault((u, t), []).append(i)
    for members in groups.values():
        best = min(members, key=lambda i: tuple(_sort_key(v) for v in rows[i][2:]))
        for i in members:
            if i != best:
                reasons[i] = "duplicate"
    for i, (u, t, *_) in enumerate(rows):
        if reasons[i] is not None:
            continue
        consent_at = consents.get(u) if u in consents else None
        if consent_at is None:
            reasons[i] = "no_consent"
        elif t is None:
            reasons[i] = "null_event_ts"
        elif t < consent_at:
            reasons[i] = "pre_consent"
    return reasons


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy, consents=consent_strategy)
def test_validation_matches_brute_force(spark, rows, consents):
    events = spark.createDataFrame(rows, EVENTS)
    customers = spark.createDataFrame([customer(e, c) for e, c in consents.items()], CUSTOMERS)
    expected = brute_force(rows, consents)
    v = validation.build_validation(events, customers)
    counts = {r.reason: r.rows for r in validation.rule_counts(v).collect()}
    assert counts == {r: Counter(expected)[None if r == "valid" else r] for r in counts}
    valid = Counter((r.user, r.timestamp, _norm(r.x), _norm(r.y), _norm(r.z)) for r in v.valid().collect())
    want = Counter((u, t, _norm(x), _norm(y), _norm(z)) for (u, t, x, y, z), reason in zip(rows, expected) if reason is None)
    assert valid == want
    tagged = Counter(r.reject_reason for r in validation.tag_reject_reasons(events, customers).collect())
    assert tagged == Counter(expected)


PARTS = st.tuples(
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "x"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from(["", ".", ".5", ".000", ".123456789"]),
    st.sampled_from(["", "Z", "+11:00", "-01:30", "+24:00", "+0530", "z"]),
)


def device_time_reference(text: str):
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        day = dt.date(y, mo, d)
    except ValueError:
        return None
    if h > 23 or mi > 59 or s > 59:
        return None
    micros = int((m.group(8) or "0")[:6].ljust(6, "0"))
    zone = m.group(9) or ""
    offset = 0
    if zone and zone != "Z":
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 23 or zm > 59:
            return None
        offset = (1 if zone[0] == "+" else -1) * (zh * 3600 + zm * 60)
    days = (day - dt.date(1970, 1, 1)).days
    return (days * 86400 + h * 3600 + mi * 60 + s - offset) * 1_000_000 + micros


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(PARTS, min_size=1, max_size=60))
def test_device_time_parse_matches_reference(spark, parts):
    from pyspark.sql import functions as F

    from strideline.functions.timestamps import parse_device_time

    texts = [f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}" for y, mo, d, sep, h, mi, s, frac, zone in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(parse_device_time("t")).alias("us"))
    got = {r.t: r.us for r in df.collect()}
    assert got == {t: device_time_reference(t) for t in texts}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(st.integers(0, 40), min_size=1, max_size=15, unique=True),
    devices=st.lists(st.tuples(st.integers(-5, 45), st.sampled_from([0, 500000]), st.integers(0, 9)), max_size=30),
    gap=st.integers(0, 4),
)
def test_nearest_reading_matches_brute_force(spark, events, devices, gap):
    from pyspark.sql import functions as F

    from strideline.plans import curation

    base = 1_700_000_000
    rows = [("a@x.test", base + t, 0.1, 0.2, 0.3) for t in events]
    customers = spark.createDataFrame([customer("a@x.test", 0, serial="SN1")], CUSTOMERS)
    texts = []
    for sec, micros, dist in devices:
        stamp = dt_text(base + sec, micros)
        texts.append((stamp, "SN1", dist))
    step = spark.createDataFrame(texts, "sensorReadingTime string, serialNumber string, distanceFromObject int")
    v = validation.build_validation(spark.createDataFrame(rows, EVENTS), customers)
    got = Counter(
        (r.t, r.s, r.distanceFromObject, r.gap_seconds)
        for r in curation.nearest_readings(v, step, gap).select(
            F.unix_seconds("event_ts").alias("t"), F.unix_micros("sensor_ts").alias("s"), "distanceFromObject", "gap_seconds"
        ).collect()
    )
    want = Counter()
    for t in events:
        e_us = (base + t) * 1_000_000
        cands = [((base + s) * 1_000_000 + m, d) for s, m, d in devices if abs((base + s) * 1_000_000 + m - e_us) <= gap * 1_000_000]
        if not cands:
            continue
        best = min(cands, key=lambda c: (abs(c[0] - e_us), c[0] - e_us))[0]
        for s_us, d in cands:
            if s_us == best:
                want[(base + t, s_us, d, (s_us - e_us) // 1_000_000)] += 1
    assert got == want


def dt_text(seconds: int, micros: int) -> str:
    import datetime as dt

    stamp = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds, microseconds=micros)
    text = stamp.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{micros:06d}" if micros else "")
