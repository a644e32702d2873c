"""Queries without a SQL statement, checked against brute-force computations on the tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strideline import jobs

from .conftest import tables_dir

DECLARED = {
    "customers": {"customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate", "lastUpdateDate",
                  "shareWithResearchAsOfDate", "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate"},
    "accelerometer": {"user", "timestamp", "x", "y", "z"},
    "step_trainer": {"sensorReadingTime", "serialNumber", "distanceFromObject"},
}


def _status(line: str):
    text = line.lstrip("\ufeff").strip()
    if not text:
        return "empty", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    return ("object", obj) if isinstance(obj, dict) else ("malformed", None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landing_accounting(spark, dataset):
    base = tables_dir(dataset)
    table = pq.read_table(f"{base}/landing_lines.parquet").to_pydict()
    per_file = defaultdict(Counter)
    unknown = Counter()
    malformed = set()
    for feed, name, no, line in zip(table["feed"], table["file_name"], table["line_no"], table["line"]):
        status, obj = _status(line)
        per_file[(feed, name)][status] += 1
        if status == "malformed":
            malformed.add((name, no))
        if obj is not None:
            for key in obj:
                if key not in DECLARED[feed]:
                    unknown[(feed, key)] += 1
    counts = {(r.feed, r.file_name): (r.lines, r.empty_lines, r.malformed_lines, r.parsed_lines)
              for r in jobs.landing_line_counts(spark, base).collect()}
    assert counts == {k: (sum(c.values()), c["empty"], c["malformed"], c["object"]) for k, c in per_file.items()}
    assert {(r.file_name, r.line_no) for r in jobs.landing_malformed_lines(spark, base).collect()} == malformed
    assert {(r.feed, r.field): r.lines for r in jobs.landing_unknown_fields(spark, base).collect()} == dict(unknown)


def test_quantiles_on_device_readings(spark):
    base = tables_dir("sf0.01")
    table = pq.read_table(f"{base}/step_trainer.parquet", columns=["serialNumber", "distanceFromObject"]).to_pydict()
    values = defaultdict(list)
    for serial, d in zip(table["serialNumber"], table["distanceFromObject"]):
        if d is not None:
            values[serial].append(d)
    got = {r.serialNumber: r for r in jobs.approx_distance_quantiles_by_device(spark, base).collect()}
    assert set(got) == set(values)
    for serial, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[serial].readings == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == getattr(got[serial], name)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_linear_fit_on_curated_rows(spark):
    base = tables_dir("sf0.001")
    rows = jobs.curate_readings(spark, base).filter(F.col("distanceFromObject").isNotNull()).select(
        "x", "y", "z", "distanceFromObject").toArrow().to_pydict()
    design = np.column_stack([np.ones(len(rows["x"])), rows["x"], rows["y"], rows["z"]])
    target = np.array(rows["distanceFromObject"], dtype=float)
    coef, *_ = np.linalg.lstsq(design, target, rcond=None)
    rmse = float(np.sqrt(np.mean((target - design @ coef) ** 2)))
    fit = jobs.distance_linear_fit(spark, base).first()
    assert fit.rows == len(target)
    assert np.allclose([fit.intercept, fit.coef_x, fit.coef_y, fit.coef_z], coef, rtol=1e-6, atol=1e-6)
    assert math.isclose(fit.rmse, rmse, rel_tol=1e-9)
