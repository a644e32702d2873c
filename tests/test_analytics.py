"""Sketch-based estimates against exact answers, and the linear fit against a direct solve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strideline.plans import analytics

from .conftest import tables_dir


def test_distinct_estimates_are_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).cast("string").alias("serialNumber"))
    est = analytics.approx_distinct_devices(df).first()
    assert est.rows == 20000
    assert abs(est.devices_estimate - 7919) / 7919 < 0.05


def test_quantiles_are_within_rank_tolerance(spark):
    values = [(f"d{i % 3}", int(v)) for i, v in enumerate(np.random.default_rng(1).integers(20, 200, 3000))]
    values += [("d0", None), ("d1", 65535)]
    df = spark.createDataFrame(values, "serialNumber string, distanceFromObject int")
    got = {r.serialNumber: r for r in analytics.approx_distance_quantiles_by_device(df).collect()}
    for dev in ("d0", "d1", "d2"):
        xs = sorted(v for d, v in values if d == dev and v is not None)
        n = len(xs)
        assert got[dev].readings == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == getattr(got[dev], name)]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_linear_fit_matches_direct_least_squares(spark):
    rng = np.random.default_rng(7)
    x, y, z = rng.normal(size=(3, 500))
    d = 100 + 3 * x - 2 * y + 0.5 * z + rng.normal(scale=0.1, size=500)
    rows = [(float(a), float(b), float(c), int(round(v))) for a, b, c, v in zip(x, y, z, d)] + [(0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "x double, y double, z double, distanceFromObject int")
    fit = analytics.distance_linear_fit(df).first()
    design = np.column_stack([np.ones(500), x, y, z])
    target = np.array([r[3] for r in rows[:500]], dtype=float)
    coef, *_ = np.linalg.lstsq(design, target, rcond=None)
    rmse = float(np.sqrt(np.mean((target - design @ coef) ** 2)))
    assert fit.rows == 500
    assert np.allclose([fit.intercept, fit.coef_x, fit.coef_y, fit.coef_z], coef, rtol=1e-9, atol=1e-9)
    assert abs(fit.rmse - rmse) < 1e-9


def test_daily_active_users_estimate_on_tables(spark):
    from strideline import jobs
    from strideline.functions.timestamps import utc_date

    base = tables_dir("sf0.001")
    est = jobs.approx_daily_active_users(spark, base)
    exact = (
        jobs.validate_accelerometer(spark, base)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("rows"))
    )
    both = est.join(exact, est["event_date"].eqNullSafe(exact["event_date"]), "full_outer")
    rows = both.select("valid_rows", "rows", "users_estimate", "users").collect()
    assert len(rows) == est.count() == exact.count() > 0
    for r in rows:
        assert r.valid_rows == r.rows
        assert abs(r.users_estimate - r.users) <= 0.05 * r.users
