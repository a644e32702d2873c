"""Analytics over curated and validated readings: sketches and a linear model.

The sketches are Spark's mergeable aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles): each task builds a small sketch and
only the sketches are shuffled, so the cost does not depend on how many rows
one device or one day holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date

# Relative standard deviation of the distinct-count sketch. With 1% the
# estimate is within 5% of the exact count far more often than 95% of runs.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_devices(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Curated rows (exact) and an estimate of distinct non-NULL serials."""
    return curated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("serialNumber", rsd).cast("double").alias("devices_estimate"),
    )


def approx_daily_active_users(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: valid readings (exact) and an estimate of distinct users."""
    return valid.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.approx_count_distinct("user", rsd).cast("double").alias("users_estimate"),
    )


def approx_distance_quantiles_by_device(step: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per device: reading count and approximate 50th, 90th and 99th distance percentiles."""
    q = F.percentile_approx("distanceFromObject", [0.5, 0.9, 0.99], accuracy)
    return (
        step.filter(F.col("distanceFromObject").isNotNull())
        .groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "serialNumber",
            "readings",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def distance_linear_fit(curated: DataFrame) -> DataFrame:
    """Ordinary least squares of distance on an intercept and the three axes.

    One aggregate collects the 4x4 normal-equation moments (sums of products,
    partially aggregated per task); the tiny system is solved on the driver,
    and a second aggregate measures the root mean squared residual exactly.
    """
    train = curated.filter(F.col("distanceFromObject").isNotNull()).select(
        F.col("distanceFromObject").cast("double").alias("d"), "x", "y", "z"
    )
    names = ["one", "x", "y", "z"]
    cols = {"one": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "z": F.col("z")}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"m_{a}_{b}"))
        aggs.append(F.sum(cols[a] * F.col("d")).alias(f"v_{a}"))
    moments = train.agg(*aggs).first()
    n = int(moments["n"])
    if n == 0:
        coef = [None] * 4
    else:
        xtx = np.zeros((4, 4))
        xty = np.zeros(4)
        for i, a in enumerate(names):
            for j, b in enumerate(names[i:], start=i):
                xtx[i, j] = xtx[j, i] = moments[f"m_{a}_{b}"]
            xty[i] = moments[f"v_{a}"]
        solution, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        coef = [float(c) for c in solution]
    if coef[0] is None:
        resid_sq = F.lit(None).cast("double")
    else:
        pred = F.lit(coef[0]) + F.lit(coef[1]) * F.col("x") + F.lit(coef[2]) * F.col("y") + F.lit(coef[3]) * F.col("z")
        resid_sq = F.pow(F.col("d") - pred, 2)
    return train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(coef[0]).cast("double").alias("intercept"),
        F.lit(coef[1]).cast("double").alias("coef_x"),
        F.lit(coef[2]).cast("double").alias("coef_y"),
        F.lit(coef[3]).cast("double").alias("coef_z"),
        F.sqrt(F.avg(resid_sq)).alias("rmse"),
    )
