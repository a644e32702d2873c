"""Alerts on days when a rule begins to reject clearly more readings than usual."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import REJECT_REASONS

_ALERTS = "event_date date, rule string, total_rows bigint, rejected_rows bigint, baseline_rate double, score double"


def rule_loss_alerts(
    daily_counts: DataFrame, history_days: int = 30, factor: float = 2.0, threshold: float = 7.0
) -> DataFrame:
    """One row per rule and day on which the evidence for a raised rejection rate exceeds ``threshold``.

    ``daily_counts`` is the result of ``daily_validation_counts``; days without a date are
    ignored. A cumulative sum weighs each day's rejections as expected from all earlier
    days against ``factor`` times as many. It is damped by how much earlier days varied
    beyond chance, never falls below 0 and begins anew after an alert, so later days never
    change an earlier alert.
    """
    rules = ", ".join(f"'{r}', {r}_rows" for r in REJECT_REASONS)
    per_rule = daily_counts.filter(F.col("event_date").isNotNull()).selectExpr(
        "event_date", "total_rows", f"stack({len(REJECT_REASONS)}, {rules}) as (rule, rejected_rows)"
    )

    def alerts(days: pa.Table) -> pa.Table:
        days = days.sort_by("event_date")
        n, c = (days[name].to_numpy().astype(float) for name in ("total_rows", "rejected_rows"))
        # Sums over all earlier days.
        rows, rejected, squares = (np.cumsum(x) - x for x in (n, c, c * c / n))
        rate = rejected / np.maximum(rows, 1)
        earlier = np.maximum(np.arange(len(n)), 1)
        usual = np.where(rate > 0, rate, 1)
        spread = np.maximum((squares / usual - 2 * rejected + rows * usual) / earlier, 1)
        gain = np.where(rate > 0, (c * math.log(factor) - n * rate * (factor - 1)) / spread, 0)
        score, found = 0.0, []
        for day in range(history_days, len(n)):
            score = max(0.0, score + gain[day])
            if score > threshold:
                found.append((day, score))
                score = 0.0
        at = [day for day, _ in found]
        table = days.select(["event_date", "rule", "total_rows", "rejected_rows"]).take(pa.array(at, pa.int64()))
        table = table.append_column("baseline_rate", pa.array(rate[at], pa.float64()))
        return table.append_column("score", pa.array([score for _, score in found], pa.float64()))

    return per_rule.groupBy("rule").applyInArrow(alerts, _ALERTS)
