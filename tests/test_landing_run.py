"""The landing run against a brute-force version: lines parsed in plain Python, metrics in DuckDB."""

from __future__ import annotations

import json

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strideline import jobs
from strideline.plans import curation_sql

from .conftest import spark_rows, tables_dir

FIELDS = {
    "customers": [("customerName", "s"), ("email", "s"), ("phone", "s"), ("birthDay", "s"), ("serialNumber", "s"),
                  ("registrationDate", "l"), ("lastUpdateDate", "l"), ("shareWithResearchAsOfDate", "l"),
                  ("shareWithPublicAsOfDate", "l"), ("shareWithFriendsAsOfDate", "l")],
    "accelerometer": [("user", "s"), ("timestamp", "l"), ("x", "d"), ("y", "d"), ("z", "d")],
    "step_trainer": [("sensorReadingTime", "s"), ("serialNumber", "s"), ("distanceFromObject", "i")],
}
ARROW = {"s": pa.string(), "l": pa.int64(), "d": pa.float64(), "i": pa.int32()}


def _value(v, kind):
    if kind == "s":
        return v if isinstance(v, str) else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if kind == "d":
        return float(v) if not (isinstance(v, int) and abs(v) > 1e308) else None
    bits = 63 if kind == "l" else 31
    return v if isinstance(v, int) and -(2**bits) <= v < 2**bits else None


def _typed_tables(path: str) -> dict[str, pa.Table]:
    rows = {feed: [] for feed in FIELDS}
    for feed, line in zip(*pq.read_table(path, columns=["feed", "line"]).to_pydict().values()):
        text = line.lstrip("\ufeff").strip()
        if not text:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        rows[feed].append([_value(obj[name], kind) if name in obj else None for name, kind in FIELDS[feed]])
    out = {}
    for feed, spec in FIELDS.items():
        cols = list(zip(*rows[feed])) if rows[feed] else [[] for _ in spec]
        out[feed] = pa.table({name: pa.array(list(col), type=ARROW[kind]) for (name, kind), col in zip(spec, cols)})
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_landing_run_matches_brute_force(spark, dataset):
    base = tables_dir(dataset)
    tables = _typed_tables(f"{base}/landing_lines.parquet")
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    expected = [tuple(r) for r in con.sql(curation_sql.RUN_METRICS_SQL).fetchall()]
    assert spark_rows(jobs.landing_curation_run(spark, base)) == expected
