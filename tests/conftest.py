"""Shared fixtures: one local Spark session, the feed tables and a DuckDB comparer."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

FEEDS = ("customers", "accelerometer", "step_trainer", "landing_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strideline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(table: pa.Table) -> pa.Table:
    cols = []
    for field, col in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            col = col.cast(pa.timestamp("us", tz="UTC") if field.type.tz else pa.timestamp("us")).cast(pa.int64())
        elif pa.types.is_date32(field.type):
            col = col.cast(pa.int32())
        elif pa.types.is_integer(field.type):
            col = col.cast(pa.int64())
        elif pa.types.is_floating(field.type):
            col = col.cast(pa.float64())
        cols.append(col)
    return pa.table(cols, names=table.column_names)


def _cell(v):
    if isinstance(v, list):
        return tuple(_cell(x) for x in v)
    return v


def rows_of(table: pa.Table) -> list[tuple]:
    t = _plain(table)
    return [tuple(_cell(r[c]) for c in t.column_names) for r in t.to_pylist()]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, "nan") if math.isnan(v) else (1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toArrow())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).to_arrow_table())


def counter(rows) -> Counter:
    return Counter(rows)
