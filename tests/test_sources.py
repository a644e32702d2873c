"""Readers: conforming to declared schemas and reading JSON Lines files.

The JSON lines below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from strideline.schemas import ACCELEROMETER_SCHEMA
from strideline.sources.tables import conform, read_json_lines, spread, write_parquet


def test_conform_widens_numbers_and_drops_other_types(spark):
    df = spark.createDataFrame([("a", "12", 3, 1.5, "extra")], "user string, timestamp string, x int, y double, junk string")
    out = conform(df, ACCELEROMETER_SCHEMA)
    assert out.schema == ACCELEROMETER_SCHEMA
    assert out.first() == ("a", None, 3.0, 1.5, None)
    swapped = conform(spark.createDataFrame([(7, 2.5)], "user long, timestamp double"), ACCELEROMETER_SCHEMA)
    assert swapped.first() == (None,) * 5


def test_json_lines_permissive_and_failfast(spark, tmp_path):
    path = tmp_path / "accelerometer.json"
    path.write_text('{"user": "a@x.test", "timestamp": 1, "x": 1.0, "y": 2.0, "z": 3.0, "battery": 9}\n'
                    '{"user": "a@x.test", "timestamp"\n'
                    '\n'
                    '{"user": "b@x.test", "x": 1}\n')
    rows = read_json_lines(spark, str(path), ACCELEROMETER_SCHEMA).collect()
    assert len(rows) == 3
    assert rows[0] == ("a@x.test", 1, 1.0, 2.0, 3.0)
    assert rows[1] == (None, None, None, None, None)
    assert (rows[2].user, rows[2].timestamp, rows[2].x) == ("b@x.test", None, 1.0)
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        read_json_lines(spark, str(path), ACCELEROMETER_SCHEMA, mode="FAILFAST").collect()


def test_spread_keeps_rows_and_uses_the_given_tasks(spark):
    dealt = spread(spark.range(100).coalesce(1), 6)
    assert dealt.rdd.getNumPartitions() == 6
    assert sorted(r.id for r in dealt.collect()) == list(range(100))


def test_tables_are_written_in_the_denser_format(spark, tmp_path):
    path = write_parquet(spark.range(10), str(tmp_path / "table"))
    names = [name for name in os.listdir(path) if name.endswith(".parquet")]
    assert names and all(name.endswith(".zstd.parquet") for name in names)
