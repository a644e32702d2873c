"""Infer the fields and types of a raw JSON Lines hand-off."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_lines import field_name, read_object

KINDS = ("null", "bigint", "double", "boolean", "string", "nested")


def kind_of(value: object) -> str:
    """The narrowest type that holds a JSON value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    if isinstance(value, float):
        return "double"
    return "string" if isinstance(value, str) else "nested"


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for feed, line in zip(batch.column("feed").to_pylist(), batch.column("line").to_pylist()):
            found = read_object(line)
            if isinstance(found, dict):
                counts.update((feed, field_name(name), kind_of(value)) for name, value in found.items())
        rows = [{"feed": feed, "field": name, "kind": kind, "n": n} for (feed, name, kind), n in counts.items()]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("feed", pa.string()), ("field", pa.string()), ("kind", pa.string()), ("n", pa.int64())])
        )


def infer_feed_schema(lines: DataFrame) -> DataFrame:
    """One row per feed and top-level field: lines with it, by kind of value, and the narrowest type for all.

    Whole and other numbers together are ``double``, any other mixture is ``string``, and a
    field without any value is ``void``. Each task sends only its counts on.
    """
    counted = lines.select("feed", "line").mapInArrow(_count_kinds, "feed string, field string, kind string, n bigint")
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"{k}_lines") for k in KINDS]
    fields = counted.groupBy("feed", "field").agg(F.sum("n").alias("lines"), *sums)
    seen = F.filter(F.array(*[F.when(F.col(f"{k}_lines") > 0, F.lit(k)) for k in KINDS[1:]]), lambda k: k.isNotNull())
    inferred = (
        F.when(F.size(seen) == 0, "void")
        .when(F.size(seen) == 1, seen[0])
        .when(seen == F.array(F.lit("bigint"), F.lit("double")), "double")
        .otherwise("string")
    )
    return fields.withColumn("inferred_type", inferred)
