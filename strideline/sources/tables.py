"""Readers and writers for the feeds and the job outputs.

Feeds arrive either as typed tables (Parquet) or as JSON Lines files. Either
way each feed is conformed to its declared schema: declared columns in order,
missing columns NULL, values of another type NULL, extra columns dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEED_SCHEMAS


_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _widens(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(actual, _NUMBERS) and isinstance(declared, _NUMBERS):
        return _NUMBERS.index(type(actual)) < _NUMBERS.index(type(declared))
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns only, NULL when missing or mistyped.

    A narrower number is widened; a column of any other type counts as mistyped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df[field.name] if _widens(df.schema[field.name].dataType, field.dataType) else F.lit(None)
            cols.append(src.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_path, name))


def read_feed(spark: SparkSession, base_path: str, feed: str) -> DataFrame:
    """Read a typed feed table and conform it to the feed's declared schema."""
    return conform(read_table(spark, base_path, feed), FEED_SCHEMAS[feed])


def read_feeds(spark: SparkSession, base_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds (customers, accelerometer, step_trainer) from one folder."""
    return tuple(read_feed(spark, base_path, f) for f in ("customers", "accelerometer", "step_trainer"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines files with a declared schema.

    ``PERMISSIVE`` turns missing or mistyped fields into NULL and a broken
    line into an all-NULL row; ``FAILFAST`` raises on the first broken line.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_json_feeds(spark: SparkSession, base_path: str, mode: str = "PERMISSIVE") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``customers.json``, ``accelerometer.json`` and ``step_trainer.json`` from one folder."""
    base = base_path.rstrip("/")
    return tuple(
        read_json_lines(spark, f"{base}/{f}.json", FEED_SCHEMAS[f], mode)
        for f in ("customers", "accelerometer", "step_trainer")
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; ``overwrite`` replaces a previous run's output."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read written Parquet back; ``path`` may be a folder or a glob."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Deal the rows of a thinly split input out to ``partitions`` tasks.

    For tables stored in a few large row groups. Rows go by an id taken from the scan:
    evenly even when many are identical, and without the sort of a round-robin exchange.
    """
    with_id = df.withColumn("_spread_id", F.monotonically_increasing_id())
    return with_id.repartition(partitions, "_spread_id").drop("_spread_id")
