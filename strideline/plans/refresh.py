"""Keep the published curated table up to date with changes instead of full runs.

A hand-off can only change curated rows of customers whose registry entry changed, of
readings at a (user, instant) that it adds to, and of device readings at an instant that
it adds to. Only these readings are judged and aligned, once as before the hand-off and
once as after it; the difference is what changes.

The published table is partitioned by month and edition. A refresh writes a new edition
of the months that change and then lists the current edition of every month in one row
group of the table ``editions``. Readers see a refresh once that list is written, and a
hand-off that is listed is never applied again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date
from ..operators.align import among
from ..operators.quality import with_event_ts
from ..schemas import CURATED_COLUMNS
from ..session import checkpointed
from ..sources.tables import read_parquet
from .curation import align_exact, normalize_device_readings
from .validation import build_validation, prepare_subjects


@dataclass(frozen=True)
class Feeds:
    """Customers, phone readings and device readings at one point in time."""

    customers: DataFrame
    events: DataFrame
    step: DataFrame


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Emails whose name, birth date, device or consent differ between two registries."""
    old, new = prepare_subjects(before), prepare_subjects(after)
    return old.subtract(new).union(new.subtract(old)).select("email").dropna().distinct()


def touched_instants(registries: list[DataFrame], events: DataFrame, step: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Each (email, event_ts) at which new phone or device readings arrived."""
    phone = with_event_ts(events).select(F.col("user").alias("email"), "event_ts")
    owners = registries[0].select("email", "serialNumber").union(registries[1].select("email", "serialNumber")).distinct()
    device = normalize_device_readings(step, source_zone).select("serialNumber", F.col("sensor_ts").alias("event_ts"))
    return phone.union(device.distinct().join(owners, "serialNumber").select("email", "event_ts")).dropna().distinct()


def judged_again(feeds: Feeds, emails: DataFrame, instants: DataFrame) -> DataFrame:
    """The valid readings of the given customers and instants; a few others do no harm, as they don't change."""
    events = with_event_ts(feeds.events)
    marked = among(events, ["user"], emails.select("email")).withColumnRenamed("_among", "_changed")
    marked = among(marked, ["user", "event_ts"], instants.select("email", "event_ts"))
    part = marked.filter(F.col("_changed") | F.col("_among")).select(*events.columns)
    return build_validation(part, feeds.customers).valid_with_subject()


def curated_changes(
    before: Feeds, after: Feeds, emails: DataFrame, instants: DataFrame, source_zone: str = "UTC"
) -> DataFrame:
    """Curated rows whose number of copies differs, with ``copies_change`` (after minus before).

    ``emails`` and ``instants`` are those of ``changed_customers`` and ``touched_instants``.
    NULLs are equal. A row that changes in a column is one that goes and one that comes.
    """
    old = judged_again(before, emails, instants).withColumn("copies", F.lit(-1))
    new = judged_again(after, emails, instants).withColumn("copies", F.lit(1))
    readings = checkpointed(old.unionByName(new))
    wanted = readings.select("serialNumber", "event_ts").dropna()
    sides = []
    for feeds, copies in ((before, -1), (after, 1)):
        step = normalize_device_readings(feeds.step, source_zone)
        step = among(step, ["serialNumber", "sensor_ts"], wanted).filter("_among")
        sides.append(align_exact(readings.filter(F.col("copies") == copies), step, source_zone).withColumn("copies", F.lit(copies)))
    changes = sides[0].unionByName(sides[1]).groupBy(*CURATED_COLUMNS).agg(F.sum("copies").alias("copies_change"))
    return changes.filter(F.col("copies_change") != 0)


def _month(ts: str) -> F.Column:
    return F.date_format(utc_date(ts), "yyyy-MM").alias("event_month")


def _editions(spark: SparkSession, published: str) -> DataFrame | None:
    try:
        return read_parquet(spark, f"{published}/editions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _list_editions(current: DataFrame, handoff: str, number: int, published: str) -> None:
    # The row without a month marks the hand-off even when no month has rows. One file appears at once or not at all.
    mark = current.sparkSession.createDataFrame([(None, None)], "event_month string, edition string")
    listed = current.select("event_month", "edition").union(mark)
    listed = listed.withColumns({"handoff": F.lit(handoff), "number": F.lit(number)})
    listed.coalesce(1).write.mode("append").parquet(f"{published}/editions")


def _write_edition(rows: DataFrame, edition: str, published: str) -> None:
    """Write months under a new edition; what an earlier attempt left of it is replaced."""
    rows = rows.select(*CURATED_COLUMNS, _month("event_ts"), F.lit(edition).alias("edition"))
    by_month = rows.sortWithinPartitions("event_month")
    writer = by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_month", "edition").parquet(f"{published}/curated")


def _months_of(spark: SparkSession, edition: str, published: str) -> DataFrame:
    written = spark.read.schema("event_month string, edition string").parquet(f"{published}/curated")
    return written.filter(F.col("edition") == F.lit(edition)).distinct()


def published_curated(spark: SparkSession, published: str) -> DataFrame:
    """The published curated table as of the last refresh, with its month and edition."""
    listed = _editions(spark, published)
    last = listed.agg(F.max("number")).first()[0]
    current = listed.filter((F.col("number") == last) & F.col("event_month").isNotNull())
    schema = ", ".join(
        ["email string, customerName string, birthDay_date date, serialNumber string, event_ts timestamp"]
        + ["x double, y double, z double, distanceFromObject int, event_month string, edition string"]
    )
    table = spark.read.schema(schema).parquet(f"{published}/curated")
    return table.join(current.select("event_month", "edition"), ["event_month", "edition"], "left_semi")


def is_published(spark: SparkSession, published: str) -> bool:
    return _editions(spark, published) is not None


def publish(curated: DataFrame, published: str) -> None:
    """Publish the first curated table."""
    _write_edition(curated, "first", published)
    _list_editions(_months_of(curated.sparkSession, "first", published), "first", 0, published)


def apply_changes(changes: DataFrame, handoff: str, published: str) -> bool:
    """Bring the published table up to date by ``changes``, once for each ``handoff``.

    Only months with changes are written. Returns whether the hand-off was new.
    """
    spark = changes.sparkSession
    listed = _editions(spark, published)
    if not listed.filter(F.col("handoff") == F.lit(handoff)).isEmpty():
        return False
    last = listed.agg(F.max("number")).first()[0]
    current = listed.filter((F.col("number") == last) & F.col("event_month").isNotNull())
    months = changes.select(_month("event_ts")).distinct()
    standing = published_curated(spark, published).join(months, "event_month", "left_semi")
    copies = standing.select(*CURATED_COLUMNS, F.lit(1).cast("long").alias("copies")).unionByName(
        changes.withColumnRenamed("copies_change", "copies")
    )
    copies = copies.groupBy(*CURATED_COLUMNS).agg(F.sum("copies").alias("copies")).filter(F.col("copies") > 0)
    rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    _write_edition(rows, handoff, published)
    kept = current.select("event_month", "edition").join(months, "event_month", "left_anti")
    _list_editions(kept.unionByName(_months_of(spark, handoff, published)), handoff, last + 1, published)
    return True
