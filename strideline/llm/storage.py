"""Cut a plan's lineage by writing it to the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideline import session


def shared_folder(spark: SparkSession) -> str:
    """The session's shared work folder, which its checkpoints use from now on if they had none."""
    folder = session.shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from then on.

    Spark removes the files when the rows are no longer in use if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is true.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()

