"""Session helpers: shared work folder and recommended settings.

Jobs that must write intermediate or output tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is a
shared file system visible to every executor. Without the setting they use the
warehouse, which is shared as well.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions (one account can own a large share of all readings) and
    # turn a sort-merge join into a broadcast join when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    # One account can own a large share of all readings, also where a result per
    # account is aggregated right after the registry join: split it there too.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast only sides whose measured size is below this bound; larger
    # sides fall back to a shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # Streaming dedupe and join state lives in RocksDB (native memory and local
    # disk, checkpointed as changelogs) rather than on the JVM heap, so state
    # size is bounded by the watermark and the disk, not by executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of feed data on ``cores`` cores.

    Scans are split at 256 MB. Shuffles start with enough partitions for about
    128 MB each (at least two per core), and adaptive execution coalesces
    them down when the data after filtering and partial aggregation is smaller.
    """
    initial = max(2 * cores, -(-input_bytes // (128 * 1024 * 1024)))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
    }


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or else one in the warehouse: the same in every session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # Set in code instead: Spark then adds a folder of its own for each session.
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rpartition("/")[0]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strideline"


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from then on."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the shared folder."""
    return "/".join([shared_folder(spark), "strideline", *parts])


def folder_key(folder: str) -> str:
    """A short name for an input folder, the same in every session."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def local_session(app_name: str = "strideline", cores: str = "*", **conf: str) -> SparkSession:
    """A local session with the recommended settings, for laptops and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
