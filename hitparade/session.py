"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and skewed joins are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (seen entry ids) lives in RocksDB on local disk, not in the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MB = 1 << 20


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings sized for a cluster reading ``input_bytes`` with ``cores`` task slots.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's data fits in executor memory with room to spill; the initial
    shuffle partition count is generous (input size over target size, at
    least twice the cores) and adaptive execution coalesces small ones.
    Joins broadcast only sides measured below 64 MB at run time, and skewed
    join partitions (over 4x the median and 512 MB) are split.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MB),
    }


def build_session(master: str = "local[*]", app_name: str = "hitparade",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` must be a folder that every executor can reach; it is
    only applied when the cluster does not already name one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and state.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Jobs write below it and never outside.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    return path.rstrip("/")


def has_work_dir(spark: SparkSession) -> bool:
    """True when the session names a shared work folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"
