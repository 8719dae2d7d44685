"""Session helpers: shared scratch folders and a session builder for command-line use."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep durable state write below this folder, which
    on a cluster must be reachable from every executor (HDFS, S3, ...).
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``SparkContext.checkpoint`` has a folder, using ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with :func:`fresh_dir` and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The cache that the checkpoint copies from is dropped again, so a later
    query over the same tables reads them anew.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if an output folder exists, before anything is written below it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(f"output folder {path} exists")


def build_session(app_name: str = "feedlens", master: str | None = None, web_ui: bool = False) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC); the web UI stays off unless asked for."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "true" if web_ui else "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
