"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

A micro-batch may run again after a restart (Spark replays any batch
whose completion it had not yet recorded). Each attempt writes under a
folder of its own and then records the batch as done; a replay of a batch
already recorded writes nothing. Readers see recorded attempts only, so a
batch cut short is never visible and none is seen twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _done(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{store}/_done")
    except AnalysisException:
        return None


def batch_recorded(spark: SparkSession, store: str, batch_id: int) -> bool:
    done = _done(spark, store)
    return done is not None and not done.filter(F.col("batch_id") == batch_id).isEmpty()


def write_batch_once(df: DataFrame, store: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``store`` unless that batch is already recorded."""
    spark = df.sparkSession
    if batch_recorded(spark, store, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{store}/data/batch_id={batch_id}/attempt=a{attempt}")
    spark.createDataFrame([(f"a{attempt}",)], "attempt STRING").coalesce(1).write.parquet(
        f"{store}/_done/batch_id={batch_id}"
    )


def read_batches(spark: SparkSession, store: str) -> DataFrame | None:
    """All recorded rows with their ``batch_id``; None before the first batch."""
    done = _done(spark, store)
    if done is None:
        return None
    data = spark.read.option("basePath", f"{store}/data").parquet(f"{store}/data")
    return data.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_latest_batch(spark: SparkSession, store: str) -> DataFrame | None:
    """Rows of the most recent recorded batch (for sinks that write whole snapshots)."""
    done = _done(spark, store)
    if done is None:
        return None
    last = done.agg(F.max("batch_id")).first()[0]
    attempt = done.filter(F.col("batch_id") == last).first()["attempt"]
    return spark.read.parquet(f"{store}/data/batch_id={last}/attempt={attempt}")
