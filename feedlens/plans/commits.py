"""Commit records for jobs that add to a table over several runs.

A run writes its rows under a folder of its own (``batch=<id>``) and only
then writes a commit record naming the batch and the input files it
covered. Readers see committed batches only, so a run cut short leaves no
visible rows, and a restart skips files already committed. Batch ids are
fresh for every run, so no run ever removes or rewrites another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch STRING, seq BIGINT, source_file STRING"


def new_batch_id() -> str:
    """A fresh batch id; the letter prefix keeps partition discovery reading it as a string."""
    return "b" + uuid.uuid4().hex


def read_commits(spark: SparkSession, store: str) -> DataFrame:
    """Committed (batch, seq, source_file) rows; empty before the first commit."""
    try:
        return spark.read.parquet(f"{store}/_commits").select("batch", "seq", "source_file")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def pending_files(lines: DataFrame, commits: DataFrame, max_files: int | None = None) -> DataFrame:
    """Input files not yet committed, in name order, at most ``max_files``."""
    files = lines.select("source_file").distinct().join(
        commits.select("source_file"), "source_file", "left_anti"
    )
    if max_files is not None:
        files = files.orderBy("source_file").limit(max_files)
    return files


def plan_batch(spark: SparkSession, store: str, files: DataFrame, batch: str, seq: int) -> DataFrame:
    """Write the batch's file list once, so data and commit agree on it; returns it."""
    path = f"{store}/_plans/batch={batch}"
    files.select(F.lit(seq).cast("bigint").alias("seq"), "source_file").write.parquet(path)
    return spark.read.parquet(path)


def commit_batch(store: str, planned: DataFrame, batch: str) -> None:
    """Make a batch visible by writing its commit record (after its data is written).

    The record appears all at once when Spark commits the write job, so a
    crash while committing leaves the batch invisible, never half-visible.
    """
    planned.select("seq", "source_file").coalesce(1).write.parquet(f"{store}/_commits/batch={batch}")


def next_seq(commits: DataFrame) -> int:
    row = commits.agg(F.max("seq").alias("m")).first()
    return 0 if row["m"] is None else int(row["m"]) + 1


def committed(data: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows of committed batches only (``data`` has a ``batch`` partition column)."""
    return data.join(commits.select("batch").distinct(), "batch", "left_semi")
