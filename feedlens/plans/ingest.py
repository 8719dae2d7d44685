"""Ingestion jobs: the posts table and quarantine, in one pass or file by file.

Accepted lines become rows of a posts table with a declared schema;
rejected non-empty lines go to a quarantine table with their reason;
empty lines go nowhere. Both tables are written by one pass over the dump,
as the two ``kind`` partitions of one Parquet dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.parse import POST_COLUMNS, POST_SCHEMA, parse_lines
from feedlens.plans import commits as C
from feedlens.operators.users import merge_profiles, profile_aggregates

POSTS_TABLE_SCHEMA = "line_id BIGINT, " + POST_SCHEMA
QUARANTINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no BIGINT, value STRING, reject_reason STRING"
PROFILE_COLUMNS = ["user_id", "user_name", "followers_count", "first_post_ms", "last_post_ms", "n_posts"]


@dataclass
class IngestCounts:
    attempts: int
    valid: int
    failed: int


def _split_rows(parsed: DataFrame) -> DataFrame:
    """One dataset for both tables: post columns on accepted rows, raw text on rejected ones."""
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        F.when(ok, F.lit("post")).otherwise(F.lit("reject")).alias("kind"),
        "line_id", *POST_COLUMNS, "source_file", "line_no",
        F.when(~ok, F.col("value")).alias("value"), "reject_reason",
    )


def write_ingest(lines: DataFrame, path: str) -> IngestCounts:
    """Parse ``lines`` once and write posts and quarantine under ``path``; returns the run's counts.

    The counts are observed while the rows are written, so they cost no
    extra scan.
    """
    obs = Observation("ingest")
    failed = F.col("reject_reason").isNotNull()
    parsed = parse_lines(lines).observe(
        obs,
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~failed).alias("valid"),
        F.count_if(failed).alias("failed"),
    )
    _split_rows(parsed).write.partitionBy("kind").parquet(path)
    m = obs.get
    return IngestCounts(int(m["attempts"]), int(m["valid"]), int(m["failed"]))


# All columns of a written dataset. Declared, a dump without posts or rejects reads as empty tables.
INGEST_SCHEMA = POSTS_TABLE_SCHEMA + ", source_file STRING, line_no BIGINT, value STRING, reject_reason STRING, kind STRING"


def _columns(schema: str) -> list[str]:
    return [field.strip().split(" ")[0] for field in schema.split(",")]


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The posts table written by :func:`write_ingest`, with its declared schema."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).filter("kind = 'post'").select(*_columns(POSTS_TABLE_SCHEMA))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`write_ingest`."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).filter("kind = 'reject'").select(*_columns(QUARANTINE_SCHEMA))


def ingest_posts(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame, IngestCounts]:
    """Write posts and quarantine under ``output`` and record the run's counts.

    Returns the posts table, the quarantine table and the counts; the
    counts are also written to ``<output>/run_counts``.
    """
    counts = write_ingest(lines, f"{output}/tables")
    spark.createDataFrame(
        [(counts.attempts, counts.valid, counts.failed)], "attempts BIGINT, valid BIGINT, failed BIGINT"
    ).coalesce(1).write.parquet(f"{output}/run_counts")
    return read_posts(spark, f"{output}/tables"), read_quarantine(spark, f"{output}/tables"), counts


def ingest_new_files(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None) -> int:
    """One incremental run: ingest the files of ``lines`` not committed yet; returns how many.

    ``lines`` has the ``feed_lines`` columns; each ``source_file`` arrives
    whole. The run plans its files, writes their rows under a batch folder
    of its own, then commits. A stop at any point leaves either a committed
    batch or an invisible one whose files the next run picks up again.
    """
    done = C.read_commits(spark, store)
    pending = C.pending_files(lines, done, max_files)
    if pending.isEmpty():
        return 0
    batch = C.new_batch_id()
    planned = C.plan_batch(spark, store, pending, batch, C.next_seq(done))
    n_files = planned.count()
    todo = lines.join(planned.select("source_file"), "source_file", "left_semi")
    write_ingest(todo, f"{store}/data/batch={batch}")
    C.commit_batch(store, planned, batch)
    return n_files


def _committed_kind(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    done = C.read_commits(spark, store)
    if done.isEmpty():
        return spark.createDataFrame([], schema)
    data = spark.read.schema(INGEST_SCHEMA + ", batch STRING").parquet(f"{store}/data")
    return C.committed(data.filter(F.col("kind") == kind), done).select(*_columns(schema))


def read_ingested_posts(spark: SparkSession, store: str) -> DataFrame:
    """All committed posts of an incremental store."""
    return _committed_kind(spark, store, "post", POSTS_TABLE_SCHEMA)


def read_ingested_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """All committed quarantine rows of an incremental store."""
    return _committed_kind(spark, store, "reject", QUARANTINE_SCHEMA)


def upsert_profiles(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None) -> int:
    """Merge the accepted posts of new files into the account table; returns files merged.

    Each run writes a complete new version of the table (current version
    merged with the new files' per-account aggregates) and then commits it.
    Files already merged are skipped, so rerunning over the same files
    leaves the table unchanged.
    """
    done = C.read_commits(spark, store)
    pending = C.pending_files(lines, done, max_files)
    if pending.isEmpty():
        return 0
    batch = C.new_batch_id()
    planned = C.plan_batch(spark, store, pending, batch, C.next_seq(done))
    todo = lines.join(planned.select("source_file"), "source_file", "left_semi")
    new_posts = parse_lines(todo).filter(F.col("reject_reason").isNull())
    update = profile_aggregates(new_posts)
    current = _current_profiles(spark, store, done)
    merged = update if current is None else merge_profiles(current, update)
    merged.write.parquet(f"{store}/versions/batch={batch}")
    C.commit_batch(store, planned, batch)
    return planned.count()


def _current_profiles(spark: SparkSession, store: str, done: DataFrame) -> DataFrame | None:
    latest = done.orderBy(F.col("seq").desc()).select("batch").first()
    if latest is None:
        return None
    return spark.read.parquet(f"{store}/versions/batch={latest['batch']}")


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The latest committed account table: one row per user_id."""
    current = _current_profiles(spark, store, C.read_commits(spark, store))
    if current is None:
        return spark.createDataFrame(
            [], "user_id BIGINT, user_name STRING, followers_count BIGINT, first_post_ms BIGINT, "
            "last_post_ms BIGINT, n_posts BIGINT",
        )
    return current.select(*PROFILE_COLUMNS)
