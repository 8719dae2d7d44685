"""Streaming jobs over queue deliveries.

A delivery has ``delivery_id``, ``topic_partition``, ``queue_offset``,
``received_at`` and the raw line ``value``; arrival order is
(received_at, delivery_id). Every job judges lines with the same parser as
the batch jobs and keeps its progress in a checkpoint, so it can be stopped
and restarted at any time. Results go to exactly-once sinks: Spark's file
sink for the posts tables, and :mod:`feedlens.streaming.sinks` for
``foreachBatch`` outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens import UNDETERMINED
from feedlens.operators.languages import HOUR_MS, floor_to
from feedlens.operators.lookup import attach_names, dedupe_lookup
from feedlens.operators.parse import POST_COLUMNS, POST_SCHEMA, parse_lines
from feedlens.operators.phrases import hashtag_counts
from feedlens.streaming.sinks import read_batches, read_latest_batch, write_batch_once

DELIVERY_SCHEMA = (
    "delivery_id BIGINT, topic_partition INT, queue_offset BIGINT, received_at TIMESTAMP, value STRING"
)
ARRIVAL = ("received_at", "delivery_id")


def read_deliveries(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of deliveries landing as Parquet files in ``folder``, with a declared schema."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def judged(deliveries: DataFrame) -> DataFrame:
    """Non-empty deliveries with the post columns and reject_reason."""
    return parse_lines(deliveries)


def named(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted deliveries with a language name from the static, deduplicated lookup."""
    posts = judged(deliveries).filter(F.col("reject_reason").isNull())
    return attach_names(posts, dedupe_lookup(names))


def run_batches(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str, once: bool) -> StreamingQuery:
    """Start a job that hands every micro-batch to ``sink``; with ``once`` it stops when the queue is drained."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def latest(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The newest recorded snapshot of a complete-mode job (empty before the first batch)."""
    snap = read_latest_batch(spark, store)
    return spark.createDataFrame([], schema) if snap is None else snap


# Running counters


def audit_counts_stream(deliveries: DataFrame) -> DataFrame:
    """attempts, valid, failed over all non-empty deliveries so far."""
    failed = F.col("reject_reason").isNotNull()
    return judged(deliveries).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~failed).alias("valid"), F.count_if(failed).alias("failed")
    )


def reject_counts_stream(deliveries: DataFrame) -> DataFrame:
    """reject_reason, n_lines over rejected deliveries so far."""
    rejected = judged(deliveries).filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n_lines"))


def language_counts_stream(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """language, n_posts over accepted deliveries so far."""
    return named(deliveries, names).groupBy("language").agg(F.count(F.lit(1)).alias("n_posts"))


def undetermined_ratio_stream(deliveries: DataFrame, names: DataFrame, label: str = UNDETERMINED) -> DataFrame:
    """undetermined, total and ratio (NULL while total is 0) over accepted deliveries so far."""
    counts = named(deliveries, names).agg(
        F.count_if(F.col("language") == label).alias("undetermined"), F.count(F.lit(1)).alias("total")
    )
    return counts.withColumn(
        "ratio", F.try_divide(F.col("undetermined").cast("double"), F.col("total").cast("double"))
    )


def hourly_language_counts_stream(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """hour_ms, language, n_posts by event-time hour, however late a delivery arrives."""
    posts = named(deliveries, names)
    return posts.groupBy(floor_to("timestamp_ms", HOUR_MS).alias("hour_ms"), "language").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def watermarked_language_counts_stream(deliveries: DataFrame, names: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Event-time hourly counts that drop deliveries more than ``delay`` behind the stream.

    State for an hour is dropped once the watermark passes its end, so
    memory stays bounded by the delay, not by the stream's length.

    A post dated after its arrival, as by a clock that runs ahead, moves the
    stream no further than its arrival does, and is still counted in its own
    hour. Such an hour may come in parts, told apart by ``window_ms``; add them up.
    """
    posts = named(deliveries, names)
    event_time = F.timestamp_millis(F.greatest(F.least("timestamp_ms", F.unix_millis("received_at")), F.lit(0)))
    windows = posts.withColumn("event_time", event_time).withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 hour").alias("w"), floor_to("timestamp_ms", HOUR_MS).alias("hour_ms"), "language"
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    return windows.select(F.unix_millis(F.col("w.start")).alias("window_ms"), "hour_ms", "language", "n_posts")


def hashtag_counts_stream(deliveries: DataFrame) -> DataFrame:
    """window_start_ms, hashtag, n_posts over accepted deliveries so far, however late they arrive."""
    return hashtag_counts(judged(deliveries).filter(F.col("reject_reason").isNull()))


def run_snapshot_job(
    stream: DataFrame, store: str, once: bool = True, shape: Callable[[DataFrame], DataFrame] = lambda result: result
) -> StreamingQuery:
    """Run a complete-mode aggregate, recording a snapshot after every micro-batch.

    ``shape`` turns the whole current result into the rows to record, such as a ranking.
    """
    return run_batches(stream, f"{store}/checkpoint", lambda df, bid: write_batch_once(shape(df), f"{store}/result", bid), "complete", once)


def run_update_job(stream: DataFrame, store: str, once: bool = True, keys: list[str] | None = None,
                   snapshot_every: int = 20) -> StreamingQuery:
    """Run an update-mode aggregate, recording each micro-batch's changed rows.

    With ``keys``, every ``snapshot_every`` batches the sink also records the
    whole current table, so readers need only the newest snapshot and the
    batches after it, however long the stream has run.
    """
    result = f"{store}/result"

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, result, batch_id)
        if keys and batch_id % snapshot_every == snapshot_every - 1:
            table = _current_rows(df.sparkSession, store, keys)
            if table is not None:
                write_batch_once(table, f"{store}/snapshots", batch_id)

    return run_batches(stream, f"{store}/checkpoint", sink, "update", once)


def _current_rows(spark: SparkSession, store: str, keys: list[str]) -> DataFrame | None:
    log = read_batches(spark, f"{store}/result")
    if log is None:
        return None
    snapshots = read_batches(spark, f"{store}/snapshots")
    if snapshots is not None:
        last = snapshots.agg(F.max("batch_id")).first()[0]
        base = snapshots.filter(F.col("batch_id") == last)
        log = base.unionByName(log.filter(F.col("batch_id") > last))
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest_row = F.max_by(F.struct(*value_cols), "batch_id")
    return log.groupBy(*keys).agg(latest_row.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols]
    )


def read_updates(spark: SparkSession, store: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of an update-mode job: each key's row from its latest batch."""
    rows = _current_rows(spark, store, keys)
    return spark.createDataFrame([], schema) if rows is None else rows


# Tables kept current from the stream


def _split_deliveries(deliveries: DataFrame) -> DataFrame:
    parsed = judged(deliveries)
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        F.when(ok, F.lit("post")).otherwise(F.lit("reject")).alias("kind"),
        "delivery_id", *POST_COLUMNS, F.when(~ok, F.col("value")).alias("value"), "reject_reason",
    )


def run_ingest(deliveries: DataFrame, store: str, once: bool = True) -> StreamingQuery:
    """Append accepted posts and rejected deliveries to one Parquet dataset, split by ``kind``.

    Spark's file sink logs every committed file, so after any number of
    restarts each delivery is in the output exactly once.
    """
    writer = (
        _split_deliveries(deliveries)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", f"{store}/tables")
        .option("checkpointLocation", f"{store}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def read_ingested(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(posts, quarantine) written by :func:`run_ingest`, committed files only."""
    rows = spark.read.schema(f"delivery_id BIGINT, {POST_SCHEMA}, value STRING, reject_reason STRING, kind STRING").parquet(f"{store}/tables")
    posts = rows.filter(F.col("kind") == "post").select("delivery_id", *POST_COLUMNS)
    quarantine = rows.filter(F.col("kind") == "reject").select("delivery_id", "value", "reject_reason")
    return posts, quarantine


DEDUPE_COLUMNS = ["delivery_id", "user_id", "followers_count", "timestamp_ms", "lang"]


def first_deliveries_stream(deliveries: DataFrame) -> DataFrame:
    """Per post_id: its first accepted delivery in arrival order, kept in the state store.

    ``_since`` and ``_seen`` are the timestamps of the first and the latest
    micro-batch that held the post (Spark fixes ``current_timestamp`` per
    batch and replays a batch with the same value), so a post is new in a
    batch exactly when the two are equal.
    """
    posts = judged(deliveries).filter(F.col("reject_reason").isNull()).withColumn(
        "_batch_time", F.current_timestamp()
    )
    first = F.min_by(F.struct(*DEDUPE_COLUMNS), F.struct(*ARRIVAL))
    return posts.groupBy("post_id").agg(
        first.alias("_first"), F.min("_batch_time").alias("_since"), F.max("_batch_time").alias("_seen")
    )


def run_dedupe(deliveries: DataFrame, store: str, once: bool = True) -> StreamingQuery:
    """Emit each post_id once, from its first accepted delivery in arrival order.

    Which posts were seen before lives in the state store, keyed by post_id,
    so a batch costs in proportion to its own rows; later copies, however
    late, only update that state and emit nothing.
    """
    out = f"{store}/result"

    def emit(updates: DataFrame, batch_id: int) -> None:
        new = updates.filter(F.col("_since") == F.col("_seen")).select(
            "post_id", *[F.col(f"_first.{c}").alias(c) for c in DEDUPE_COLUMNS]
        )
        write_batch_once(new, out, batch_id)

    return run_batches(first_deliveries_stream(deliveries), f"{store}/checkpoint", emit, "update", once)


def profile_updates_stream(deliveries: DataFrame) -> DataFrame:
    """Per user_id: latest name and follower count (largest timestamp_ms, then later arrival), last_post_ms, n_posts."""
    posts = judged(deliveries).filter(F.col("reject_reason").isNull())
    key = F.struct("timestamp_ms", *ARRIVAL)
    latest = F.max_by(F.struct("user_name", "followers_count"), key)
    return posts.groupBy("user_id").agg(
        latest.alias("_l"), F.max("timestamp_ms").alias("last_post_ms"), F.count(F.lit(1)).alias("n_posts")
    ).select("user_id", "_l.user_name", "_l.followers_count", "last_post_ms", "n_posts")
