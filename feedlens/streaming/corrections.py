"""Hourly language counts of a live queue that stay right when posts arrive late, twice, or are deleted.

The state store holds, per post id, its first accepted delivery and since which
micro-batch the post and a delete notice for it are known. That tells for each id
that a batch touches whether the post counted before and whether it counts now.
The difference, 1 or -1, is added to its hour and language, so the work of a batch
grows with the batch alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.variant import integer_or_null
from feedlens.operators.languages import HOUR_MS, floor_to
from feedlens.operators.lookup import attach_names, dedupe_lookup
from feedlens.operators.parse import parse_lines
from feedlens.plans.deletions import MAY_BE_NOTICE
from feedlens.streaming.live import ARRIVAL, run_batches
from feedlens.streaming.sinks import read_batches, write_batch_once

CHANGES = "hour_ms BIGINT, lang STRING, change BIGINT"


def post_states_stream(deliveries: DataFrame) -> DataFrame:
    """Per post id that a batch touches: first (its hour and code), posted, deleted, touched.

    The last three are batch times: since when the post and its delete notice
    are known, and the batch at hand. Spark fixes the time per batch and
    replays a batch with the same one.
    """
    notice = F.when(F.col("value").rlike(MAY_BE_NOTICE), F.try_variant_get(F.try_parse_json("value"), "$.delete.status.id", "variant"))
    judged = parse_lines(deliveries).select(
        *ARRIVAL, floor_to("timestamp_ms", HOUR_MS).alias("hour_ms"), "lang", "post_id", integer_or_null(notice).alias("deleted_id"),
        F.current_timestamp().alias("now"))
    post = F.struct(F.col("post_id").alias("id"), F.lit(False).alias("is_notice"))
    named = F.struct(F.col("deleted_id").alias("id"), F.lit(True).alias("is_notice"))
    events = judged.select(*ARRIVAL, "hour_ms", "lang", "now", F.inline(F.array(post, named))).filter("id IS NOT NULL")
    is_post = ~F.col("is_notice")
    return events.groupBy("id").agg(
        F.min_by(F.struct("hour_ms", "lang"), F.when(is_post, F.struct("now", *ARRIVAL))).alias("first"),
        F.min(F.when(is_post, F.col("now"))).alias("posted"), F.min(F.when(~is_post, F.col("now"))).alias("deleted"),
        F.max("now").alias("touched"))


def count_changes(states: DataFrame) -> DataFrame:
    """hour_ms, lang, change: what one batch's touched posts add to the counts or take away."""
    before = (F.col("posted") < F.col("touched")) & (F.col("deleted").isNull() | (F.col("deleted") >= F.col("touched")))
    now = F.col("posted").isNotNull() & F.col("deleted").isNull()
    change = F.coalesce(now, F.lit(False)).cast("int") - F.coalesce(before, F.lit(False)).cast("int")
    changed = states.select("first.hour_ms", "first.lang", change.alias("change")).filter("change != 0")
    return changed.groupBy("hour_ms", "lang").agg(F.sum("change").alias("change")).filter("change != 0")


def run_corrected_counts(deliveries: DataFrame, store: str, once: bool = True) -> StreamingQuery:
    """Keep the counts below ``store`` current; every micro-batch records its changes exactly once."""
    return run_batches(post_states_stream(deliveries), f"{store}/checkpoint",
                       lambda states, batch_id: write_batch_once(count_changes(states), f"{store}/changes", batch_id), "update", once)


def read_corrected_counts(spark: SparkSession, store: str, names: DataFrame) -> DataFrame:
    """hour_ms, language, n_posts: the recorded changes added up, for hours and languages that have posts left."""
    changes = read_batches(spark, f"{store}/changes")
    changes = spark.createDataFrame([], CHANGES) if changes is None else changes
    codes = changes.groupBy("hour_ms", "lang").agg(F.sum("change").alias("change"))
    named = attach_names(codes, dedupe_lookup(names))
    return named.groupBy("hour_ms", "language").agg(F.sum("change").alias("n_posts")).filter("n_posts > 0")
