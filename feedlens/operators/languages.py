"""Per-language views of accepted posts.

Each post gets one language name through the deduplicated lookup (see
:mod:`feedlens.operators.lookup`); these functions aggregate by that name.
All aggregations are partial-then-final, so a language holding a third of
the posts costs one row per task in the shuffle, not its posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens import UNDETERMINED
from feedlens.operators.lookup import attach_names, code_lookup_join, dedupe_lookup
from feedlens.operators.stats import count_by, sum_by

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def floor_to(ms_column: str, unit_ms: int):
    """Round epoch milliseconds down to a whole unit (UTC), exactly, negatives included."""
    ms = F.col(ms_column)
    return ms - F.pmod(ms, F.lit(unit_ms))


def utc_day(ms_column: str):
    """The UTC day of epoch milliseconds, NULL outside the years 1 to 9999."""
    days = floor_to(ms_column, DAY_MS) / F.lit(DAY_MS)
    return F.date_from_unix_date(F.when(days.between(-719_162, 2_932_896), days).cast("int"))


def post_languages(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts with a ``language`` column from the deduplicated lookup (never NULL)."""
    return attach_names(posts, dedupe_lookup(names))


def language_counts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts per language name through the deduplicated lookup: language, n_posts."""
    return sum_by(attach_names(count_by(posts, "lang"), dedupe_lookup(names)), "language")


def fanout_language_counts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Per-code counts joined to every usable lookup row, summed by name.

    A code in several lookup rows is counted once per row; misses add to
    ``Undetermined``. Posts are aggregated by code before the join, so only
    one row per code is shuffled.
    """
    return sum_by(code_lookup_join(count_by(posts, "lang"), names), "language")


def fanout_inflation(dedup_counts: DataFrame, fanout_counts: DataFrame) -> DataFrame:
    """Name by name: n_dedup, n_fanout and the extra posts the fan-out report adds."""
    a = dedup_counts.select("language", F.col("n_posts").alias("n_dedup"))
    b = fanout_counts.select("language", F.col("n_posts").alias("n_fanout"))
    both = a.join(b, "language", "full")
    return both.select(
        "language",
        F.coalesce("n_dedup", F.lit(0)).cast("bigint").alias("n_dedup"),
        F.coalesce("n_fanout", F.lit(0)).cast("bigint").alias("n_fanout"),
    ).withColumn("extra", F.col("n_fanout") - F.col("n_dedup"))


def distinct_users_per_language(named: DataFrame) -> DataFrame:
    """language, n_users (distinct user_id), n_posts."""
    return named.groupBy("language").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_posts")
    )


def retweet_share_by_language(named: DataFrame) -> DataFrame:
    """language, n_posts, n_retweets and share = n_retweets / n_posts."""
    return named.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets")
    ).withColumn("share", F.col("n_retweets").cast("double") / F.col("n_posts").cast("double"))


def daily_language_counts(named: DataFrame) -> DataFrame:
    """Posts per UTC day of posting and language name: day, language, n_posts."""
    day = utc_day("timestamp_ms")
    return named.groupBy(day.alias("day"), "language").agg(F.count(F.lit(1)).alias("n_posts"))


def hourly_undetermined_share(named: DataFrame, label: str = UNDETERMINED) -> DataFrame:
    """Per UTC hour of posting: hour_ms, total, undetermined, ratio."""
    return named.groupBy(floor_to("timestamp_ms", HOUR_MS).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("language") == label).alias("undetermined"),
    ).withColumn("ratio", F.col("undetermined").cast("double") / F.col("total").cast("double"))
