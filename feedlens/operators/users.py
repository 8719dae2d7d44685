"""Account-level views: profiles, heavy posters and most retweeted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.stats import ranked


def profile_aggregates(posts: DataFrame, order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """One row per user_id from its posts.

    user_name and followers_count come from the post with the largest
    timestamp_ms, ties going to the later row in ``order``; also
    first_post_ms, last_post_ms and n_posts. The winning post's order
    columns are kept (``latest_key``) so partial results can be merged.
    """
    latest_key = F.struct(F.col("timestamp_ms"), *[F.col(c) for c in order])
    latest = F.max_by(F.struct("user_name", "followers_count", latest_key.alias("key")), latest_key)
    return posts.groupBy("user_id").agg(
        latest.alias("_latest"),
        F.min("timestamp_ms").alias("first_post_ms"),
        F.max("timestamp_ms").alias("last_post_ms"),
        F.count(F.lit(1)).alias("n_posts"),
    ).select(
        "user_id", "_latest.user_name", "_latest.followers_count", "first_post_ms", "last_post_ms",
        "n_posts", F.col("_latest.key").alias("latest_key"),
    )


def merge_profiles(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two profile tables of :func:`profile_aggregates` shape, keyed by user_id."""
    both = current.unionByName(update)
    latest = F.max_by(F.struct("user_name", "followers_count", "latest_key"), "latest_key")
    return both.groupBy("user_id").agg(
        latest.alias("_latest"),
        F.min("first_post_ms").alias("first_post_ms"),
        F.max("last_post_ms").alias("last_post_ms"),
        F.sum("n_posts").cast("bigint").alias("n_posts"),
    ).select(
        "user_id", "_latest.user_name", "_latest.followers_count", "first_post_ms", "last_post_ms",
        "n_posts", "_latest.latest_key",
    )


def top_users_by_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most posts: rank, user_id, n_posts, share of all posts.

    The total is a scalar subquery, computed once by its own aggregate.
    """
    counts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    total = posts.agg(F.count(F.lit(1)).cast("double")).scalar()
    return ranked(counts, k, "n_posts", "user_id").select(
        "rank", "user_id", "n_posts", (F.col("n_posts") / total).alias("share")
    )


def most_retweeted_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts retweeted most: rank, retweeted_user_id, n_retweets, n_retweeters."""
    retweets = posts.filter(F.col("is_retweet") & (F.col("retweeted_user_id") != 0))
    per_user = retweets.groupBy("retweeted_user_id").agg(
        F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("user_id").alias("n_retweeters")
    )
    return ranked(per_user, k, "n_retweets", "retweeted_user_id")
