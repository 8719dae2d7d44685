"""Accounts over time: versions of their profile, sessions of activity, and reach when retweeted.

All follow an account's posts in time order. One account can write a large
share of a dump, so its posts are ordered within slots of time, each by a task
of its own. Per account, only a few rows of each slot are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import saved

# Hours since 1970, rounded towards it; later moments never have an earlier slot.
SLOT = "timestamp_ms DIV 3600000"


def profile_history(posts: DataFrame, order: tuple[str, ...] = ("source_file", "line_no", "line_id")) -> DataFrame:
    """Every version of an account's name and follower count: user_id, from_ms, to_ms, user_name, followers_count.

    Of several posts of one moment the last in ``order`` counts. A version
    lasts until the next one starts; ``to_ms`` is NULL for the current one. A
    value that returns later starts a new version.
    """
    profile = F.max_by(F.struct("user_name", "followers_count"), F.struct(*order))
    seen = saved(posts.groupBy("user_id", "timestamp_ms").agg(profile.alias("profile"))).withColumn("slot", F.expr(SLOT))
    slots = Window.partitionBy("user_id").orderBy("slot")
    within = Window.partitionBy("user_id", "slot").orderBy("timestamp_ms")

    last = seen.groupBy("user_id", "slot").agg(F.max_by("profile", "timestamp_ms").alias("last"))
    carried = last.select("user_id", "slot", F.lag("last").over(slots).alias("carried"))
    versions = (
        seen.join(carried, ["user_id", "slot"])
        .withColumn("before", F.coalesce(F.lag("profile").over(within), "carried"))
        .filter("before IS NULL OR NOT profile <=> before")
    )
    first = versions.groupBy("user_id", "slot").agg(F.min("timestamp_ms").alias("first"))
    following = first.select("user_id", "slot", F.lead("first").over(slots).alias("following"))
    to_ms = F.coalesce(F.lead("timestamp_ms").over(within), "following")
    return versions.join(following, ["user_id", "slot"]).select(
        "user_id", F.col("timestamp_ms").alias("from_ms"), to_ms.alias("to_ms"), "profile.user_name", "profile.followers_count"
    )


def posting_sessions(posts: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Each account's posts cut where more than ``gap_ms`` pass without one: user_id, start_ms, end_ms, n_posts.

    ``n_posts`` counts different posts, so repeated lines change nothing.
    """
    def opens(moment: str, before: Column) -> Column:
        # The difference is NULL for a first post and beyond 64 bits.
        return F.when(F.coalesce(F.try_subtract(F.col(moment), before) > gap_ms, F.lit(True)), F.col(moment))

    moments = saved(posts.select("user_id", "post_id", "timestamp_ms").distinct()).withColumn("slot", F.expr(SLOT))
    within = Window.partitionBy("user_id", "slot").orderBy("timestamp_ms")
    placed = moments.withColumn("opens", opens("timestamp_ms", F.lag("timestamp_ms").over(within)))
    placed = placed.withColumn("run", F.max("opens").over(within)).drop("opens")

    # A slot holds few runs, so an account's runs are few even if its posts aren't.
    runs = placed.groupBy("user_id", "run").agg(F.max("timestamp_ms").alias("run_end"))
    across = Window.partitionBy("user_id").orderBy("run")
    runs = runs.withColumn("opens", opens("run", F.lag("run_end").over(across)))
    sessions = runs.select("user_id", "run", F.max("opens").over(across).alias("start_ms"))
    per_post = placed.join(sessions, ["user_id", "run"]).groupBy("user_id", "start_ms", "post_id").agg(F.max("timestamp_ms").alias("last"))
    return per_post.groupBy("user_id", "start_ms").agg(F.max("last").alias("end_ms"), F.count(F.lit(1)).alias("n_posts"))


def reach_at_retweet(posts: DataFrame, order: tuple[str, ...] = ("source_file", "line_no", "line_id")) -> DataFrame:
    """The original author's follower count at the moment of every retweet.

    Columns: line_id, post_id, retweeted_user_id, timestamp_ms,
    author_followers, observed_ms. An author is observed by the posts they
    write. The latest observation up to the retweet counts, of several at one
    moment the last in ``order``; both columns are NULL if there is none.
    """
    seen = F.struct("followers_count", F.col("timestamp_ms").alias("observed_ms"))
    observed = posts.select(
        F.col("user_id").alias("author"), "timestamp_ms", F.struct(*order).alias("place"), seen.alias("seen"), F.lit(False).alias("asks"))
    retweets = posts.filter(F.col("is_retweet") & (F.col("retweeted_user_id") != 0)).select(
        F.col("retweeted_user_id").alias("author"), "timestamp_ms", F.lit(True).alias("asks"), "line_id", "post_id")
    events = saved(observed.unionByName(retweets, allowMissingColumns=True)).withColumn("slot", F.expr(SLOT))
    # What is known of an author when a slot starts enters it as one more row. So a slot needs none of those before it.
    latest = events.groupBy("author", "slot").agg(F.max_by("seen", F.when(~F.col("asks"), F.struct("timestamp_ms", "place"))).alias("latest"))
    before = Window.partitionBy("author").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("author", "slot", F.last("latest", ignorenulls=True).over(before).alias("seen"), F.lit(False).alias("asks"))
    so_far = Window.partitionBy("author", "slot").orderBy(F.col("timestamp_ms").asc_nulls_first(), "asks", "place").rowsBetween(Window.unboundedPreceding, 0)
    known = events.unionByName(carried.filter("seen IS NOT NULL"), allowMissingColumns=True).withColumn("known", F.last("seen", ignorenulls=True).over(so_far))
    return known.filter("asks").select(
        "line_id", "post_id", F.col("author").alias("retweeted_user_id"), "timestamp_ms",
        F.col("known.followers_count").alias("author_followers"), "known.observed_ms")
