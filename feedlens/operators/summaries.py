"""Small mergeable summaries: follower quantiles per day, and audiences that languages share.

A summary has a bounded size however many posts it covers, and summaries of
parts add up to one of the whole. So longer periods and unions are answered from
stored summaries, without reading posts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.languages import utc_day

# Entries kept per level of a quantile summary. Ranks are off by about 0.1% of the rows, and not at all up to this many.
QUANTILE_ENTRIES = 4096
# Hashes kept per set summary, as a power of two. Shared accounts are off by about 0.6% of the geometric mean of shared and all.
SET_ENTRIES = 15


def follower_summaries(named: DataFrame) -> DataFrame:
    """One summary of the posters' follower counts per UTC day and language: day, language, summary."""
    return named.groupBy(utc_day("timestamp_ms").alias("day"), "language").agg(
        F.kll_sketch_agg_bigint("followers_count", QUANTILE_ENTRIES).alias("summary"))


def follower_quantiles(summaries: DataFrame) -> DataFrame:
    """day, language, n_posts, median_followers, p99_followers, from stored summaries.

    Each language also has a row with a NULL day for the whole period.
    """
    whole = summaries.groupBy("language").agg(F.kll_merge_agg_bigint("summary", QUANTILE_ENTRIES).alias("summary"))
    rows = summaries.unionByName(whole, allowMissingColumns=True)

    def quantile(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("summary", F.lit(share))

    return rows.select("day", "language", F.kll_sketch_get_n_bigint("summary").alias("n_posts"),
                       quantile(0.5).alias("median_followers"), quantile(0.99).alias("p99_followers"))


def audience_summaries(named: DataFrame) -> DataFrame:
    """One summary of the accounts that post in each language: language, accounts."""
    return named.groupBy("language").agg(F.theta_sketch_agg("user_id", SET_ENTRIES).alias("accounts"))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """language_a, language_b, est_shared, est_either: accounts that use both and at least one of every two languages."""
    a = summaries.select(F.col("language").alias("language_a"), F.col("accounts").alias("a"))
    b = summaries.select(F.col("language").alias("language_b"), F.col("accounts").alias("b"))
    return a.join(b, F.col("language_a") < F.col("language_b")).select(
        "language_a", "language_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("est_shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(SET_ENTRIES))).alias("est_either"))
