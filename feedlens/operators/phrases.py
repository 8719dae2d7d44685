"""What posts talk about: frequent word pairs and trending hashtags.

Counts are summed before they are ranked, and Spark cuts each task's rows to
the first ``k`` of a group before it brings the group together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTER_HOUR_MS = 900_000


def top_per_group(counts: DataFrame, group: str, count: str, ties: list[str], k: int) -> DataFrame:
    """``counts`` with a ``rank`` from 1 to ``k`` in each group, largest ``count`` first, ties in ascending order."""
    order = Window.partitionBy(group).orderBy(F.desc(count), *ties)
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def frequent_word_pairs(named: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of neighbouring words per language: language, rank, word1, word2, n_pairs."""
    words = F.filter(F.split(F.lower("text"), "[ \t\n\r]+"), lambda w: w != "")
    follow = F.zip_with(F.col("words"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    pairs = named.select("language", words.alias("words")).select("language", F.inline(follow)).filter("word2 IS NOT NULL")
    counts = pairs.groupBy("language", "word1", "word2").agg(F.count(F.lit(1)).alias("n_pairs"))
    return top_per_group(counts, "language", "n_pairs", ["word1", "word2"], k).select("language", "rank", "word1", "word2", "n_pairs")


def hashtags(value: Column) -> Column:
    """The different hashtags of a raw post, in lower case; empty if it has none or they aren't a list."""
    entries = F.try_variant_get(F.try_parse_json(value), "$.entities.hashtags", "array<variant>")
    texts = F.filter(F.transform(entries, lambda e: F.try_variant_get(e, "$.text", "variant")), lambda t: F.schema_of_variant(t) == "STRING")
    names = F.transform(texts, lambda t: F.lower(F.try_variant_get(t, "$", "string")))
    return F.array_distinct(F.filter(names, lambda n: n != ""))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Posts per hashtag in hours that start every 15 minutes: window_start_ms, hashtag, n_posts.

    ``posts`` has the raw line in ``value``, and ``timestamp_ms``.
    """
    moment = F.col("timestamp_ms")
    latest = F.try_subtract(moment, F.pmod(moment, F.lit(QUARTER_HOUR_MS)))
    starts = F.array(*[F.try_subtract(latest, F.lit(i * QUARTER_HOUR_MS)) for i in range(4)])
    tagged = posts.select(starts.alias("starts"), F.explode(hashtags(F.col("value"))).alias("hashtag"))
    windows = tagged.select(F.explode("starts").alias("window_start_ms"), "hashtag").filter("window_start_ms IS NOT NULL")
    return windows.groupBy("window_start_ms", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))


def trending_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each window: window_start_ms, rank, hashtag, n_posts."""
    return top_per_group(counts, "window_start_ms", "n_posts", ["hashtag"], k).select("window_start_ms", "rank", "hashtag", "n_posts")
