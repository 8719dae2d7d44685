"""Words whose hourly use suddenly jumps, by a burst model with two states.

In every hour a word is either normal, used by the share p of posts that it has
over the whole period, or bursting, at twice that share. An hour costs the
negative logarithm of its count's likelihood, and each start of a burst costs the
logarithm of the number of hours. The cheapest sequence of states is found for
many words at once, hour by hour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.dedupe import first_per_post
from feedlens.operators.languages import HOUR_MS, floor_to
from feedlens.session import saved

CELLS_AT_ONCE = 1 << 20
BURSTS = "word string, first_hour_ms long, last_hour_ms long, n_posts long"


def bursting_hours(used: np.ndarray, posts: np.ndarray) -> np.ndarray:
    """Which hours of each word burst, from its posts per hour (a row per word) and all posts per hour."""
    share = used.sum(axis=1) / posts.sum()
    gain = used * math.log(2) + (posts - used) * np.log((1 - 2 * share) / (1 - share))[:, None]
    start, words, hours = math.log(len(posts)), *used.shape
    # Costs beyond those of a word that is always normal. Every bursting hour adds next to nothing, which settles ties.
    normal, burst = np.zeros(words), np.full(words, np.inf)
    stays, ends = np.zeros((hours, words), bool), np.zeros((hours, words), bool)
    for hour in range(hours):
        ends[hour], stays[hour] = burst < normal, burst < normal + start
        normal, burst = np.minimum(normal, burst), np.minimum(normal + start, burst) - gain[:, hour] + 1e-9
    found, state = np.zeros((hours, words), bool), burst < normal
    for hour in reversed(range(hours)):
        found[hour] = state
        state = np.where(state, stays[hour], ends[hour])
    return found.T


def bursting_words(posts: DataFrame) -> DataFrame:
    """word, first_hour_ms, last_hour_ms, n_posts: every burst of every word.

    Each post counts once, by its first line, and a word once per post. Words
    are what white space separates, in lower case. Hours without posts are
    skipped. Words in half of all posts or more never burst.
    """
    firsts = first_per_post(posts, columns=["text", "timestamp_ms"], count_name=None).filter("text IS NOT NULL")
    firsts = saved(firsts.select(floor_to("timestamp_ms", HOUR_MS).alias("hour_ms"), "text"))
    per_hour = sorted(firsts.groupBy("hour_ms").agg(F.count(F.lit(1))).collect())  # one row per hour
    hours, sizes = (np.array([row[i] for row in per_hour], np.int64) for i in (0, 1))
    words = F.array_distinct(F.filter(F.split(F.lower("text"), "[ \t\n\r]+"), lambda w: w != ""))
    counts = firsts.select("hour_ms", F.explode(words).alias("word")).groupBy("word", "hour_ms").agg(F.count(F.lit(1)).alias("n"))
    per_word = counts.groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("hour_ms", "n")).alias("used"))
    # A post gains at most ln 2 and a burst costs the logarithm of the hours, so rarer words can't burst.
    least = math.log2(max(len(hours), 1))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS_AT_ONCE // max(len(hours), 1))
        for batch in batches:
            for part in (batch.iloc[i : i + step] for i in range(0, len(batch), step)):
                used = np.zeros((len(part), len(hours)), np.int64)
                for row, cells in zip(used, part["used"]):
                    row[np.searchsorted(hours, [c["hour_ms"] for c in cells])] = [c["n"] for c in cells]
                edges = np.diff(np.pad(bursting_hours(used, sizes), ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (word, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
                sums = np.pad(used.cumsum(axis=1), ((0, 0), (1, 0)))
                yield pd.DataFrame({"word": part["word"].to_numpy()[word], "first_hour_ms": hours[first], "last_hour_ms": hours[end - 1],
                                    "n_posts": sums[word, end] - sums[word, first]})

    return per_word.filter((F.col("total") > least) & (2 * F.col("total") < int(sizes.sum()))).select("word", "used").mapInPandas(find, BURSTS)
