"""What each filter of a cleaning chain really removes, whatever its place in the chain.

Filters overlap, so what one removes depends on those before it. The audit
treats them as players of a removal game: the worth of a coalition is the number
of documents that at least one of its filters fails. Its Hart-Mas-Colell
potential is P(S) = (worth(S) + the sum of P(S without i) over i in S) / |S|,
and a filter's Shapley value, its share of all removals, is P(all) minus
P(all without it). What a filter removes at its step of an order is the worth of
the filters up to it minus the worth of those before it.

Documents are counted by the set of filters they fail before anything is
gathered, so a part of the table arrives at its audit as 2^n rows at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_dir

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself; each column is true where the text fails.

    A: under 100 words. B: under 80% of its words are distinct. C: over 10% of
    its characters are A-Z. D: it holds one of ``#$%&*|``. Words are runs of
    characters other than space and 0x09-0x0D, and their case matters.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, empty if null) and one boolean column per filter A to E, for every document.

    E fails texts that a document with a smaller id has too. A null text is an
    empty one. A document with a null id neither fails E nor makes others fail it.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "filter-failures")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(text).items()],
    ).write.parquet(path)
    judged = spark.read.parquet(path)
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # The id is part of the key, so thousands of copies of one text don't meet in one task.
    known = judged.filter("doc_id IS NOT NULL").join(first, ["digest", "doc_id"], "left").withColumn("E", F.col("first").isNull())
    return known.drop("digest", "first").unionByName(
        judged.filter("doc_id IS NULL").drop("digest").withColumn("E", F.lit(False)))


def potentials(worth: list[int], scale: int) -> list[int]:
    """``scale`` times the potential of every coalition, from the worth of each.

    A coalition's number has the bit of each of its filters set. ``scale`` is
    the factorial of the number of filters, which makes every value whole.
    """
    found = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(len(worth).bit_length() - 1) if coalition >> i & 1]
        found[coalition] = (scale * worth[coalition] + sum(found[coalition - bit] for bit in members)) // len(members)
    return found


def _worth(failing: Iterable[int], counts: Iterable[int], filters: int) -> list[int]:
    """For every coalition, how many documents at least one of its filters fails."""
    pairs = list(zip(failing, counts))
    return [sum(n for failed, n in pairs if failed & coalition) for coalition in range(1 << filters)]


def _audit(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    everything, orders = (1 << len(filters)) - 1, factorial(len(filters))

    def run(counts: pd.DataFrame) -> pd.DataFrame:
        columns = ("n_docs", "n_good", "n_toxic")
        docs, good, toxic = (_worth(counts["failing"].tolist(), counts[c].tolist(), len(filters)) for c in columns)
        total, potential = int(counts["n_docs"].sum()), potentials(docs, orders)
        rows = []
        for order in permutations(filters):
            before = 0
            for step, name in enumerate(order, 1):
                bit = 1 << filters.index(name)
                after = before | bit
                removed = docs[after] - docs[before]
                rows.append((
                    counts["part"].iloc[0], "".join(order), step, total - docs[after], removed, docs[bit] - removed,
                    docs[everything] - docs[everything - bit], good[after] - good[before], toxic[after] - toxic[before],
                    potential[everything] - potential[everything - bit],
                ))
                before = after
        return pd.DataFrame(rows, columns=[field.split()[0] for field in AUDIT.split(", ")])
    return run


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Audit every order of ``filters`` within each part; one row per part, order and step.

    ``failures`` has ``doc_id``, ``part`` and a boolean column per filter, named
    by its letter. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a
    document counts as good or toxic if any of its rows says 1.

    ``kept``: documents left after the step. ``removed``: those it removes.
    ``redundant``: those its filter fails but earlier ones removed.
    ``unique_fails``: those only its filter fails. ``good_lost`` and
    ``toxic_lost``: removed ones so labelled. ``shapley``: its filter's
    removals summed over all orders. Without documents there are no rows.
    """
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failing = sum((F.col(name).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = failures.select("doc_id", "part", failing.alias("failing")).join(marks, "doc_id", "left").groupBy("part", "failing").agg(
        F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic"))
    return counts.groupBy("part").applyInPandas(_audit(filters), AUDIT)
