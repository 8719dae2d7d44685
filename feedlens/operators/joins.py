"""Joins that keep frequent keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent if more than one row in this many holds it, so there are fewer frequent keys than this.
FREQUENT_ONE_IN = 1000
# Fewer rows than this never make a key frequent: one task handles them at once.
FEW = 1000
SPREAD = 64


def frequent_keys(counts: DataFrame, key: list[str], total: int, count: str = "n") -> DataFrame:
    """The keys that hold more than a thousandth of ``total`` rows, given the number of rows per key."""
    return counts.filter(F.col(count) > max(total / FREQUENT_ONE_IN, FEW)).select(*key)


def join_to_one(many: DataFrame, one: DataFrame, key: list[str], frequent: DataFrame, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join ``many`` rows per key to ``one`` row per key; ``how`` is inner or left.

    Rows of a frequent key are dealt to ``spread`` tasks, and its one row is
    copied to each. ``frequent`` comes from :func:`frequent_keys`, which bounds
    its size, so it is broadcast; without any it is a plain join.
    """
    if frequent.isEmpty():
        return many.join(one, key, how)
    marked = F.broadcast(frequent.select(*key, F.lit(True).alias("_frequent")))
    slot = F.when(F.col("_frequent"), F.pmod(F.xxhash64(*many.columns), F.lit(spread)).cast("int")).otherwise(0)
    slots = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    dealt = many.join(marked, key, "left").withColumn("_slot", slot).drop("_frequent")
    copies = one.join(marked, key, "left").withColumn("_slot", F.explode(slots)).drop("_frequent")
    return dealt.join(copies, [*key, "_slot"], how).drop("_slot")
