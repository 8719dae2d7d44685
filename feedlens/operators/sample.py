"""Exact-size uniform samples per group, without gathering any group in one task.

Every row gets a pseudo-random priority from a hash of its id and a seed;
a group's sample is its ``k`` rows of smallest priority, which is a uniform
draw without replacement and the same on every rerun. To find them without
sorting whole groups, each group first keeps only rows under a priority
cut sized from its count to pass about ``4k`` rows; the ``k`` smallest of
those are exactly the ``k`` smallest of the group. A group whose cut passes
fewer than ``min(k, n)`` rows (vanishingly rare) is redone with a wider cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.lookup import small_side
from feedlens.session import saved

_SPAN = float(1 << 53)


def priority(id_column: str, seed: int) -> F.Column:
    """A uniform pseudo-random number in [0, 1) from a row id and a seed."""
    bits = F.xxhash64(F.col(id_column), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_SPAN)


def sample_per_group(df: DataFrame, group: str, id_column: str, k: int = 100, seed: int = 7, oversample: float = 4.0) -> DataFrame:
    """``min(k, n)`` distinct rows of every group, uniformly at random, reproducible by ``seed``."""
    keyed = df.withColumn("_p", priority(id_column, seed))
    sizes = saved(keyed.groupBy(group).agg(F.count(F.lit(1)).alias("_n")))
    widen = 1.0
    while True:
        cuts = sizes.select(
            group, "_n", F.least(F.lit(1.0), F.lit(oversample * widen * k) / F.col("_n")).alias("_cut")
        )
        # One row per group: broadcast when the group table is small, so the
        # large side is never shuffled; otherwise a plain join.
        kept = keyed.join(small_side(cuts), group).filter(F.col("_p") < F.col("_cut"))
        passed = kept.groupBy(group).agg(F.count(F.lit(1)).alias("_kept"))
        short = sizes.join(passed, group, "left").filter(
            F.coalesce(F.col("_kept"), F.lit(0)) < F.least(F.col("_n"), F.lit(k))
        )
        if short.isEmpty():
            break
        widen *= 4.0
    order = Window.partitionBy(group).orderBy("_p", id_column)
    picked = kept.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k)
    return picked.select(*df.columns)
