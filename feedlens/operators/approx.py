"""Approximate answers in bounded memory: distinct counts, frequent names and shares.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
built map-side and merged, so memory per group is fixed.
Frequent names come from a mergeable frequent-items sketch. Every answer covers
all posts in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens import UNDETERMINED

def approx_distinct(df: DataFrame, column: str, lg_k: int = 16, name: str = "est") -> DataFrame:
    """One row: estimated distinct non-NULL values of ``column`` (0 on empty input).

    A HyperLogLog sketch of 2^lg_k slots: about 1.04 / sqrt(2^lg_k) relative
    error (0.4% at the default), a few tens of KB per task whatever the input.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))
    return df.agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name))


def approx_distinct_by(df: DataFrame, key: str, column: str, lg_k: int = 15, name: str = "est") -> DataFrame:
    """Per ``key``: estimated distinct ``column`` values from a mergeable HLL sketch of 2^lg_k slots."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint").alias(name)
    )


def heavy_hitters(named: DataFrame, min_share: float = 0.0075, key: str = "language", tracked: int = 10_000) -> DataFrame:
    """Names that hold at least ``min_share`` of all rows: ``key``, est_posts.

    One pass with a frequent-items sketch of ``tracked`` counters, merged over
    tasks. The default cut sits between the 0.5% a name must exceed to be
    worth reporting and the 1% at which it must be reported.
    """
    most = int(1 / min_share) + 1
    found = named.agg(
        F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    items = found.select("_total", F.explode("_top").alias("_item"))
    return items.filter(F.col("_item.count") >= F.lit(min_share) * F.col("_total")).select(
        F.col("_item.item").alias(key), F.col("_item.count").cast("bigint").alias("est_posts")
    )


def share_of(named: DataFrame, label: str = UNDETERMINED) -> DataFrame:
    """One row: the share of posts named ``label`` (NULL with no posts)."""
    return named.agg(
        F.try_divide(
            F.count_if(F.col("language") == label).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("est_ratio")
    )
