"""Counting, ranking and share helpers over count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens import UNDETERMINED


def count_by(df: DataFrame, key: str, name: str = "n_posts") -> DataFrame:
    """Rows per key value, NULL being its own group. Partial aggregation absorbs hot keys."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str, value: str = "n_posts") -> DataFrame:
    """Sum a count column per key; keeps only non-zero sums."""
    return (
        df.groupBy(key)
        .agg(F.sum(value).cast("bigint").alias(value))
        .filter(F.col(value) != 0)
    )


def ranked(
    counts: DataFrame,
    k: int,
    value: str,
    key: str,
    largest: bool = True,
    rank_column: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``value``, ties by ``key`` ascending.

    Runs as a bounded top-k (TakeOrderedAndProject), never a full sort; the
    rank is numbered on the k rows that remain.
    """
    primary = F.col(value).desc() if largest else F.col(value).asc()
    order = [primary, F.col(key).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_column), *counts.columns
    )


def undetermined_share(counts: DataFrame, label: str = UNDETERMINED, value: str = "n_posts") -> DataFrame:
    """One row: the count named ``label`` (0 if absent), the total, and their ratio.

    The ratio is a double, unrounded, NULL when the total is 0.
    """
    undetermined = F.coalesce(F.sum(F.when(F.col("language") == label, F.col(value))), F.lit(0))
    total = F.coalesce(F.sum(value), F.lit(0))
    return counts.agg(
        undetermined.cast("bigint").alias("undetermined"), total.cast("bigint").alias("total")
    ).select(
        "undetermined", "total",
        F.try_divide(F.col("undetermined").cast("double"), F.col("total").cast("double")).alias("ratio"),
    ).select(
        "undetermined", "total",
        F.when(F.col("total") != 0, F.col("ratio")).alias("ratio"),
    )
