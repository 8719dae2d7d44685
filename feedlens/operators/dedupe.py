"""Removing repeated deliveries of the same post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_COLUMNS = ["line_id", "user_id", "followers_count", "timestamp_ms", "lang"]


def first_per_post(
    posts: DataFrame,
    order: tuple[str, ...] = ("source_file", "line_no"),
    columns: list[str] = FIRST_COLUMNS,
    count_name: str | None = "n_lines",
) -> DataFrame:
    """One row per post_id with ``columns`` from its first row in ``order``.

    Written as an aggregate (``min_by``), so copies are reduced map-side and a
    post repeated many times never gathers in one task.
    """
    first = F.min_by(F.struct(*columns), F.struct(*[F.col(c) for c in order]))
    aggs = [first.alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = posts.groupBy("post_id").agg(*aggs)
    return out.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in columns], *([count_name] if count_name else []))
