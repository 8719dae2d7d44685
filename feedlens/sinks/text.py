"""Tuple-text and report writers.

Outputs are folders of text part files, one line per row, as downstream
tools expect. Small ordered reports are written as a single part in order.
Spark's default save mode refuses an existing folder, so no run overwrites
another's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO_LABEL = "Ratio of undetermined/unknown tweets: "


def count_lines(counts: DataFrame, value: str = "n_posts", key: str = "language") -> Column:
    return F.format_string("(%d,%s)", F.col(value), F.col(key))


def write_counts(counts: DataFrame, path: str, value: str = "n_posts", key: str = "language") -> None:
    """Every row as '(count,name)', unordered, written in parallel."""
    counts.select(count_lines(counts, value, key).alias("value")).write.text(path)


def write_ordered(df: DataFrame, line: Column, order: list[Column], path: str) -> None:
    """A bounded, already small result as one ordered text part."""
    df.select(line.alias("value"), *[o.alias(f"_o{i}") for i, o in enumerate(order)]).coalesce(
        1
    ).sortWithinPartitions(*[f"_o{i}" for i in range(len(order))]).select("value").write.text(path)


def write_ranking(ranked: DataFrame, path: str, value: str = "n_posts", key: str = "language") -> None:
    """A ranking (with a ``rank`` column) as '(count,name)' lines in rank order."""
    write_ordered(ranked, count_lines(ranked, value, key), [F.col("rank")], path)


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Lookup pairs as '(code,language)' lines, written in parallel."""
    lookup.select(F.format_string("(%s,%s)", "code", "language").alias("value")).write.text(path)


def write_ratio(share: DataFrame, path: str) -> None:
    """The one-line ratio report; an undefined ratio (no posts) is written as NaN."""
    text = F.concat(F.lit(RATIO_LABEL), F.coalesce(F.col("ratio").cast("string"), F.lit("NaN")))
    share.select(text.alias("value")).coalesce(1).write.text(path)


def write_report_lines(report: DataFrame, path: str) -> None:
    """Numbered report lines (report_line, line) as one text file in order."""
    write_ordered(report, F.col("line"), [F.col("report_line")], path)
