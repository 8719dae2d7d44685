"""Audits of a parse: counters, reject samples, reasons and per-file health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_HEADER = ["# Total tweets: ", "# Parsing attempts: ", "# Failed attempts: "]
REJECTS_HEADING = "Erroring Tweets content:"


def audit_counts(parsed: DataFrame) -> DataFrame:
    """One row over parsed non-empty lines: attempts, valid, failed (zeros when empty)."""
    failed = F.col("reject_reason").isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~failed).alias("valid"),
        F.count_if(failed).alias("failed"),
    )


def sample_rejects(parsed: DataFrame, n: int = 15, order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """The first ``n`` rejected lines in input order: sample_no, line_id, value, reject_reason.

    A bounded top-n over the rejects; nothing else leaves the executors.
    """
    rejects = parsed.filter(F.col("reject_reason").isNotNull())
    order_cols = [F.col(c).asc() for c in order]
    top = rejects.orderBy(*order_cols).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("sample_no"),
        "line_id", "value", "reject_reason",
    )


def audit_report(parsed: DataFrame, n: int = 15) -> DataFrame:
    """The audit report as numbered lines (report_line, line).

    Lines 1-3 are the three counters, line 4 a heading, then up to ``n``
    rejected lines unchanged, in input order.
    """
    counts = audit_counts(parsed)
    values = [F.col("valid"), F.col("attempts"), F.col("failed")]
    header = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("report_line"), F.concat(F.lit(text), v.cast("string")).alias("line"))
                    for i, (text, v) in enumerate(zip(REPORT_HEADER, values))
                ],
                F.struct(F.lit(4).alias("report_line"), F.lit(REJECTS_HEADING).alias("line")),
            )
        )
    )
    sample = sample_rejects(parsed, n).select(
        (F.col("sample_no") + 4).alias("report_line"), F.col("value").alias("line")
    )
    return header.unionByName(sample).select(F.col("report_line").cast("int"), "line")


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected lines per reason: reject_reason, n_lines, example_line_id (smallest line_id)."""
    return (
        parsed.filter(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("example_line_id"))
    )


def file_audit(parsed_with_empty: DataFrame) -> DataFrame:
    """Per source_file: lines, attempts, valid, failed, max_line_no, in one pass.

    Takes ``parse_lines(lines, keep_empty=True)``, so empty lines count
    towards ``lines`` only.
    """
    attempt = F.col("attempted")
    failed = F.col("reject_reason").isNotNull()
    return parsed_with_empty.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(attempt).alias("attempts"),
        F.count_if(attempt & ~failed).alias("valid"),
        F.count_if(failed).alias("failed"),
        F.max("line_no").alias("max_line_no"),
    )


def file_line_gaps(lines: DataFrame) -> DataFrame:
    """Per source_file: rows, distinct line numbers, the largest, and how many are missing or repeated.

    A whole file numbered from 1 has ``missing_lines`` = ``repeated_lines`` =
    0; a truncated or re-sent file shows up here before it skews any count.
    """
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file.select(
        "source_file", "rows", "distinct_lines", "max_line_no",
        (F.col("max_line_no") - F.col("distinct_lines")).alias("missing_lines"),
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_lines"),
    )


# Dump files are named after their arrival hour: .../YYYY-MM-DD/HH.jsonl
ARRIVAL_HOUR_PATTERN = r"(\d{4}-\d{2}-\d{2})/(\d{2})\.jsonl(?:\.\w+)?$"


def arrival_hour_ms(source_file: str = "source_file"):
    """Epoch milliseconds of the hour a dump file is named after (NULL if the name does not say)."""
    day = F.regexp_extract(F.col(source_file), ARRIVAL_HOUR_PATTERN, 1)
    hour = F.regexp_extract(F.col(source_file), ARRIVAL_HOUR_PATTERN, 2)
    days = F.unix_date(F.to_date(F.when(day != "", day), "yyyy-MM-dd")).cast("bigint")
    return F.when(day != "", days * 86_400_000 + hour.cast("bigint") * 3_600_000)


def late_arrivals(posts: DataFrame) -> DataFrame:
    """Per arrival hour: posts, posts that arrived an hour or more after their hour of posting, and the worst lag.

    The lag of a post is its file's arrival hour minus the hour of its
    ``timestamp_ms``; the largest lags say how long a streaming watermark
    must wait to count almost everything. Posts of files whose name holds no
    hour are counted under a NULL hour.
    """
    arrived = arrival_hour_ms()
    posted = F.col("timestamp_ms") - F.pmod(F.col("timestamp_ms"), F.lit(3_600_000))
    lag_hours = ((arrived - posted) / F.lit(3_600_000)).cast("bigint")
    return (
        posts.select(arrived.alias("arrival_hour_ms"), lag_hours.alias("_lag"))
        .groupBy("arrival_hour_ms")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("_lag") >= 1).alias("n_late"),
            F.max("_lag").alias("max_lag_hours"),
        )
    )
