"""The report jobs: ingest audit and the two language reports.

Each job reads a dump (a DataFrame of raw lines, from
:func:`feedlens.sources.read_dump_lines` or a ``feed_lines`` table), writes
its text reports under the caller's output folder and returns its main
result as a DataFrame. Output folders must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.operators.audit import audit_report
from feedlens.operators.languages import fanout_language_counts, language_counts
from feedlens.operators.lookup import usable_lookup
from feedlens.operators.parse import accepted_posts, parse_lines
from feedlens.operators.stats import ranked, undetermined_share
from feedlens.session import require_new_folder, saved
from feedlens.sinks.text import write_counts, write_lookup, write_ranking, write_ratio, write_report_lines


def ingest_audit(lines: DataFrame, output: str | None = None, sample_size: int = 15) -> DataFrame:
    """Audit report lines (report_line, line), written to ``<output>/audit`` when given.

    Two scans of the dump: one aggregate for the counters and one bounded
    top-n for the rejected-line sample.
    """
    report = audit_report(parse_lines(lines), sample_size)
    if output is None:
        return report
    require_new_folder(lines.sparkSession, output)
    report = saved(report)
    write_report_lines(report, f"{output}/audit")
    return report


def _write_language_reports(counts: DataFrame, output: str, k: int, all_dir: str) -> None:
    write_counts(counts, f"{output}/{all_dir}")
    write_ranking(ranked(counts, k, "n_posts", "language", largest=True), f"{output}/top{k}")
    write_ranking(ranked(counts, k, "n_posts", "language", largest=False), f"{output}/bottom{k}")
    write_ratio(undetermined_share(counts), f"{output}/ratio")


def language_report_broadcast(lines: DataFrame, names: DataFrame, output: str | None = None, k: int = 10) -> DataFrame:
    """Posts per language name via the deduplicated, broadcast lookup: language, n_posts.

    With ``output``, writes ``all/`` (every count), ``top10/``, ``bottom10/``
    and ``ratio/``. The dump is scanned once: the small count table is kept
    and every report is cut from it.
    """
    counts = language_counts(accepted_posts(parse_lines(lines)), names)
    if output is None:
        return counts
    require_new_folder(lines.sparkSession, output)
    counts = saved(counts)
    _write_language_reports(counts, output, k, "all")
    return counts


def language_report_join(lines: DataFrame, names: DataFrame, output: str | None = None, k: int = 10) -> DataFrame:
    """Per-code counts joined to every usable lookup row, summed by name: language, n_posts.

    Repeated lookup codes are counted once per row. With ``output``, also
    exports the cleaned lookup to ``map/`` and writes ``joined/``,
    ``top10/``, ``bottom10/`` and ``ratio/``.
    """
    counts = fanout_language_counts(accepted_posts(parse_lines(lines)), names)
    if output is None:
        return counts
    require_new_folder(lines.sparkSession, output)
    write_lookup(usable_lookup(names), f"{output}/map")
    counts = saved(counts)
    _write_language_reports(counts, output, k, "joined")
    return counts
