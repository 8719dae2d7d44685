"""Reports follow their input, and ingestion copes with one-sided dumps."""

import pytest

from feedlens.plans import catalog as C
from feedlens.plans import ingest, reports

LINES = "line_id BIGINT, source_file STRING, line_no BIGINT, value STRING"
NAMES = [(2, "eng", "en", "English", None, None)]
NAME_SCHEMA = "row_no BIGINT, iso639_2 STRING, code STRING, language STRING, name_fr STRING, name_de STRING"


def _lines(spark, first, n, text=None):
    # Invented minimal posts.
    post = '{"id":%d,"user":{"id":1,"followers_count":1},"timestamp_ms":"%d","lang":"en"}'
    return spark.createDataFrame([(i, "d/2025-01-01/00.jsonl", i, text or post % (i, i)) for i in range(first, first + n)], LINES)


def test_reports_see_files_that_landed_since(spark, scratch):
    names = spark.createDataFrame(NAMES, NAME_SCHEMA)
    table, totals = f"{scratch}/feed_lines.parquet", []
    for run in range(2):
        _lines(spark, 100 * run, 50).write.mode("append").parquet(table)
        lines = spark.read.parquet(table)
        found = [reports.language_report_broadcast(lines, names, f"{scratch}/a{run}"), reports.language_report_join(lines, names, f"{scratch}/b{run}")]
        audit = reports.ingest_audit(lines, f"{scratch}/c{run}").collect()
        totals.append([r.collect()[0]["n_posts"] for r in found] + [sorted(r["line"] for r in audit)[-1]])
    assert [t[:2] for t in totals] == [[50, 50], [100, 100]]
    assert totals[1][2] == "Erroring Tweets content:" or "100" in totals[1][2]
    assert spark.read.text(f"{scratch}/b1/joined").collect()[0][0] == "(100,English)"
    with pytest.raises(FileExistsError):
        reports.language_report_broadcast(spark.read.parquet(table), names, scratch)


@pytest.mark.parametrize("good, bad", [(3, 0), (0, 3), (0, 0)])
def test_ingest_of_one_sided_dumps(spark, scratch, good, bad):
    lines = _lines(spark, 0, good).unionByName(_lines(spark, 10, bad, "{")) if good + bad else spark.createDataFrame([], LINES)
    posts, rejects, _ = ingest.ingest_posts(spark, lines, f"{scratch}/out")
    assert (posts.count(), rejects.count()) == (good, bad)


def test_live_queue_as_folder(spark, scratch):
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    spark.read.parquet(f"{base}/live_lines.parquet").repartition(3).write.parquet(f"{scratch}/live_lines.parquet")
    assert C.stream_audit_counts(spark, scratch).collect() == C.stream_audit_counts(spark, base).collect()


def test_days_far_outside_the_calendar_are_null(spark):
    from feedlens.operators.languages import utc_day

    days = spark.createDataFrame([(0,), (9 * 10**18,)], "ms BIGINT").select(utc_day("ms").alias("d")).collect()
    assert [str(r["d"]) for r in days] == ["1970-01-01", "None"]
