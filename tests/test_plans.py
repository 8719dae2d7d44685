"""Physical plan properties the jobs rely on for scale."""

import pytest

from feedlens.plans import catalog as C
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    C.parse_feed, C.audit_counts, C.count_by_code, C.language_counts, C.fanout_counts, C.top_languages,
    C.bottom_languages, C.undetermined_ratio, C.file_audit, C.dedupe_posts, C.user_profiles,
    C.distinct_users_per_language, C.most_retweeted_users, C.top_users_by_posts, C.sample_rejects,
])
def test_no_python_and_one_parse_per_scan(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)
    scans = text.count("feed_lines.parquet")
    assert text.count("parseJson") == scans


def test_names_come_from_a_broadcast_lookup(spark):
    text = plan(C.language_counts(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_rankings_are_bounded_top_k(spark):
    for job in (C.top_languages, C.bottom_languages, C.sample_rejects, C.top_users_by_posts):
        assert "TakeOrderedAndProject" in plan(job(spark, data_dir("sf0.01")))


def test_fanout_joins_after_aggregating_codes(spark):
    text = plan(C.fanout_counts(spark, data_dir("sf0.01")))
    join_at = text.index("SortMergeJoin")
    assert "partial_count" in text[join_at:]


def test_scan_reads_only_the_needed_column(spark):
    text = plan(C.count_by_code(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:string>" in text
