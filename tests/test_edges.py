"""Empty inputs, ties and other edges, on small tables built in the test."""

from feedlens.operators import audit as A
from feedlens.operators import languages as L
from feedlens.operators.approx import approx_distinct, share_of
from feedlens.operators.parse import accepted_posts, parse_lines
from feedlens.operators.stats import ranked, undetermined_share

LINES = "line_id BIGINT, source_file STRING, line_no BIGINT, value STRING"
NAMES = "row_no BIGINT, iso639_2 STRING, code STRING, language STRING, name_fr STRING, name_de STRING"


def _post(i, lang):
    # Invented minimal posts.
    tail = "" if lang is None else ',"lang":"%s"' % lang
    return '{"id":%d,"user":{"id":%d,"followers_count":1},"timestamp_ms":"%d"%s}' % (i, i % 3, 1000 * i, tail)


def test_empty_feed(spark):
    lines = spark.createDataFrame([], LINES)
    names = spark.createDataFrame([(2, "eng", "en", "English", None, None)], NAMES)
    parsed = parse_lines(lines)
    assert [tuple(r) for r in A.audit_counts(parsed).collect()] == [(0, 0, 0)]
    assert A.sample_rejects(parsed).collect() == []
    report = A.audit_report(parsed).orderBy("report_line").collect()
    assert [r["line"] for r in report] == ["# Total tweets: 0", "# Parsing attempts: 0", "# Failed attempts: 0", "Erroring Tweets content:"]
    counts = L.language_counts(accepted_posts(parsed), names)
    assert counts.collect() == []
    assert [tuple(r) for r in undetermined_share(counts).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in approx_distinct(accepted_posts(parsed), "post_id").collect()] == [(0,)]
    assert [tuple(r) for r in share_of(L.post_languages(accepted_posts(parsed), names)).collect()] == [(None,)]


def test_only_empty_lines_and_no_misses(spark):
    rows = [(1, "f", 1, ""), (2, "f", 2, ""), (3, "f", 3, _post(3, "en"))]
    lines = spark.createDataFrame(rows, LINES)
    names = spark.createDataFrame([(2, "eng", "en", "English", None, None)], NAMES)
    parsed = parse_lines(lines)
    assert [tuple(r) for r in A.audit_counts(parsed).collect()] == [(1, 1, 0)]
    share = undetermined_share(L.language_counts(accepted_posts(parsed), names)).collect()
    assert [tuple(r) for r in share] == [(0, 1, 0.0)]
    files = A.file_audit(parse_lines(lines, keep_empty=True)).collect()
    assert [tuple(r) for r in files] == [("f", 3, 1, 1, 0, 3)]


def test_ties_rank_by_name_and_undetermined_is_ranked(spark):
    langs = ["en", "fr", "fr", "xx", "xx", None, "en", "de"]
    lines = spark.createDataFrame([(i, "f", i, _post(i, l)) for i, l in enumerate(langs)], LINES)
    names = spark.createDataFrame([
        (2, "eng", "en", "English", None, None),
        (3, "fre", "fr", "French", None, None),
        (4, "ger", "de", "German", None, None),
        (5, "fra", "fr", "French (again)", None, None),
        (6, "", "", "Nobody", None, None),
    ], NAMES)
    counts = L.language_counts(accepted_posts(parse_lines(lines)), names)
    top = [tuple(r) for r in ranked(counts, 10, "n_posts", "language").collect()]
    assert top == [(1, "Undetermined", 3), (2, "English", 2), (3, "French (again)", 2), (4, "German", 1)]
    bottom = [tuple(r) for r in ranked(counts, 2, "n_posts", "language", largest=False).collect()]
    assert bottom == [(1, "German", 1), (2, "English", 2)]
    fan = {r["language"]: r["n_posts"] for r in L.fanout_language_counts(accepted_posts(parse_lines(lines)), names).collect()}
    assert fan == {"English": 2, "French": 2, "French (again)": 2, "German": 1, "Undetermined": 3}
