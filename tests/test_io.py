"""Readers, report files, incremental runs and upserts."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.parse import parse_lines
from feedlens.plans import ingest as I
from feedlens.plans import reports as R
from feedlens.sources import read_dump_lines, read_lookup_tsv
from feedlens.sources import tables as T
from tests.conftest import data_dir

B = '"user":{"id":2,"followers_count":3},"timestamp_ms":"4"'


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _read_text_dir(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_read_dump_lines_numbers_lines_in_file_order(spark, scratch):
    # Made-up dump files: two small ones and one split over several partitions.
    os.makedirs(scratch + "/dump")
    _write(scratch + "/dump/a.jsonl", '{"id":1,%s}\n\n{"id":2,%s}\n' % (B, B))
    _write(scratch + "/dump/b.jsonl", "not json\n")
    big = "".join('{"id":%d,%s,"lang":"x%05d"}\n' % (i, B, i) for i in range(3000))
    _write(scratch + "/dump/c.jsonl", big)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_dump_lines(spark, scratch + "/dump").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r["source_file"]), []).append((r["line_no"], r["value"]))
    assert sorted(by_file["a.jsonl"]) == [(1, '{"id":1,%s}' % B), (2, ""), (3, '{"id":2,%s}' % B)]
    assert by_file["b.jsonl"] == [(1, "not json")]
    c = sorted(by_file["c.jsonl"])
    assert [n for n, _ in c] == list(range(1, 3001))
    assert all(v.endswith('"lang":"x%05d"}' % (n - 1)) for n, v in c)
    assert len({r["line_id"] for r in lines}) == len(lines)


def test_read_lookup_tsv_by_position(spark, scratch):
    # A made-up lookup: header, empty code, repeated code, non-ASCII name,
    # empty last cell and a short row.
    _write(scratch + "/map.tsv", "\n".join([
        "iso639_2\tcode\tlanguage\tname_fr\tname_de",
        "spa\tes\tSpanish; Castilian\tespagnol\tSpanisch",
        "ace\t\tAchinese\taceh\tAcehnesisch",
        "fre\tfr\tFrench\tfrançais\tFranzösisch",
        "fra\tfr\tFrench\tfrançais\t",
        "nor\tno\tNorwegian Bokmål, (test)\tnorvégien\tNorwegisch",
        "xx\tzz",
    ]) + "\n")
    rows = {r["row_no"]: r.asDict() for r in read_lookup_tsv(spark, scratch + "/map.tsv").collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    assert rows[3]["code"] == "" and rows[5]["name_de"] == ""
    assert rows[6]["language"] == "Norwegian Bokmål, (test)"
    assert rows[7]["code"] == "zz" and rows[7]["language"] is None
    from feedlens.operators.lookup import usable_lookup

    export = usable_lookup(spark.createDataFrame(list(rows.values())))
    assert sorted(r["row_no"] for r in export.collect()) == [2, 4, 5, 6]


def test_report_files(spark, scratch):
    base = data_dir("sf0.01")
    lines, names = T.feed_lines(spark, base), T.language_names(spark, base)
    counts = {r["language"]: r["n_posts"] for r in R.language_report_broadcast(lines, names, scratch + "/b").collect()}
    top = _read_text_dir(scratch + "/b/top10")
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert top == ["(%d,%s)" % (n, name) for name, n in ranked]
    bottom = _read_text_dir(scratch + "/b/bottom10")
    assert bottom == ["(%d,%s)" % (n, name) for name, n in sorted(counts.items(), key=lambda kv: (kv[1], kv[0].encode()))[:10]]
    assert sorted(_read_text_dir(scratch + "/b/all")) == sorted("(%d,%s)" % (n, name) for name, n in counts.items())
    ratio = _read_text_dir(scratch + "/b/ratio")
    assert ratio == ["Ratio of undetermined/unknown tweets: %r" % (counts.get("Undetermined", 0) / sum(counts.values()))]
    with pytest.raises(Exception):
        R.language_report_broadcast(lines, names, scratch + "/b")

    R.language_report_join(lines, names, scratch + "/j")
    exported = _read_text_dir(scratch + "/j/map")
    usable = names.filter("code <> '' AND language <> ''").orderBy("row_no").collect()
    assert exported == ["(%s,%s)" % (r["code"], r["language"]) for r in usable]
    assert os.path.isdir(scratch + "/j/joined")

    report = R.ingest_audit(lines, scratch + "/a").orderBy("report_line").collect()
    assert _read_text_dir(scratch + "/a/audit") == [r["line"] for r in report]


def test_incremental_ingest_resumes_and_ignores_cut_batches(spark, scratch):
    base = data_dir("odd")
    lines = T.feed_lines(spark, base)
    store = scratch + "/inc"
    assert I.ingest_new_files(spark, lines, store, max_files=5) == 5
    # A run that stopped after writing rows but before committing them.
    stray = lines.join(lines.select("source_file").distinct().orderBy("source_file").limit(3), "source_file", "left_semi")
    I.write_ingest(stray, store + "/data/batch=bcut")
    while I.ingest_new_files(spark, lines, store, max_files=7):
        pass
    assert I.ingest_new_files(spark, lines, store) == 0
    full = scratch + "/full"
    I.write_ingest(lines, full)
    got = I.read_ingested_posts(spark, store)
    expected = I.read_posts(spark, full)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    q = I.read_ingested_quarantine(spark, store)
    assert q.exceptAll(I.read_quarantine(spark, full)).isEmpty()
    assert q.count() == I.read_quarantine(spark, full).count()


def test_upsert_profiles_rerun_leaves_table_unchanged(spark, scratch):
    base = data_dir("odd")
    lines = T.feed_lines(spark, base)
    store = scratch + "/profiles"
    assert I.upsert_profiles(spark, lines, store, max_files=10) == 10
    while I.upsert_profiles(spark, lines, store, max_files=25):
        pass
    first = I.read_profiles(spark, store)
    snapshot = first.collect()
    assert I.upsert_profiles(spark, lines, store) == 0
    assert sorted(I.read_profiles(spark, store).collect()) == sorted(snapshot)
    posts = parse_lines(lines).filter(F.col("reject_reason").isNull())
    assert first.count() == posts.select("user_id").distinct().count()


def test_reports_from_text_dumps_match_the_table(spark, scratch):
    """Round trip: write the feed table out as dump files, read them back as raw lines."""
    import pandas as pd

    base = data_dir("sf0.01")
    table = pd.read_parquet(base + "/feed_lines.parquet").sort_values(["source_file", "line_no"])
    for name, group in table.groupby("source_file"):
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(v + "\n" for v in group["value"]))
    lines = read_dump_lines(spark, os.path.join(scratch, "dumps"))
    back = {(os.path.relpath(r["source_file"].replace("file:", ""), scratch), r["line_no"]): r["value"] for r in lines.collect()}
    assert back == {(name, n): v for name, n, v in zip(table["source_file"], table["line_no"], table["value"])}

    names = T.language_names(spark, base)
    from_text = {r["language"]: r["n_posts"] for r in R.language_report_broadcast(lines, names).collect()}
    from_table = {r["language"]: r["n_posts"] for r in R.language_report_broadcast(T.feed_lines(spark, base), names).collect()}
    assert from_text == from_table
    audit_text = sorted(tuple(r) for r in R.ingest_audit(lines).collect())
    audit_table = sorted(tuple(r) for r in R.ingest_audit(T.feed_lines(spark, base)).collect())
    assert audit_text[:4] == audit_table[:4]


def test_lookup_tsv_round_trip(spark, scratch):
    """Write the lookup table as the tab-separated file it came from and read it back by position."""
    import pandas as pd

    from feedlens.operators.lookup import lookup_problems, usable_lookup

    base = data_dir("sf0.01")
    table = pd.read_parquet(base + "/language_names.parquet").sort_values("row_no")
    cols = ["iso639_2", "code", "language", "name_fr", "name_de"]
    out = ["\t".join(cols)]
    for r in table.itertuples(index=False):
        cells = [getattr(r, c) for c in cols]
        while cells and cells[-1] is None:
            cells.pop()
        out.append("\t".join("" if c is None else c for c in cells))
    assert list(table["row_no"]) == list(range(2, len(table) + 2))
    _write(scratch + "/names.tsv", "\n".join(out) + "\n")

    from_tsv = read_lookup_tsv(spark, scratch + "/names.tsv")
    from_table = T.language_names(spark, base)
    assert sorted(tuple(r) for r in usable_lookup(from_tsv).collect()) == sorted(tuple(r) for r in usable_lookup(from_table).collect())
    assert sorted(tuple(r) for r in lookup_problems(from_tsv).collect()) == sorted(tuple(r) for r in lookup_problems(from_table).collect())
    lines = T.feed_lines(spark, base)
    joined_tsv = {r["language"]: r["n_posts"] for r in R.language_report_join(lines, from_tsv).collect()}
    joined_table = {r["language"]: r["n_posts"] for r in R.language_report_join(lines, from_table).collect()}
    assert joined_tsv == joined_table
