"""Whole-table checks of the jobs against the plain-Python model."""

from collections import Counter, defaultdict

import pytest

from feedlens.plans import catalog as C
from tests.conftest import data_dir
from tests.model import UND, Model

SCALES = ["sf0.01", "odd"]
_models = {}


def model(scale) -> Model:
    if scale not in _models:
        _models[scale] = Model(data_dir(scale))
    return _models[scale]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_audit_counts(spark, scale):
    m = model(scale)
    got = rows(C.audit_counts(spark, data_dir(scale)))
    valid = len(m.posts)
    assert got == [{"attempts": len(m.parsed), "valid": valid, "failed": len(m.parsed) - valid}]


@pytest.mark.parametrize("scale", SCALES)
def test_reject_reason_counts(spark, scale):
    m = model(scale)
    expected = {}
    for r in m.parsed:
        if r["reject_reason"]:
            n, first = expected.get(r["reject_reason"], (0, None))
            expected[r["reject_reason"]] = (n + 1, r["line_id"] if first is None else min(first, r["line_id"]))
    got = {r["reject_reason"]: (r["n_lines"], r["example_line_id"]) for r in rows(C.reject_reason_counts(spark, data_dir(scale)))}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_sample_rejects_and_audit_report(spark, scale):
    m = model(scale)
    rejects = [r for r in m.parsed if r["reject_reason"]]
    rejects.sort(key=lambda r: (r["source_file"].encode(), r["line_no"]))
    got = rows(C.sample_rejects(spark, data_dir(scale)))
    assert [(g["sample_no"], g["line_id"], g["value"], g["reject_reason"]) for g in sorted(got, key=lambda g: g["sample_no"])] == [
        (i + 1, r["line_id"], r["value"], r["reject_reason"]) for i, r in enumerate(rejects[:15])
    ]
    report = sorted(rows(C.ingest_audit(spark, data_dir(scale))), key=lambda r: r["report_line"])
    valid = len(m.posts)
    expected = [
        f"# Total tweets: {valid}",
        f"# Parsing attempts: {len(m.parsed)}",
        f"# Failed attempts: {len(m.parsed) - valid}",
        "Erroring Tweets content:",
    ] + [r["value"] for r in rejects[:15]]
    assert [r["line"] for r in report] == expected
    assert [r["report_line"] for r in report] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_ingest_cover_every_line(spark, scale):
    m = model(scale)
    q = rows(C.quarantine_rejects(spark, data_dir(scale)))
    assert sorted((r["line_id"], r["reject_reason"], r["value"]) for r in q) == sorted(
        (r["line_id"], r["reject_reason"], r["value"]) for r in m.parsed if r["reject_reason"]
    )
    posts = rows(C.ingest_posts(spark, data_dir(scale)))
    assert sorted(p["line_id"] for p in posts) == sorted(p["line_id"] for p in m.posts)
    by_id = {p["line_id"]: p for p in m.posts}
    for p in posts:
        for k, v in p.items():
            assert by_id[p["line_id"]][k] == v, (p["line_id"], k)


@pytest.mark.parametrize("scale", SCALES)
def test_file_audit(spark, scale):
    m = model(scale)
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in m.lines.itertuples(index=False):
        e = exp[r.source_file]
        e[0] += 1
        e[4] = max(e[4], r.line_no)
    for r in m.parsed:
        e = exp[r["source_file"]]
        e[1] += 1
        e[2 if r["reject_reason"] is None else 3] += 1
    got = {r["source_file"]: [r["lines"], r["attempts"], r["valid"], r["failed"], r["max_line_no"]] for r in rows(C.file_audit(spark, data_dir(scale)))}
    assert got == dict(exp)


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_queries(spark, scale):
    m = model(scale)
    assert sorted((r["row_no"], r["code"], r["language"]) for r in rows(C.lookup_export(spark, data_dir(scale)))) == sorted(
        (r["row_no"], r["code"], r["language"]) for r in m.usable
    )
    assert {r["code"]: (r["language"], r["row_no"]) for r in rows(C.dedupe_lookup(spark, data_dir(scale)))} == m.dedup
    problems = {r["row_no"]: r["reason"] for r in rows(C.lookup_validation(spark, data_dir(scale)))}
    usable_rows = {r["row_no"] for r in m.usable}
    assert set(problems) | usable_rows == {r["row_no"] for r in m.names}
    assert not set(problems) & usable_rows
    for r in m.names:
        if r["row_no"] in problems:
            assert problems[r["row_no"]] == ("missing_code" if r["code"] in (None, "") else "missing_language")


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_conflicts(spark, scale):
    m = model(scale)
    by_code, by_name = defaultdict(list), defaultdict(list)
    for r in m.usable:
        by_code[r["code"]].append(r["language"])
        by_name[r["language"]].append(r["code"])
    expected = {("repeated_code", c): (len(v), sorted(set(v))) for c, v in by_code.items() if len(v) >= 2}
    expected.update({("shared_name", n): (len(v), sorted(set(v))) for n, v in by_name.items() if len(set(v)) >= 2})
    got = {(r["kind"], r["value"]): (r["n_rows"], r["members"]) for r in rows(C.lookup_conflicts(spark, data_dir(scale)))}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_language_counts_and_rankings(spark, scale):
    m = model(scale)
    base = data_dir(scale)
    got = {r["language"]: r["n_posts"] for r in rows(C.language_report_broadcast(spark, base))}
    assert got == m.language_counts
    assert sum(got.values()) == len(m.posts)
    got_f = {r["language"]: r["n_posts"] for r in rows(C.language_report_join(spark, base))}
    assert got_f == m.fanout_counts
    rank = lambda df: sorted((r["rank"], r["language"], r["n_posts"]) for r in rows(df))
    assert rank(C.top_languages(spark, base)) == m.ranking(m.language_counts, 10, True)
    assert rank(C.bottom_languages(spark, base)) == m.ranking(m.language_counts, 10, False)
    assert rank(C.top_languages_fanout(spark, base)) == m.ranking(m.fanout_counts, 10, True)
    assert rank(C.bottom_languages_fanout(spark, base)) == m.ranking(m.fanout_counts, 10, False)
    for fn, counts in ((C.undetermined_ratio, m.language_counts), (C.undetermined_ratio_fanout, m.fanout_counts)):
        r = rows(fn(spark, base))[0]
        assert (r["undetermined"], r["total"], r["ratio"]) == m.share(counts)
    infl = {r["language"]: (r["n_dedup"], r["n_fanout"], r["extra"]) for r in rows(C.fanout_inflation(spark, base))}
    names = set(m.language_counts) | set(m.fanout_counts)
    assert infl == {n: (m.language_counts.get(n, 0), m.fanout_counts.get(n, 0), m.fanout_counts.get(n, 0) - m.language_counts.get(n, 0)) for n in names}


@pytest.mark.parametrize("scale", SCALES)
def test_code_level_queries(spark, scale):
    m = model(scale)
    base = data_dir(scale)
    assert {r["lang"]: r["n_posts"] for r in rows(C.count_by_code(spark, base))} == m.code_counts
    pl = {r["line_id"]: (r["post_id"], r["lang"], r["language"]) for r in rows(C.post_languages(spark, base))}
    assert pl == {p["line_id"]: (p["post_id"], p["lang"], m.name_of(p["lang"])) for p in m.posts}
    got = sorted((r["lang"] or "\0", r["row_no"] or 0, r["language"], r["n_posts"]) for r in rows(C.code_lookup_join(spark, base)))
    expected = []
    for lang, n in m.code_counts.items():
        hits = [r for r in m.usable if lang is not None and r["code"] == lang]
        if hits:
            expected += [(lang, r["row_no"], r["language"], n) for r in hits]
        else:
            expected.append((lang or "\0", 0, UND, n))
    assert got == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_breakdowns(spark, scale):
    m = model(scale)
    base = data_dir(scale)
    import datetime as dt

    daily, hourly, users, rts = Counter(), defaultdict(lambda: [0, 0]), defaultdict(set), defaultdict(lambda: [0, 0])
    for p in m.posts:
        name = m.name_of(p["lang"])
        day = dt.date(1970, 1, 1) + dt.timedelta(days=p["timestamp_ms"] // 86_400_000)
        daily[(day, name)] += 1
        h = hourly[p["timestamp_ms"] - p["timestamp_ms"] % 3_600_000]
        h[0] += 1
        h[1] += name == UND
        users[name].add(p["user_id"])
        rts[name][0] += 1
        rts[name][1] += bool(p["is_retweet"])
    assert {(r["day"], r["language"]): r["n_posts"] for r in rows(C.daily_language_counts(spark, base))} == dict(daily)
    assert {r["hour_ms"]: (r["total"], r["undetermined"], r["ratio"]) for r in rows(C.hourly_undetermined_share(spark, base))} == {
        k: (t, u, u / t) for k, (t, u) in hourly.items()
    }
    assert {r["language"]: (r["n_users"], r["n_posts"]) for r in rows(C.distinct_users_per_language(spark, base))} == {
        k: (len(v), m.language_counts[k]) for k, v in users.items()
    }
    assert {r["language"]: (r["n_posts"], r["n_retweets"], r["share"]) for r in rows(C.retweet_share_by_language(spark, base))} == {
        k: (n, t, t / n) for k, (n, t) in rts.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_dedupe_and_accounts(spark, scale):
    m = model(scale)
    base = data_dir(scale)
    got = {r["post_id"]: r for r in rows(C.dedupe_posts(spark, base))}
    assert set(got) == set(m.first_lines)
    for pid, (first, n) in m.first_lines.items():
        g = got[pid]
        assert (g["line_id"], g["user_id"], g["followers_count"], g["timestamp_ms"], g["lang"], g["n_lines"]) == (
            first["line_id"], first["user_id"], first["followers_count"], first["timestamp_ms"], first["lang"], n)
    distinct = Counter(m.name_of(first["lang"]) for first, _ in m.first_lines.values())
    assert {r["language"]: r["n_posts"] for r in rows(C.distinct_post_language_counts(spark, base))} == dict(distinct)

    profiles = {}
    for p in m.posts:
        key = (p["timestamp_ms"], p["source_file"].encode(), p["line_no"])
        cur = profiles.get(p["user_id"])
        if cur is None:
            profiles[p["user_id"]] = [key, p["user_name"], p["followers_count"], p["timestamp_ms"], p["timestamp_ms"], 1]
        else:
            if key > cur[0]:
                cur[0], cur[1], cur[2] = key, p["user_name"], p["followers_count"]
            cur[3] = min(cur[3], p["timestamp_ms"])
            cur[4] = max(cur[4], p["timestamp_ms"])
            cur[5] += 1
    expected = {u: tuple(v[1:]) for u, v in profiles.items()}
    for fn in (C.latest_user_profiles, C.user_profiles):
        got = {r["user_id"]: (r["user_name"], r["followers_count"], r["first_post_ms"], r["last_post_ms"], r["n_posts"]) for r in rows(fn(spark, base))}
        assert got == expected

    per_user = Counter(p["user_id"] for p in m.posts)
    top = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = sorted((r["rank"], r["user_id"], r["n_posts"], r["share"]) for r in rows(C.top_users_by_posts(spark, base)))
    assert got == [(i + 1, u, n, n / len(m.posts)) for i, (u, n) in enumerate(top)]

    rt_n, rt_users = Counter(), defaultdict(set)
    for p in m.posts:
        if p["is_retweet"] and p["retweeted_user_id"] != 0:
            rt_n[p["retweeted_user_id"]] += 1
            rt_users[p["retweeted_user_id"]].add(p["user_id"])
    top = sorted(rt_n.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = sorted((r["rank"], r["retweeted_user_id"], r["n_retweets"], r["n_retweeters"]) for r in rows(C.most_retweeted_users(spark, base)))
    assert got == [(i + 1, u, n, len(rt_users[u])) for i, (u, n) in enumerate(top)]


def test_bundled_lookup_report(spark):
    from feedlens.sources.bundled import bundled_pairs

    m = model("sf0.01")
    names = dict(bundled_pairs())
    expected = Counter(names.get(p["lang"], UND) if p["lang"] is not None else UND for p in m.posts)
    got = {r["language"]: r["n_posts"] for r in rows(C.language_report_bundled(spark, data_dir("sf0.01")))}
    assert got == dict(expected)
    assert len(names) == 184 and names["es"] == "Spanish; Castilian"


def test_salted_join_matches_broadcast_join(spark):
    from feedlens.operators.lookup import attach_names, dedupe_lookup
    from feedlens.operators.parse import accepted_posts, parse_lines
    from feedlens.sources import tables as T

    base = data_dir("odd")
    posts = accepted_posts(parse_lines(T.feed_lines(spark, base))).select("line_id", "lang")
    lookup = dedupe_lookup(T.language_names(spark, base))
    small = attach_names(posts, lookup)
    salted = attach_names(posts, lookup, max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, salted.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_file_line_gaps_and_late_arrivals(spark, scale):
    import datetime as dt
    import re

    m = model(scale)
    per_file = defaultdict(list)
    for r in m.lines.itertuples(index=False):
        per_file[r.source_file].append(r.line_no)
    expected = {
        f: (len(ns), len(set(ns)), max(ns), max(ns) - len(set(ns)), len(ns) - len(set(ns))) for f, ns in per_file.items()
    }
    got = {r["source_file"]: (r["rows"], r["distinct_lines"], r["max_line_no"], r["missing_lines"], r["repeated_lines"])
           for r in rows(C.file_line_gaps(spark, data_dir(scale)))}
    assert got == expected

    late = defaultdict(lambda: [0, 0, None])
    for p in m.posts:
        found = re.search(r"(\d{4}-\d{2}-\d{2})/(\d{2})\.jsonl$", p["source_file"])
        if not found:
            continue
        day = dt.date.fromisoformat(found.group(1))
        arrived = (day - dt.date(1970, 1, 1)).days * 86_400_000 + int(found.group(2)) * 3_600_000
        lag = int((arrived - (p["timestamp_ms"] - p["timestamp_ms"] % 3_600_000)) / 3_600_000)
        e = late[arrived]
        e[0] += 1
        e[1] += lag >= 1
        e[2] = lag if e[2] is None else max(e[2], lag)
    got = {r["arrival_hour_ms"]: [r["n_posts"], r["n_late"], r["max_lag_hours"]] for r in rows(C.late_arrivals(spark, data_dir(scale)))}
    assert got == dict(late)
