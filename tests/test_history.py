"""Account histories, frequent phrases and delete notices against plain versions of their rules."""

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

from feedlens.operators.history import posting_sessions
from feedlens.plans import catalog as C
from feedlens.plans.deletions import store_undeleted_posts
from tests import brute
from tests.conftest import data_dir
from tests.model import Model

SCALES = ["sf0.01", "odd"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def by_user(posts):
    users = defaultdict(list)
    for p in posts:
        users[p["user_id"]].append(p)
    return users


@pytest.mark.parametrize("scale", SCALES)
def test_profile_history(spark, scale):
    expected = []
    for user, own in by_user(Model(data_dir(scale)).posts).items():
        moments = {}
        for p in sorted(own, key=lambda p: (p["source_file"], p["line_no"], p["line_id"])):
            moments[p["timestamp_ms"]] = (p["user_name"], p["followers_count"])
        versions = []
        for ms, profile in sorted(moments.items()):
            if not versions or versions[-1][1] != profile:
                versions.append((ms, profile))
        ends = [ms for ms, _ in versions[1:]] + [None]
        expected += [(user, ms, end, *profile) for (ms, profile), end in zip(versions, ends)]
    assert rows(C.user_profile_history(spark, data_dir(scale))) == sorted(expected, key=str)


def plain_sessions(posts):
    found = []
    for user, own in by_user(posts).items():
        own.sort(key=lambda p: p["timestamp_ms"])
        session = []
        for p, after in zip(own, [*own[1:], None]):
            session.append(p)
            if after is None or after["timestamp_ms"] - p["timestamp_ms"] > 1_800_000:
                found.append((user, session[0]["timestamp_ms"], p["timestamp_ms"], len({x["post_id"] for x in session})))
                session = []
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_posting_sessions(spark, scale):
    assert rows(C.posting_sessions(spark, data_dir(scale))) == plain_sessions(Model(data_dir(scale)).posts)


def test_sessions_at_their_edges(spark):
    times = [-2_000_000, -200_000, 1_600_000, 3_400_001, 5_200_001, 2**63 - 1, -(2**63)]
    posts = [{"user_id": 1, "post_id": i % 3, "timestamp_ms": t} for i, t in enumerate(times)]
    table = spark.createDataFrame([tuple(p.values()) for p in posts], "user_id long, post_id long, timestamp_ms long")
    assert rows(posting_sessions(table)) == plain_sessions(posts)
    assert posting_sessions(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_language_bigrams(spark, scale):
    m, pairs = Model(data_dir(scale)), defaultdict(Counter)
    for p in m.posts:
        words = [w for w in (p["text"] or "").lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
        pairs[m.name_of(p["lang"])].update(zip(words, words[1:]))
    expected = []
    for language, counts in pairs.items():
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0][0].encode(), x[0][1].encode()))[:10]
        expected += [(language, i + 1, *pair, n) for i, (pair, n) in enumerate(best)]
    assert rows(C.language_bigrams(spark, data_dir(scale))) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_trending_hashtags(spark, scale):
    windows = defaultdict(Counter)
    for value in pd.read_parquet(data_dir(scale) + "/live_lines.parquet")["value"]:
        reason, post = brute.judge(value) if value else ("empty", None)
        if reason:
            continue
        entities = brute.load_first(value).get("entities")
        tags = entities.get("hashtags") if isinstance(entities, dict) else None
        texts = [t.get("text") for t in tags if isinstance(t, dict)] if isinstance(tags, list) else []
        last = post["timestamp_ms"] // 900_000 * 900_000
        for tag in {t.lower() for t in texts if isinstance(t, str) and t}:
            for i in range(4):
                windows[last - i * 900_000][tag] += 1
    expected = []
    for start, counts in windows.items():
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        expected += [(start, i + 1, tag, n) for i, (tag, n) in enumerate(best)]
    assert expected and rows(C.stream_trending_hashtags(spark, data_dir(scale))) == sorted(expected, key=str)


def test_delete_notices(spark, scratch):
    """Posts and notices here are made up for the test."""
    def post(i):
        return json.dumps({"id": i, "text": "x", "user": {"id": 1, "followers_count": 2}, "timestamp_ms": 5})

    notices = ['{"delete":{"status":{"id":1}}}', '{"\\u0064elete":{"status":{"id":"2"}}}', '{"delete":{"status":{"id":99}}}', '{"delete":3}', '["delete"]']
    values = [notices[0], post(1), post(2), post(3), post(3), post(1), *notices, None, ""]
    table = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(values)], "line_id long, source_file string, line_no long, value string")
    assert [r.line_id for r in store_undeleted_posts(spark, table, scratch + "/a").orderBy("line_id").collect()] == [3, 4]
    assert store_undeleted_posts(spark, table.limit(1), scratch + "/b").count() == 0
