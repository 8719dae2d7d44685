"""Reach at the time of a retweet, follower quantiles, shared audiences and triangles against plain versions of their rules."""

import datetime
from collections import defaultdict
from itertools import combinations

import pytest

from feedlens.operators.graph import triangles
from feedlens.operators.summaries import audience_overlap, audience_summaries, follower_quantiles, follower_summaries
from feedlens.plans import catalog as C
from tests.conftest import data_dir
from tests.model import Model

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_reach_at_time_of_retweet(spark, scale):
    posts = sorted(Model(data_dir(scale)).posts, key=lambda p: (p["timestamp_ms"], p["source_file"], p["line_no"], p["line_id"]))
    own = defaultdict(list)
    for p in posts:
        own[p["user_id"]].append(p)
    expected = []
    for p in posts:
        if p["is_retweet"] and p["retweeted_user_id"]:
            seen = [o for o in own[p["retweeted_user_id"]] if o["timestamp_ms"] <= p["timestamp_ms"]][-1:]
            found = (seen[0]["followers_count"], seen[0]["timestamp_ms"]) if seen else (None, None)
            expected.append((p["line_id"], p["post_id"], p["retweeted_user_id"], p["timestamp_ms"], *found))
    assert sum(row[4] is not None for row in expected) > 5
    assert sorted(map(tuple, C.retweet_reach_at_time(spark, data_dir(scale)).collect())) == sorted(expected)


def test_follower_quantiles(spark):
    day_ms, counts = 86_400_000, defaultdict(list)
    for i in range(60_000):
        counts[i % 3, "English" if i % 7 else "German"].append(i * i % 50_021)
    counts[2, "Ido"] = [5]
    rows = [(day * day_ms + 5, name, n) for (day, name), own in counts.items() for n in own]
    named = spark.createDataFrame(rows, "timestamp_ms long, language string, followers_count long").repartition(6)
    for (_, name), own in list(counts.items()):
        counts[None, name] += own
    got = follower_quantiles(follower_summaries(named)).collect()
    assert len(got) == len(counts) == 10
    for r in got:
        own = counts[r.day and (r.day - datetime.date(1970, 1, 1)).days, r.language]
        assert r.n_posts == len(own)
        for share, value in ((0.5, r.median_followers), (0.99, r.p99_followers)):
            assert value in own
            assert sum(x < value for x in own) <= (share + 0.005) * len(own)
            assert sum(x <= value for x in own) >= (share - 0.005) * len(own)


def test_shared_audiences(spark):
    sets = {"A": range(90_000), "B": range(80_000, 170_000), "C": range(500_000, 500_003), "D": range(89_999, 90_002), "é": range(60_000)}
    named = spark.createDataFrame([(name, user) for name, users in sets.items() for user in users], "language string, user_id long")
    got = {(r.language_a, r.language_b): (r.est_shared, r.est_either) for r in audience_overlap(audience_summaries(named.unionAll(named.limit(999)))).collect()}
    assert set(got) == set(combinations(sets, 2))
    for (a, b), (shared, either) in got.items():
        s, e = len(set(sets[a]) & set(sets[b])), len(set(sets[a]) | set(sets[b]))
        assert abs(either - e) <= max(2, 0.03 * e) and abs(shared - s) <= max(2, 0.03 * (s * e) ** 0.5)


@pytest.mark.parametrize("scale", SCALES)
def test_retweet_triangles(spark, scale):
    posts = Model(data_dir(scale)).posts
    near = {p["user_id"]: set() for p in posts}
    for p in posts:
        a, b = p["user_id"], p["retweeted_user_id"]
        if p["is_retweet"] and b:
            near.setdefault(b, set())
            if a != b:
                near[a].add(b)
                near[b].add(a)
    expected = []
    for node, own in near.items():
        linked, pairs = sum(b in near[a] for a, b in combinations(own, 2)), len(own) * (len(own) - 1) // 2
        expected.append((node, len(own), linked, linked / pairs if pairs else None))
    assert sorted(map(tuple, C.retweet_triangles(spark, data_dir(scale)).collect())) == sorted(expected)


def test_triangles_of_a_dense_graph(spark):
    edges = [(a, b) for a in range(30) for b in range(30) if (a * b) % 3] + [(99, b) for b in range(200, 400)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {n: (len(own), sum(b in near[a] for a, b in combinations(own, 2))) for n, own in near.items()}
    nodes = spark.createDataFrame([(n,) for n in [*near, 1000]], "node long")
    got = {r.node: (r.n_neighbours, r.n_triangles) for r in triangles(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == expected | {1000: (0, 0)} and max(t for _, t in got.values()) > 50
