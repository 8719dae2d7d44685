"""Graph, sketch, sampling and language-identification checks."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.plans import catalog as C
from tests.conftest import data_dir
from tests.model import UND, Model

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def m():
    return Model(data_dir(SCALE))


def _graph(m):
    nodes = set()
    edges = Counter()
    for p in m.posts:
        nodes.add(p["user_id"])
        if p["is_retweet"] and p["retweeted_user_id"] != 0:
            nodes.add(p["retweeted_user_id"])
            edges[(p["user_id"], p["retweeted_user_id"])] += 1
    return sorted(nodes), edges


def test_pagerank_matches_power_iteration(spark, m):
    nodes, edges = _graph(m)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = Counter()
    for (u, _), w in edges.items():
        out[u] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        for (u, v), w in edges.items():
            new[idx[v]] += r[idx[u]] * w / out[u]
        dangling = sum(r[idx[u]] for u in nodes if out[u] == 0)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        done = np.abs(new - r).sum() < 1e-13
        r = new
        if done:
            break
    got = {row["user_id"]: row["pagerank"] for row in C.retweet_pagerank(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[u] - r[idx[u]]) for u in nodes) < 1e-9


def test_components_match_union_find(spark, m):
    nodes, edges = _graph(m)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {row["user_id"]: row["component_id"] for row in C.retweet_components(spark, data_dir(SCALE)).collect()}
    assert got == expected


def test_sketches_within_bounds(spark, m):
    base = data_dir(SCALE)
    exact_posts = len({p["post_id"] for p in m.posts})
    est = C.approx_distinct_posts(spark, base).collect()[0]["est_posts"]
    assert abs(est - exact_posts) <= 0.02 * exact_posts

    users = defaultdict(set)
    for p in m.posts:
        users[m.name_of(p["lang"])].add(p["user_id"])
    got = {r["language"]: r["est_users"] for r in C.approx_distinct_users_per_language(spark, base).collect()}
    assert set(got) == set(users)
    for name, s in users.items():
        assert abs(got[name] - len(s)) <= max(2, 0.05 * len(s))
        if len(s) == 1:
            assert got[name] == 1

    counts = m.language_counts
    total = sum(counts.values())
    heavy = {r["language"]: r["est_posts"] for r in C.approx_top_languages(spark, base).collect()}
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in heavy
        if n < 0.005 * total:
            assert name not in heavy
    for name, e in heavy.items():
        assert abs(e - counts[name]) <= 0.005 * total

    ratio = C.approx_undetermined_ratio(spark, base).collect()[0]["est_ratio"]
    assert abs(ratio - counts.get(UND, 0) / total) <= 0.005


def test_sample_per_language(spark, m):
    base = data_dir(SCALE)
    first = C.sample_posts_per_language(spark, base).collect()
    again = C.sample_posts_per_language(spark, base).collect()
    assert sorted(r["line_id"] for r in first) == sorted(r["line_id"] for r in again)
    per_name = Counter(r["language"] for r in first)
    assert len({r["line_id"] for r in first}) == len(first)
    by_line = {p["line_id"]: p for p in m.posts}
    for r in first:
        p = by_line[r["line_id"]]
        assert (r["post_id"], r["text"], r["language"]) == (p["post_id"], p["text"], m.name_of(p["lang"]))
    assert dict(per_name) == {k: min(100, n) for k, n in m.language_counts.items()}


def test_sample_per_group_is_exact_on_small_cuts(spark):
    from feedlens.operators.sample import sample_per_group

    # Made-up groups of very different sizes, with an oversampling so low
    # that the first cut usually passes too few rows and must widen.
    rows = [(i, "big" if i % 10 else "small") for i in range(5000)] + [(9000, "single")]
    df = spark.createDataFrame(rows, "id bigint, g string")
    got = Counter(r["g"] for r in sample_per_group(df, "g", "id", k=50, seed=3, oversample=0.5).collect())
    assert got == {"big": 50, "small": 50, "single": 1}


def test_language_identification_heldout_accuracy(spark, m):

    base = data_dir(SCALE)
    got = C.language_identification(spark, base).collect()
    codes = {r["code"] for r in m.usable}
    candidates = {p["line_id"]: p for p in m.posts if p["text"] is not None}
    assert {r["line_id"] for r in got} == set(candidates)
    assert all(r["predicted_lang"] in codes for r in got)
    held = [r for r in got if r["heldout"] and candidates[r["line_id"]]["lang"] in codes]
    assert all(candidates[r["line_id"]]["post_id"] % 10 == 0 for r in got if r["heldout"])
    right = sum(r["predicted_lang"] == candidates[r["line_id"]]["lang"] for r in held)
    assert right >= 0.9 * len(held)


def test_frequent_names_and_share_cover_all_posts(spark):
    base = data_dir("sf0.1")
    exact = {r["language"]: r["n_posts"] for r in C.language_counts(spark, base).collect()}
    total = sum(exact.values())
    heavy = {r["language"]: r["est_posts"] for r in C.approx_top_languages(spark, base).collect()}
    assert {name for name, n in exact.items() if n >= 0.01 * total} <= set(heavy)
    assert all(exact[name] >= 0.005 * total and abs(exact[name] - n) <= 0.005 * total for name, n in heavy.items())
    ratio = C.approx_undetermined_ratio(spark, base).collect()[0]["est_ratio"]
    assert abs(ratio - exact.get("Undetermined", 0) / total) <= 0.005


def test_long_chains_of_accounts_are_one_component(spark):
    from feedlens.operators.graph import connected_components

    nodes = spark.range(1, 1503).withColumnRenamed("id", "node")
    edges = spark.range(1, 1501).selectExpr("id AS src", "id + 1 AS dst")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {n: 1 for n in range(1, 1502)} | {1502: 1502}


def test_language_drift_counts_disagreements(spark, m):
    import datetime as dt

    got = C.language_drift(spark, data_dir(SCALE)).collect()
    codes = {r["code"] for r in m.usable}
    labelled = Counter()
    for p in m.posts:
        if p["text"] is not None and p["lang"] in codes:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=p["timestamp_ms"] // 86_400_000)
            labelled[(day, m.name_of(p["lang"]))] += 1
    assert {(r["day"], r["language"]): r["n_labelled"] for r in got} == dict(labelled)
    assert all(0 <= r["n_disagree"] <= r["n_labelled"] and r["share"] == r["n_disagree"] / r["n_labelled"] for r in got)
    assert sum(r["n_disagree"] for r in got) < 0.2 * sum(labelled.values())
