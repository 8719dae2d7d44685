"""Streaming jobs: restart from checkpoints and compare with the plain-Python rules."""

import os
from collections import Counter

import pandas as pd
import pytest

from feedlens.plans import catalog
from feedlens.streaming import live as S
from feedlens.streaming.sinks import read_batches
from tests import brute
from tests.conftest import data_dir
from tests.model import Model

SCALE = "sf0.01"
CHUNKS = 4


@pytest.fixture(scope="module")
def queue(tmp_path_factory):
    """The live table cut into arrival-ordered files, landing one by one."""
    df = pd.read_parquet(data_dir(SCALE) + "/live_lines.parquet").sort_values(["received_at", "delivery_id"])
    landing = str(tmp_path_factory.mktemp("landing"))
    parts = [df.iloc[int(len(df) * k / CHUNKS): int(len(df) * (k + 1) / CHUNKS)] for k in range(CHUNKS)]
    return df, landing, parts


def land(landing, parts, upto):
    for k in range(upto):
        path = os.path.join(landing, f"part-{k:03d}.parquet")
        if not os.path.exists(path):
            parts[k].to_parquet(path, index=False)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def judged_rows(df):
    out = []
    for r in df.itertuples(index=False):
        if r.value == "":
            continue
        reason, post = brute.judge(r.value)
        out.append({"delivery_id": r.delivery_id, "value": r.value, "reject_reason": reason, **(post or {})})
    return out


def run_in_two_stops(spark, queue, start_job, store):
    df, landing, parts = queue
    land(landing, parts, CHUNKS // 2)
    for upto in (CHUNKS // 2, CHUNKS):
        land(landing, parts, upto)
        stream = S.read_deliveries(spark, landing, max_files_per_trigger=1)
        q = start_job(stream, store)
        q.awaitTermination()
        assert q.exception() is None


def test_stream_jobs_survive_restarts(spark, queue, scratch):
    df, landing, parts = queue
    m = Model(data_dir(SCALE))
    rows = judged_rows(df)
    posts = [r for r in rows if r["reject_reason"] is None]
    names = spark.read.parquet(data_dir(SCALE) + "/language_names.parquet")

    # Posts table and quarantine: every delivery exactly once.
    run_in_two_stops(spark, queue, S.run_ingest, scratch + "/ingest")
    got_posts, got_q = S.read_ingested(spark, scratch + "/ingest")
    got = {r["delivery_id"]: r.asDict() for r in got_posts.collect()}
    assert len(got) == got_posts.count() == len(posts)
    for p in posts:
        assert all(got[p["delivery_id"]][k] == p[k] for k in got[p["delivery_id"]] if k != "delivery_id")
    assert sorted((r["delivery_id"], r["reject_reason"]) for r in got_q.collect()) == sorted(
        (r["delivery_id"], r["reject_reason"]) for r in rows if r["reject_reason"]
    )

    # Running counters.
    run_in_two_stops(spark, queue, lambda s, st: S.run_snapshot_job(S.audit_counts_stream(s), st), scratch + "/audit")
    snap = S.latest(spark, scratch + "/audit/result", "attempts BIGINT, valid BIGINT, failed BIGINT").collect()[0]
    assert (snap["attempts"], snap["valid"], snap["failed"]) == (len(rows), len(posts), len(rows) - len(posts))

    run_in_two_stops(spark, queue, lambda s, st: S.run_snapshot_job(S.reject_counts_stream(s), st), scratch + "/rejects")
    got = {r["reject_reason"]: r["n_lines"] for r in S.latest(spark, scratch + "/rejects/result", "reject_reason STRING, n_lines BIGINT").collect()}
    assert got == dict(Counter(r["reject_reason"] for r in rows if r["reject_reason"]))

    expected_names = Counter(m.name_of(p["lang"]) for p in posts)
    run_in_two_stops(spark, queue, lambda s, st: S.run_snapshot_job(S.language_counts_stream(s, names), st), scratch + "/langs")
    got = {r["language"]: r["n_posts"] for r in S.latest(spark, scratch + "/langs/result", "language STRING, n_posts BIGINT").collect()}
    assert got == dict(expected_names)

    hourly = Counter((p["timestamp_ms"] - p["timestamp_ms"] % 3_600_000, m.name_of(p["lang"])) for p in posts)
    run_in_two_stops(spark, queue, lambda s, st: S.run_update_job(S.hourly_language_counts_stream(s, names), st), scratch + "/hourly")
    got = S.read_updates(spark, scratch + "/hourly", ["hour_ms", "language"], "hour_ms BIGINT, language STRING, n_posts BIGINT")
    assert {(r["hour_ms"], r["language"]): r["n_posts"] for r in got.collect()} == dict(hourly)

    # Watermarked counts: at least every delivery within two hours of the
    # newest earlier event time, at most all of them.
    must = Counter()
    newest = None
    for p in posts:
        if newest is None or p["timestamp_ms"] > newest - 7_200_000:
            must[(p["timestamp_ms"] - p["timestamp_ms"] % 3_600_000, m.name_of(p["lang"]))] += 1
        newest = p["timestamp_ms"] if newest is None else max(newest, p["timestamp_ms"])
    run_in_two_stops(spark, queue, lambda s, st: S.run_update_job(S.watermarked_language_counts_stream(s, names), st), scratch + "/wm")
    got = {(r["hour_ms"], r["language"]): r["n_posts"] for r in S.read_updates(
        spark, scratch + "/wm", ["hour_ms", "language"], "hour_ms BIGINT, language STRING, n_posts BIGINT").collect()}
    for key, n in must.items():
        assert must[key] <= got.get(key, 0) <= hourly[key]
    assert all(got[k] <= hourly[k] for k in got)


def test_stream_dedupe_and_profiles(spark, queue, scratch):
    df, landing, parts = queue
    posts = [r for r in judged_rows(df) if r["reject_reason"] is None]

    run_in_two_stops(spark, queue, S.run_dedupe, scratch + "/dedupe")
    got = read_batches(spark, scratch + "/dedupe/result").collect()
    first = {}
    for p in posts:
        first.setdefault(p["post_id"], p)
    assert len(got) == len(first)
    for r in got:
        f = first[r["post_id"]]
        assert (r["delivery_id"], r["user_id"], r["followers_count"], r["timestamp_ms"], r["lang"]) == (
            f["delivery_id"], f["user_id"], f["followers_count"], f["timestamp_ms"], f["lang"])

    run_in_two_stops(
        spark, queue,
        lambda s, st: S.run_update_job(S.profile_updates_stream(s), st, keys=["user_id"], snapshot_every=2),
        scratch + "/profiles",
    )
    assert read_batches(spark, scratch + "/profiles/snapshots") is not None
    table = S.read_updates(spark, scratch + "/profiles", ["user_id"],
                           "user_id BIGINT, user_name STRING, followers_count BIGINT, last_post_ms BIGINT, n_posts BIGINT")
    expected = {}
    n = Counter()
    for i, p in enumerate(posts):
        n[p["user_id"]] += 1
        cur = expected.get(p["user_id"])
        if cur is None or p["timestamp_ms"] >= cur[2]:
            expected[p["user_id"]] = (p["user_name"], p["followers_count"], p["timestamp_ms"])
    got = {r["user_id"]: (r["user_name"], r["followers_count"], r["last_post_ms"], r["n_posts"]) for r in table.collect()}
    assert got == {u: (*v, n[u]) for u, v in expected.items()}


def test_replayed_batch_is_written_once(spark, scratch):
    from feedlens.streaming.sinks import write_batch_once

    store = scratch + "/once"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch_once(df, store, 0)
    write_batch_once(df, store, 0)
    write_batch_once(df, store, 1)
    assert sorted((r["batch_id"], r["x"]) for r in read_batches(spark, store).collect()) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_posts_dated_ahead_are_counted(spark, scratch):
    """A clock three days ahead neither loses its own post nor those that arrive after it. All posts are made up."""
    hour, start = 3_600_000, 1_760_000_400_000  # on a full hour
    post = '{"id":%d,"user":{"id":1,"followers_count":1},"timestamp_ms":%d,"lang":"xx"}'
    dated = [0, 1, 72, 20, 2, 73, 3]
    folder = f"{scratch}/base/live_lines.parquet"
    for i, hours in enumerate(dated):
        row = [(i, 0, i, start // 1000 + i * 1800, post % (i, start + hours * hour))]
        spark.createDataFrame(row, "delivery_id long, topic_partition int, queue_offset long, at long, value string").selectExpr(
            "delivery_id", "topic_partition", "queue_offset", "timestamp_seconds(at) AS received_at", "value").coalesce(1).write.mode("append").parquet(folder)
    names = spark.createDataFrame([(2, None, None, None, None, None)], "row_no long, iso639_2 string, code string, language string, name_fr string, name_de string")
    names.write.parquet(f"{scratch}/base/language_names.parquet")
    got = catalog.stream_watermarked_language_counts(spark, f"{scratch}/base").collect()
    assert sorted((r.hour_ms, r.n_posts) for r in got) == sorted((start + hours * hour, 1) for hours in dated)


def test_empty_queue_gives_an_empty_table(spark, scratch):
    spark.createDataFrame([], S.DELIVERY_SCHEMA).write.parquet(f"{scratch}/base/live_lines.parquet")
    posts = catalog.stream_ingest_posts(spark, f"{scratch}/base")
    assert posts.count() == 0 and posts.columns[:2] == ["delivery_id", "post_id"]
