"""Records that are kept up to date, against recounting everything. Delete notices and resent posts are made up for the test."""

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from feedlens.plans import seen
from feedlens.streaming.corrections import read_corrected_counts, run_corrected_counts
from feedlens.streaming.live import read_deliveries
from tests import brute
from tests.conftest import data_dir
from tests.model import Model


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id}}})


def recount(rows, names):
    posts, deleted = {}, set()
    for row in rows:
        try:
            deleted.add(json.loads(row["value"])["delete"]["status"]["id"])
        except (ValueError, TypeError, KeyError):
            pass
        reason, post = brute.judge(row["value"]) if row["value"] else ("empty", None)
        if reason is None:
            posts.setdefault(post["post_id"], post)
    left = [p for i, p in posts.items() if i not in deleted]
    return Counter((p["timestamp_ms"] // 3_600_000 * 3_600_000, names.get(p["lang"], "Undetermined")) for p in left)


def test_counts_equal_a_recount_after_every_batch(spark, scratch):
    table = pd.read_parquet(data_dir("sf0.01") + "/live_lines.parquet").sort_values(["received_at", "delivery_id"])
    rows = table.to_dict("records")
    ids = [post["post_id"] for reason, post in (brute.judge(r["value"]) for r in rows if r["value"]) if reason is None]
    size = len(rows) // 4
    parts = [rows[:size], rows[size:2 * size], rows[2 * size:3 * size], rows[3 * size:]]
    # Notices after, with and before their posts, some twice; deleted posts come again later.
    extra = [[ids[0], ids[-1]], [ids[1], ids[1], ids[size // 2]], ids[::7], [ids[0], 5]]
    names = {r["code"]: r["language"] for r in sorted(Model(data_dir("sf0.01")).names, key=lambda r: r["row_no"]) if r["code"] and r["language"]}
    lookup = spark.read.parquet(data_dir("sf0.01") + "/language_names.parquet")
    read = []
    for number, (part, deleted) in enumerate(zip(parts, extra)):
        last = part[-1]
        part = part + [{**last, "delivery_id": -1000 * number - i - 1, "value": notice(d)} for i, d in enumerate(deleted)]
        part += [{**r, "delivery_id": r["delivery_id"] + 10**12 * (number + 1), "received_at": last["received_at"]} for r in read[:9]]
        read += part
        os.makedirs(f"{scratch}/queue", exist_ok=True)
        path = f"{scratch}/queue/part-{number}.parquet"
        pd.DataFrame(part).astype(table.dtypes.to_dict()).to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + number,) * 2)
        query = run_corrected_counts(read_deliveries(spark, f"{scratch}/queue", max_files_per_trigger=1), f"{scratch}/store")
        query.awaitTermination()
        got = {(r.hour_ms, r.language): r.n_posts for r in read_corrected_counts(spark, f"{scratch}/store", lookup).collect()}
        assert got == recount(read, names)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_posts_seen_before(spark, scratch, scale):
    files = defaultdict(Counter)
    for p in Model(data_dir(scale)).posts:
        files[p["source_file"]][p["post_id"]] += 1
    expected, first = [], {}
    for name in sorted(files):
        expected += [(name, i, first[i], n) for i, n in files[name].items() if i in first]
        for i in files[name]:
            first.setdefault(i, name)
    lines = spark.read.parquet(f"{data_dir(scale)}/feed_lines.parquet")
    for more in (20, 1, None, None):  # the last run finds nothing new
        seen.record_new_files(spark, lines, scratch, more, capacity=1000)
    assert expected and sorted(map(tuple, seen.read_repeats(spark, scratch).collect())) == sorted(expected)


def test_filter_loses_no_post(spark):
    ids = spark.range(20_000).selectExpr("id * 7919 - 50000000 AS post_id")
    others = spark.range(20_000).selectExpr("id * 7919 + 1 AS post_id")
    index = seen.filter_blocks(ids.limit(9000), 7).unionByName(seen.filter_blocks(ids, 7))
    assert seen.possibly_seen(ids, index, 7).count() == 20_000
    assert seen.possibly_seen(others, index, 7).count() < 1000
    assert seen.possibly_seen(others, index.limit(0), 7).count() == 0
