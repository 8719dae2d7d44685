"""Bursts of words and silent accounts against plain versions of their rules. All posts are made up."""

import math
import os
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from feedlens.operators.bursts import bursting_hours
from feedlens.plans import catalog as C
from feedlens.streaming.live import read_deliveries
from feedlens.streaming.silence import read_silent_accounts, run_silent_accounts
from tests.conftest import data_dir
from tests.model import Model

HOUR = 3_600_000


def cheapest_states(used, posts):
    """All sequences of states compared by cost, then by the number of bursting hours."""
    p, best = sum(used) / sum(posts), None
    for states in product((0, 1), repeat=len(posts)):
        cost = -sum(r * math.log(p * (1 + s)) + (d - r) * math.log(1 - p * (1 + s)) for s, r, d in zip(states, used, posts))
        cost += math.log(len(posts)) * sum(b > a for a, b in zip((0, *states), states))
        best = min(best or (math.inf,), (round(cost, 7), sum(states), states))
    return list(best[2])


def test_cheapest_states():
    r = random.Random(2)
    posts = [r.randint(5, 60) for _ in range(9)]
    used = [[r.choice([0, 1, d // 8, d // 3, d // 3]) for d in posts] for _ in range(60)]
    used = [u for u in used if 0 < 2 * sum(u) < sum(posts)]
    got = bursting_hours(np.array(used), np.array(posts))
    expected = [cheapest_states(u, posts) for u in used]
    assert got.astype(int).tolist() == expected and 20 < sum(map(sum, expected)) < 400


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bursting_words(spark, scale):
    first = {}
    for p in Model(data_dir(scale)).posts:
        first.setdefault(p["post_id"], p)
    texts = [(p["timestamp_ms"] // HOUR * HOUR, p["text"]) for p in first.values() if p["text"] is not None]
    hours = sorted({h for h, _ in texts})
    posts, used = [sum(h == x for x, _ in texts) for h in hours], {}
    for hour, text in texts:
        for word in set(text.lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")) - {""}:
            used.setdefault(word, [0] * len(hours))[hours.index(hour)] += 1
    expected = []
    for word, row in used.items():
        if 2 * sum(row) < len(texts):
            states = [False, *bursting_hours(np.array([row]), np.array(posts))[0].tolist(), False]
            starts = [i for i in range(1, len(states)) if states[i] and not states[i - 1]]
            for a in starts:
                b = states.index(False, a)
                expected.append((word, hours[a - 1], hours[b - 2], sum(row[a - 1 : b - 1])))
    assert expected and sorted(map(tuple, C.bursting_words(spark, data_dir(scale)).collect())) == sorted(expected)


def silences(heard, end):
    found = []
    for user, hours in heard.items():
        for h in hours:
            n = sum(x in hours for x in range(h - 5, h + 1))
            if n >= 4 and not {h + 1, h + 2} & hours and end >= (h + 3) * HOUR:
                found.append((user, h * HOUR, n))
    return sorted(found)


def test_silent_accounts(spark, scratch):
    r, start = random.Random(4), 488_000
    heard, rows = {u: {start + h for h in range(30) if r.random() < 0.9 and not u <= h % 12 < u + 2 and h % 12 != u + 3} for u in range(12)}, []
    for user, hours in heard.items():
        rows += [(h * HOUR + r.randrange(HOUR), '{"id":1,"user":{"id":%d,"followers_count":1},"timestamp_ms":7}' % user) for h in hours for _ in range(r.choice([1, 3]))]
    rows += [((start + h) * HOUR, r.choice(["", "no post"])) for h in (5, 31, 33)]
    rows.sort()
    os.makedirs(f"{scratch}/queue")
    for part, upto in enumerate((len(rows) // 5, len(rows) // 2, len(rows) - 2, len(rows))):
        own = rows[[0, len(rows) // 5, len(rows) // 2, len(rows) - 2][part] : upto]
        table = pd.DataFrame({"delivery_id": range(len(own)), "received_at": pd.to_datetime([ms for ms, _ in own], unit="ms", utc=True).astype("datetime64[us, UTC]"), "value": [v for _, v in own]})
        table.to_parquet(f"{scratch}/queue/{part}.parquet", index=False)
        run_silent_accounts(read_deliveries(spark, f"{scratch}/queue"), f"{scratch}/store").awaitTermination()
        got = sorted(map(tuple, read_silent_accounts(spark, f"{scratch}/store").collect()))
        so_far = {}
        for ms, value in rows[:upto]:
            if "user" in value:
                so_far.setdefault(int(value.split('"id":')[2].split(",")[0]), set()).add(ms // HOUR)
        assert got == silences(so_far, rows[upto - 1][0])
    assert len(got) > 5
