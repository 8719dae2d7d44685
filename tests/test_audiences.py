"""Similar accounts against comparing every two audiences. All retweets are invented."""

import random

import pytest

from feedlens.operators.audiences import similar_accounts

POSTS = "user_id long, is_retweet boolean, retweeted_user_id long"


def plain_similar(posts, top):
    audience = {}
    for user, retweet, account in posts:
        if retweet and account:
            audience.setdefault(account, set()).add(user)
    rows = []
    for a, own in audience.items():
        found = sorted((-len(own & x) / len(own | x), b, len(own & x)) for b, x in audience.items() if a != b and own & x)
        rows += [(a, rank, b, shared, -negative) for rank, (negative, b, shared) in enumerate(found[:top], 1)]
    return sorted(rows)


def retweets(seed):
    """A few users who retweet nearly everyone, some of them together, many who retweet little, and one very popular account."""
    r, rows = random.Random(seed), []
    for account in range(1, 160):
        rows += [(user, True, account) for user in range(1000, 1006) if r.random() < 0.6]
        rows += [(r.randrange(120), True, account) for _ in range(r.choice([0, 0, 1, 2, 5]))]
    rows += [(user, True, 500) for user in range(300)] + [(7, True, 7), (7, True, 7), (3, False, 9), (4, True, 0), (9999, True, 8888)]
    return rows


@pytest.mark.parametrize("few", [1, 4, 256])
def test_ten_most_similar(spark, few, monkeypatch):
    monkeypatch.setattr("feedlens.operators.joins.FEW", few)  # with few frequent keys and with many
    rows = retweets(few)
    got = similar_accounts(spark.createDataFrame(rows, POSTS), top=4, few=few).collect()
    assert sorted(map(tuple, got)) == plain_similar(rows, 4)


def test_no_retweets(spark):
    assert similar_accounts(spark.createDataFrame([(1, False, 0), (2, True, 3)], POSTS)).count() == 0
