"""Accounts with similar audiences, an audience being the users who retweeted an account.

The exact ten most similar accounts are found without listing all accounts that
share a user. Three kinds of partners can be among an account's ten best:

- Those that share one user with it and no more. Of a user's accounts only the
  ten with the smallest audiences come into question, whoever asks: they are at
  least as similar as the rest. So each user has a short list.
- Those that share a user who retweets few accounts. All pairs of such a user's
  accounts are compared.
- Those that share several very active users and no other. Accounts that hold the
  same active users form a class, which has a short list like a user. Classes are
  opened only for accounts whose tenth best so far is no better than what they
  could share there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.joins import frequent_keys, join_to_one
from feedlens.session import fresh_dir


def _kept(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _dealt(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join to a side with one or a few rows per key, frequent keys spread over tasks."""
    counts = many.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return join_to_one(many, one, [key], frequent_keys(counts, [key], many.count()), how)


def audiences(posts: DataFrame) -> DataFrame:
    """Who retweeted whom: account, user, size (of the account's audience), degree (accounts the user retweeted)."""
    known = posts.filter(F.col("is_retweet") & (F.col("retweeted_user_id") != 0))
    pairs = _kept(known.select(F.col("retweeted_user_id").alias("account"), F.col("user_id").alias("user")).distinct(), "retweet-pairs")
    sized = _dealt(pairs, pairs.groupBy("account").agg(F.count(F.lit(1)).alias("size")), "account")
    return _kept(_dealt(_kept(sized, "sized-pairs"), pairs.groupBy("user").agg(F.count(F.lit(1)).alias("degree")), "user"), "audiences")


def _shortest(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Per key the ``n`` accounts with the smallest audiences, as other and other_size."""
    order = F.row_number().over(Window.partitionBy(key).orderBy("size", "account"))
    return rows.withColumn("_n", order).filter(F.col("_n") <= n).select(
        key, F.col("account").alias("other"), F.col("size").alias("other_size"))


def _pairs(found: DataFrame) -> DataFrame:
    """Each pair once, the account with the smaller audience first: small, large, n_small, n_large."""
    a, b = F.struct("size", "account"), F.struct(F.col("other_size").alias("size"), F.col("other").alias("account"))
    return found.filter("account != other").select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct().select(
        F.col("a.account").alias("small"), F.col("b.account").alias("large"), F.col("a.size").alias("n_small"), F.col("b.size").alias("n_large"))


def _similarity(shared: Column, a: Column, b: Column) -> Column:
    return shared.cast("double") / (a + b - shared).cast("double")


def _measured(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Both directions of every pair with the users they share: account, other, n_shared, similarity."""
    users = _dealt(_kept(pairs, "account-pairs"), members.select(F.col("account").alias("small"), "user"), "small")
    both = users.join(members.select(F.col("account").alias("large"), "user"), ["large", "user"])
    shared = both.groupBy("small", "large", "n_small", "n_large").agg(F.count(F.lit(1)).alias("n_shared"))
    sides = F.array(F.struct(F.col("small").alias("account"), F.col("large").alias("other")),
                    F.struct(F.col("large").alias("account"), F.col("small").alias("other")))
    similarity = _similarity(F.col("n_shared"), F.col("n_small"), F.col("n_large"))
    return shared.select(F.inline(sides), "n_shared", similarity.alias("similarity"))


def _best(measured: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("account").orderBy(F.col("similarity").desc(), "other")
    return measured.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _by_active_users(members: DataFrame, best: DataFrame, top: int, few: int) -> DataFrame:
    """Pairs that share several users of more than ``few`` accounts, for accounts whose best could still change."""
    active = members.filter(F.col("degree") > few)
    held = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("user")).alias("a"), F.bit_xor(F.xxhash64("user", F.lit(1))).alias("b"))
    parts = _kept(active.groupBy("account", "size").agg(held.alias("part")).filter("part.n > 1"), "active-parts")
    last = best.filter(F.col("rank") == top).select("account", F.col("similarity").alias("last"))
    waiting = parts.join(last, "account", "left").withColumn("last", F.coalesce("last", F.lit(0.0))).filter(
        F.col("part.n") / F.col("size") >= F.col("last"))
    waiting = _kept(waiting, "open-accounts")
    users = _kept(parts.groupBy("part").agg(F.min("account").alias("account")).join(active, "account").select("part", "user"), "part-users")
    asking = users.join(waiting.select("part").distinct(), "part", "left_semi")
    overlaps = asking.join(users.withColumnRenamed("part", "other_part"), "user").groupBy("part", "other_part").agg(
        F.count(F.lit(1)).alias("n_shared")).filter("n_shared > 1")
    found = waiting.join(overlaps, "part").join(_shortest(parts, "part", top + 1).withColumnRenamed("part", "other_part"), "other_part")
    return found.filter(_similarity(F.col("n_shared"), F.col("size"), F.col("other_size")) >= F.col("last"))


def similar_accounts(posts: DataFrame, top: int = 10, few: int = 256) -> DataFrame:
    """user_id, rank, similar_user_id, n_shared, similarity: the ``top`` accounts whose audiences are most alike.

    Similarity is the number of shared users divided by the number of users in
    either audience; equal ones rank by id. An account without a shared user
    has no row. All pairs are compared for users who retweet up to ``few``
    accounts; the setting changes the work, never the result.
    """
    members = audiences(posts)
    others = members.select("user", F.col("account").alias("other"), F.col("size").alias("other_size"), F.col("degree").alias("_d"))
    columns = ("account", "size", "other", "other_size")
    single = _dealt(members.filter("degree > 1"), _shortest(members, "user", top + 1), "user").select(*columns)
    shared = members.filter(F.col("degree").between(2, few)).join(others.filter(F.col("_d") <= few), "user").filter("account < other")
    measured = _measured(_pairs(single.unionByName(shared.select(*columns))), members)
    best = _kept(_best(measured, top), "similar-accounts")
    if not members.filter(F.col("degree") > few).isEmpty():
        more = _measured(_pairs(_by_active_users(members, best, top, few).select(*columns)), members)
        best = _best(best.drop("rank").unionByName(more).distinct(), top)
    return best.select(F.col("account").alias("user_id"), "rank", F.col("other").alias("similar_user_id"), "n_shared", "similarity")
