"""Retweet-graph analytics: PageRank, connected components and triangles.

Nodes are every account that posted an accepted post and every known
retweeted account; an edge u -> v counts u's accepted retweets of v.
Both algorithms iterate joins and aggregations on DataFrames. PageRank's edges are hash-partitioned once by retweeter and saved;
every round's result is saved with a reliable checkpoint, so plans stay one
round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedlens.operators.joins import frequent_keys, join_to_one
from feedlens.session import ensure_checkpoint_dir, saved


def retweet_nodes(posts: DataFrame) -> DataFrame:
    """Distinct node ids (``node``) of the retweet graph."""
    authors = posts.select(F.col("user_id").alias("node"))
    targets = posts.filter(F.col("is_retweet") & (F.col("retweeted_user_id") != 0)).select(
        F.col("retweeted_user_id").alias("node")
    )
    return authors.unionByName(targets).distinct()


def retweet_edges(posts: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight): weight counts src's accepted retweets of dst."""
    rts = posts.filter(F.col("is_retweet") & (F.col("retweeted_user_id") != 0))
    return rts.groupBy(F.col("user_id").alias("src"), F.col("retweeted_user_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def _save_round(df: DataFrame, *measures) -> tuple[DataFrame, dict]:
    """Checkpoint one round's table and return it with ``measures`` observed while it was written.

    The table is computed once: it is cached for the checkpoint to copy, and
    the measures are taken by the same job instead of a second scan.
    """
    observation = Observation(f"round-{uuid.uuid4().hex}")
    cached = df.observe(observation, *measures).persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    stats = observation.get
    cached.unpersist()
    return saved, stats


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 500) -> DataFrame:
    """PageRank to its fixed point: node, pagerank (summing to 1).

    Teleport is uniform over all nodes, and the rank of nodes without
    out-edges is spread uniformly. Stops when the L1 change of a round
    falls below ``tol``. Each round is one join and aggregation into a
    checkpointed rank table; the change and the rank the next round sends
    along edges are observed while that table is written.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
        .repartition("src")
    )
    links = saved(links)
    flagged = (
        nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_out")), "node", "left")
        .select("node", F.coalesce(F.col("_out"), F.lit(False)).alias("has_out"))
    )
    flagged = saved(flagged)
    n = flagged.count()
    if n == 0:
        return spark.createDataFrame([], "node BIGINT, pagerank DOUBLE")
    ranks = saved(flagged.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    sending = ranks.agg(F.sum(F.when(F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_rounds):
        sent = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        # Rank held by nodes without out-edges is spread evenly, so every
        # node gets the same constant on top of what its in-edges bring.
        constant = F.lit((1.0 - damping * sending) / n)
        # The previous rank rides along, so measuring the change needs no join.
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("_old"))
            .join(sent, "node", "left")
            .select(
                "node", "has_out", "_old",
                (F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)) + constant).alias("rank"),
            )
        )
        new, stats = _save_round(
            new,
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("change"),
            F.sum(F.when(F.col("has_out"), F.col("rank"))).alias("sending"),
        )
        ranks = new.drop("_old")
        sending = stats["sending"] or 0.0
        if stats["change"] is None or stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
    return ranks.select("node", F.col("rank").alias("pagerank"))


def star_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node id reachable) for every node that has an edge.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    step links nodes to the smallest neighbour they know of, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the component size, also for long chains. The edges
    of a hub are spread over tasks. ``edges``
    has the columns src and dst; direction, repeats and loops don't matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    shape = (F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("src", "dst")).alias("digest"))
    links, before = _save_round(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter("src != dst").distinct(),
        *shape,
    )
    while before["edges"]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"), F.count(F.lit(1)).alias("n"))
        hubs = frequent_keys(smallest, ["src"], 2 * before["edges"])
        large = (
            join_to_one(both.filter("dst > src"), smallest.drop("n"), ["src"], hubs)
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct()
        )
        smallest = large.groupBy("src").agg(F.min("dst").alias("root"))
        small = (
            large.join(smallest, "src").filter("dst != root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
            .unionByName(smallest.withColumnRenamed("root", "dst")).distinct()
        )
        links, after = _save_round(small, *shape)
        if after == before:
            break
        before = after
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (the smallest node id of its connected component), for every row of ``nodes``."""
    linked = star_components(edges.select("src", "dst"))
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """How closely each node's neighbours are linked: node, n_neighbours, n_triangles, clustering.

    ``clustering`` is the share of a node's pairs of neighbours that are
    neighbours too, NULL below two neighbours. Direction, repeats and loops of
    ``edges`` (src, dst) don't matter.

    Each edge is directed to the end with more neighbours. However popular a
    node, at most about the square root of twice the number of edges then leave
    it, which bounds the pairs to look up.
    """
    links = saved(edges.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = saved(links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n")))
    popular = frequent_keys(degrees, ["node"], 2 * links.count())
    ranked = links
    for end in ("a", "b"):
        rank = degrees.select(F.col("node").alias(end), F.struct("n", "node").alias(f"{end}_rank"))
        ranked = join_to_one(ranked, rank, [end], popular.withColumnRenamed("node", end))
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    directed = saved(ranked.select(low["node"].alias("low"), high["node"].alias("high"), high.alias("rank")))
    pairs = directed.alias("x").join(directed.alias("y"), (F.col("x.low") == F.col("y.low")) & (F.col("x.rank") < F.col("y.rank"))).select(
        F.col("x.low").alias("corner"), F.col("x.high").alias("low"), F.col("y.high").alias("high"))
    closed = pairs.join(directed.select("low", "high"), ["low", "high"])
    corners = closed.select(F.explode(F.array("corner", "low", "high")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("t"))
    counted = nodes.join(degrees, "node", "left").join(corners, "node", "left").select(
        "node", F.coalesce("n", F.lit(0)).cast("long").alias("n_neighbours"), F.coalesce("t", F.lit(0)).cast("long").alias("n_triangles"))
    n = F.col("n_neighbours").cast("double")
    return counted.withColumn("clustering", F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)))
