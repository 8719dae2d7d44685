"""Mixing documents of several sources to target weights.

Targets share out the total number of words by source weight. To fill a
source's target, every document is first taken as many whole times as fit.
The rest is a subset-sum problem over document lengths: the same share of
every length is taken, and a bounded-knapsack search over the lengths left
fits the remaining budget to the word. Only counts per length take part, so
the work does not depend on how many documents a source has. Which documents
of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import fresh_dir

# Words left to the exact search; its tables take this many bits per length.
SEARCH_WORDS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
COMPUTED = ["size", "source_size", "target", "copies"]


def source_targets(sizes: dict, weights: tuple[float, ...], max_repeats: int) -> dict:
    """Each source's share of all words: by weight, but at most ``max_repeats`` times its size.

    What a source cannot take is shared again by weight among the others.
    Sources take the weights in turn, in code point order, null last.
    """
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    left, open_weight, targets = float(sum(sizes.values())), float(sum(weight.values())), {}
    for name in sorted(names, key=lambda x: sizes[x] / weight[x]):
        targets[name] = min(float(max_repeats * sizes[name]), left * weight[name] / open_weight)
        left -= targets[name]
        open_weight -= weight[name]
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    Bounded-knapsack search: bit ``w`` of a table says whether ``w`` words can
    be reached. A length's count is split into powers of two.
    """
    tables, steps, full = [1], [], (1 << (budget + 1)) - 1
    for length, count in counts.items():
        part = 1
        while count > 0 and length * min(part, count) <= budget:
            taken = min(part, count)
            tables.append((tables[-1] | (tables[-1] << (length * taken))) & full)
            steps.append((length, taken))
            count -= taken
            part *= 2
        if tables[-1] >> budget & 1:
            break
    words, chosen = tables[-1].bit_length() - 1, {}
    for (length, taken), before in zip(reversed(steps), reversed(tables[:-1])):
        if not before >> words & 1:
            chosen[length] = chosen.get(length, 0) + taken
            words -= length * taken
    return chosen


def _fill(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source's lengths: whole copies of every document, and how many documents get one more."""
    lengths = lengths.sort_values("size").reset_index(drop=True)
    total, target = int(lengths["source_size"][0]), float(lengths["target"][0])
    copies = int(target // total) if total else 0
    budget = round(target) - copies * total
    extra = (lengths["documents"] * (budget / total if total else 0)).astype("int64").clip(upper=lengths["documents"])
    left = budget - int((extra * lengths["size"]).sum())
    spare = lengths["documents"] - extra
    # Rounding down leaves up to one document per length; long ones go first, until the exact search can take over.
    for i in reversed(range(len(lengths))):
        if left <= SEARCH_WORDS:
            break
        if spare[i] and 0 < lengths["size"][i] <= left:
            more = min(int(spare[i]), 1 + int(left - SEARCH_WORDS) // int(lengths["size"][i]), left // int(lengths["size"][i]))
            extra[i] += more
            spare[i] -= more
            left -= more * int(lengths["size"][i])
    found = fit_budget({int(s): int(n) for s, n in zip(lengths["size"], spare) if s > 0 and n > 0}, min(left, SEARCH_WORDS)) if left > 0 else {}
    extra += lengths["size"].map(found).fillna(0).astype("int64")
    return lengths.assign(base=copies, extra=extra)[["source", "size", "documents", "source_size", "target", "base", "extra"]]


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17,
) -> DataFrame:
    """Every input row with ``size`` (words), ``source_size``, ``target`` and ``copies`` (times the mix reads it).

    A null text has no words; null is a source of its own. Rows that repeat
    id and text get the same number of copies. These four columns replace
    input columns of the same names. One row per source comes to the driver
    to set targets, so sources must be a moderate number (up to millions).
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    path = fresh_dir(spark, "mix-sizes")
    docs.select(F.col(source_col).alias("source"), words.alias("size"), order.alias("order")).write.parquet(path)
    sizes = spark.read.schema("source string, size long, order long").parquet(path)

    totals = {r["source"]: r["total"] for r in sizes.groupBy("source").agg(F.sum("size").alias("total")).toLocalIterator()}
    targets = source_targets(totals, weights, max_repeats)
    shares = spark.createDataFrame([(s, totals[s], targets[s]) for s in totals], "source string, source_size long, target double")
    lengths = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    lengths = lengths.join(shares, lengths["source"].eqNullSafe(shares["source"])).drop(shares["source"])
    path = fresh_dir(spark, "mix-lengths")
    lengths.groupBy("source").applyInPandas(
        _fill, "source string, size long, documents long, source_size long, target double, base long, extra long"
    ).write.parquet(path)
    plan = spark.read.parquet(path)

    # The last hash taken of each length. Ranks are found within parts of the hash range, so a length that many documents share is no single task's work.
    split = plan.filter("extra > 0 AND extra < documents").select(F.col("source").alias("s"), F.col("size").alias("l"), "extra")
    part = F.shiftright("order", 56)
    ranked = sizes.join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))).select("s", "l", "extra", part.alias("part"), "order")
    before = F.sum("n").over(Window.partitionBy("s", "l").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranked.groupBy("s", "l", "part", "extra").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    last = parts.filter("before < extra AND before + n >= extra").select("s", "l", "part", (F.col("extra") - F.col("before")).alias("rank"))
    inside = ranked.alias("r").join(last.alias("p"), F.expr("r.s <=> p.s AND r.l = p.l AND r.part = p.part")).select("r.s", "r.l", "r.part", "r.order", "p.rank")
    cuts = inside.withColumn("at", F.row_number().over(Window.partitionBy("s", "l", "part").orderBy("order"))).filter("at = rank").select("s", "l", F.col("order").alias("cut"))

    path = fresh_dir(spark, "mix-plan")
    taken = F.when(F.col("extra") == 0, F.lit(None)).when(F.col("extra") >= F.col("documents"), F.lit(2**63 - 1)).otherwise(F.col("cut"))
    plan.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")), "left").select(
        F.col("source").alias("s"), F.col("size").alias("l"), "source_size", "target", "base", taken.alias("cut")
    ).write.parquet(path)
    plan = spark.read.parquet(path)
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c.lower() not in COMPUTED]
    rows = docs.select(F.struct("*").alias("doc"), words.alias("size"), order.alias("order"), F.col(source_col).alias("source"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))).select(
        *kept, "size", "source_size", "target",
        (F.col("base") + F.when(F.col("order") <= F.col("cut"), 1).otherwise(0)).alias("copies"),
    )
