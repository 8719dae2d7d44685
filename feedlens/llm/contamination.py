"""Documents that contain benchmark items, copied or edited.

Every stretch of consecutive n-grams of an item gives up its rarest ones,
counted over all documents, as seeds. Wherever a document holds a seed, the
words around it are aligned with the item (Smith-Waterman), and the alignment
score says how much of the item is there. Because each stretch has a seed, an
item stays findable when all its words are common or when it leaked into many
documents.

Items are searched in blocks of bounded size. A block's seeds go to all tasks,
so documents are neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlens.llm.words import bound_batches, hash_words, row_of, row_spans, small_batches

MATCH, MISMATCH, GAP = 2, -1, -1
# Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Chinese and Japanese. Each counts as a word.
UNSPACED = r"([\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
FILTER_BITS = 22
AT_ONCE = 256


class Seeds:
    """Item n-grams by hash, with every place they occur at."""

    def __init__(self, grams: np.ndarray, items: np.ndarray, places: np.ndarray):
        order = np.argsort(grams, kind="stable")
        self.items, self.places = items[order], places[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.counts = np.diff(np.append(self.first, len(order)))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which spans are seeds, and their numbers."""
        at = np.flatnonzero(self.filter[spans >> np.uint64(64 - FILTER_BITS)])
        number = np.minimum(np.searchsorted(self.grams, spans[at]), len(self.grams) - 1)
        hit = self.grams[number] == spans[at]
        return at[hit], number[hit]


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each item with its passage."""
    rows, width = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), rows), np.uint64), np.ones((len(items), width), np.uint64)
    for i, (x, y) in enumerate(zip(items, passages)):
        a[i, : len(x)], b[i, : len(y)] = x, y
    steps = -GAP * np.arange(width + 1, dtype=np.int32)
    score, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for i in range(rows):
        new = np.maximum(score + GAP, 0)
        np.maximum(new[:, 1:], score[:, :-1] + np.where(a[:, i, None] == b, MATCH, MISMATCH), out=new[:, 1:])
        score = np.maximum.accumulate(new + steps, axis=1) - steps  # gaps along the passage
        np.maximum(best, score.max(axis=1), out=best)
    return best


def _count_seeds(seeds, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.value.grams), np.int64)
        for batch in small_batches(batches):
            spans, _ = row_spans(*hash_words(batch.column("text"), lower=True), length)
            total += np.bincount(seeds.value.find(spans)[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["seed", "n"])
    return run


def _align_documents(seeds, items, length: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (item_words, item_bounds) = seeds.value, items.value
        for batch in small_batches(batches):
            words, bounds = hash_words(batch.column("text"), lower=True)
            spans, starts = row_spans(words, bounds, length)
            at, number = known.find(spans)
            repeats = known.counts[number]
            place = np.repeat(known.first[number] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
            item, begin = known.items[place], np.repeat(starts[at], repeats) - known.places[place]
            row = row_of(bounds)[np.repeat(starts[at], repeats)]
            size = np.diff(item_bounds)[item]
            slack = size // 4 + 2
            # Seeds of one copy lie on about the same diagonal and need one alignment.
            order = np.lexsort((begin, item, row))
            row, item, begin, size, slack = (x[order] for x in (row, item, begin, size, slack))
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] // slack[1:] != begin[:-1] // slack[:-1])
            row, item, begin, size, slack = (x[new] for x in (row, item, begin, size, slack))
            share = np.zeros(len(row))
            order = np.argsort(size, kind="stable")
            for part in (order[i : i + AT_ONCE] for i in range(0, len(order), AT_ONCE)):
                passages = [words[max(bounds[r], b - s) : min(bounds[r + 1], b + n + 2 * s)] for r, b, n, s in zip(row[part], begin[part], size[part], slack[part])]
                share[part] = align([item_words[item_bounds[i] : item_bounds[i + 1]] for i in item[part]], passages) / (MATCH * size[part])
            hit = share >= least
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[hit])), pa.array(item[hit], pa.int64()), pa.array(share[hit])], ["id", "item", "share"]
            )
    return run


def _rarest(words: np.ndarray, bounds: np.ndarray, grams: Seeds, counts: np.ndarray, spans: np.ndarray, at: np.ndarray, stretch: int) -> np.ndarray:
    """Indices into ``spans``: the rarest of each ``stretch`` consecutive n-grams of an item, and those about as rare.

    Small differences in counts don't matter: an edited copy lacks just the
    n-grams that only full copies hold, which makes these the rarest.
    """
    counts = counts[np.searchsorted(grams.grams, spans)]
    owner, chosen = row_of(bounds)[at], set()
    for a, b in zip(*(np.searchsorted(owner, np.unique(owner), side=s) for s in ("left", "right"))):
        for i in range(a, max(a + 1, b - stretch + 1)):
            near = counts[i : min(i + stretch, b)]
            chosen.update((i + np.flatnonzero(near <= 8 * near.min() + 64)).tolist())
    return np.array(sorted(chosen), np.int64)


def _search(docs: DataFrame, block: list[Row], length: int, stretch: int, least: float) -> DataFrame:
    spark = docs.sparkSession
    words, bounds = hash_words(pa.array([r["text"] for r in block], pa.string()), lower=True)
    spans, at = row_spans(words, bounds, length)
    owner = row_of(bounds)[at]
    grams = Seeds(spans, owner, at - bounds[owner])
    counts = np.zeros(len(grams.grams), np.int64)
    if len(spans):
        found = docs.select("text").mapInArrow(_count_seeds(spark.sparkContext.broadcast(grams), length), "seed long, n long")
        for seed, n in found.groupBy("seed").agg(F.sum("n")).toLocalIterator():
            counts[seed] = n
    rare = _rarest(words, bounds, grams, counts, spans, at, stretch)
    seeds = Seeds(spans[rare], owner[rare], (at - bounds[owner])[rare])
    if not len(rare):
        docs = docs.limit(0)
    share = spark.sparkContext.broadcast
    hits = docs.mapInArrow(_align_documents(share(seeds), share((words, bounds)), length, least), "id long, item long, share double")
    names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(block)], "item long, item_id long")
    return hits.groupBy("id", "item").agg(F.max("share").alias("similarity")).join(F.broadcast(names), "item").select("id", "item_id", "similarity")


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", ngram: int = 3, stretch: int = 4, least_share: float = 0.5, block_words: int = 1 << 20,
) -> DataFrame:
    """``id_col``, ``item_col`` and ``similarity`` for every document that holds at least ``least_share`` of an item.

    ``similarity`` is the alignment score over the score of a full copy. A-Z
    is lower-cased. Null and empty texts match nothing. Items shorter than
    ``ngram`` words are found only as full copies. Repeated items are each
    reported. Rows that share an id are reported as one document, rows with a
    null id under a null id.
    """
    bound_batches(docs.sparkSession)
    rows, items = (
        df.select(F.col(key).cast("long").alias("id"), F.regexp_replace(text, UNSPACED, " $1 ").alias("text"))
        for df, key, text in ((docs, id_col, text_col), (benchmark, item_col, item_text_col)))
    size = F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")))
    found, blocks = [], {length: ([], 0) for length in range(1, ngram + 1)}

    def search(length: int) -> None:
        found.append(_search(rows, blocks[length][0], length, stretch, least_share if length == ngram else 1.0))
        blocks[length] = ([], 0)

    for item in items.withColumn("size", size).filter("size > 0").toLocalIterator():
        length = min(item["size"], ngram)
        block, words = blocks[length]
        block.append(item)
        blocks[length] = block, words + item["size"]
        if blocks[length][1] >= block_words:
            search(length)
    for length in blocks:
        if blocks[length][0] or length == ngram and not found:
            search(length)
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "similarity")
