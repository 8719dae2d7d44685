"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over whole words and the
first four bytes of words, so that inflected forms still match. A term's weight
also grows with how well it tells toxic examples from others: most words of a
text say nothing about its tone, and plain TF-IDF lets them choose the
neighbours. Terms that come again in a text count more, as one alone is often
chance. Document frequencies are counted over the whole table.

Examples lie in blocks. For each term, the index knows its largest weight in
every block, and so the most that a text's similarity can reach there. Blocks
that can't hold one of the nearest examples are never opened, yet the
neighbours are exact.

The neighbours vote by similarity and are returned as evidence. A part of the
examples is kept out of the index and turns votes into probabilities.

Examples are a bounded sample of the labelled rows (``max_examples``); all
else covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import bound_batches, hash_words, pack_slices, row_of, small_batches, text_bytes
from feedlens.session import fresh_dir

STEM = 4
PAIR = 6  # two characters of three bytes
TEXTS = 256  # searched together
WIDTH = 64  # examples of a block
FIRST = 8  # blocks opened before any is ruled out
NEIGHBOURS = 7
COMMON = 1 / 30
MIN_EXAMPLES = 4
MIN_SEPARATION = 0.7  # standard errors; terms below say too little about the label to be worth a search
ONCE = 0.2  # what a term counts that occurs once
# Lower-case ASCII letters, digits and all other scripts; what separates words is 0.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint8)


def word_stems(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the first four bytes, as one number, of every word.

    Characters of three bytes or more start a word each, as many of their
    scripts write no spaces. These words are pairs of characters.
    """
    data = np.append(LETTERS[data], np.zeros(PAIR, np.uint8))
    first = data[:-PAIR] > 0
    after = np.zeros(len(first), bool)
    after[1:] = first[:-1] & (data[1:-PAIR] < 0xE0)
    after[bounds[:-1][bounds[:-1] < len(after)]] = False
    at = np.flatnonzero(first & ~after)
    row = np.searchsorted(bounds, at, side="right") - 1
    stems, inside = data[at].astype(np.uint32), np.ones(len(at), bool)
    for i in range(1, STEM):
        inside &= (data[at + i] > 0) & (at + i < bounds[row + 1])
        stems = (stems << np.uint32(8)) | np.where(inside, data[at + i], 0).astype(np.uint32)
    pairs = np.flatnonzero(inside & (data[at] >= 0xE0))
    ends = at[pairs] + STEM
    ends = np.where(ends + 2 <= bounds[row[pairs] + 1], ends, len(data) - 2)
    stems[pairs] ^= ((data[ends].astype(np.uint32) << np.uint32(8)) | data[ends + 1]) * np.uint32(0x9E3779B1)
    return row, stems


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every term: whole words in lower case, and how words start."""
    data, bounds = text_bytes(column)
    spaced = np.where(LETTERS[data] > 0, LETTERS[data], np.uint8(32))
    lowered = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(spaced)])
    whole, word_bounds = hash_words(lowered)
    row, stems = word_stems(data, bounds)
    return np.concatenate([row_of(word_bounds), row]), np.concatenate([whole.view(np.int64), stems.astype(np.int64)])


def term_counts(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, numbers and counts of the terms that the sorted ``vocabulary`` holds."""
    row, found = text_terms(column)
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    number = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    known = vocabulary[number] == found
    keys, counts = np.unique((row[known].astype(np.int64) << 32) | number[known], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... of every range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class BlockMaxIndex:
    """Exact search for the labelled examples with the largest products.

    Vectors are given by their entries other than zero, which are positive.
    Terms that many examples hold are kept as a matrix, the others as lists.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int, n_examples: int):
        self.n_blocks = -(-n_examples // WIDTH)
        size = self.n_blocks * WIDTH
        # Examples with the same heaviest term are neighbours, which keeps a block's largest weights close to all its weights.
        heaviest = np.full(n_examples, n_terms)
        by_weight = np.argsort(weights, kind="stable")
        heaviest[rows[by_weight]] = terms[by_weight]
        self.numbers = np.append(np.argsort(heaviest, kind="stable"), np.arange(n_examples, size))
        self.n_examples, places = n_examples, np.argsort(self.numbers)[rows]

        sizes = np.bincount(terms, minlength=n_terms)
        common = np.flatnonzero(sizes > COMMON * n_examples)
        self.common = np.full(n_terms, -1)
        self.common[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), size), np.float32)
        often = self.common[terms] >= 0
        self.matrix[self.common[terms[often]], places[often]] = weights[often]
        self.matrix_peaks = self.matrix.reshape(len(common), self.n_blocks, WIDTH).max(axis=2)

        terms, places, weights = terms[~often], places[~often], weights[~often]
        order = np.lexsort((places, terms))
        terms, self.places, self.weights = terms[order], places[order], weights[order].astype(np.float32)
        lists = terms * self.n_blocks + self.places // WIDTH
        self.starts = np.flatnonzero(np.diff(lists, prepend=-1))
        self.lengths = np.diff(self.starts, append=len(lists))
        self.peaks = np.maximum.reduceat(self.weights, self.starts) if len(lists) else self.weights
        self.blocks = lists[self.starts] % self.n_blocks
        self.term_starts = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def nearest(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and numbers of each text's nearest examples, nearest first; ties go to the lower number."""
        often = self.common[terms] >= 0
        texts = np.zeros((n_rows, len(self.matrix)), np.float32)
        texts[rows[often], self.common[terms[often]]] = weights[often]
        rows, terms, weights = rows[~often], terms[~often], weights[~often]
        n_lists = self.term_starts[terms + 1] - self.term_starts[terms]
        lists, rows, weights = _ranges(self.term_starts[terms], n_lists), np.repeat(rows, n_lists), np.repeat(weights, n_lists)
        cells = rows * self.n_blocks + self.blocks[lists]
        bounds = texts @ self.matrix_peaks + np.bincount(cells, weights * self.peaks[lists], n_rows * self.n_blocks).reshape(n_rows, -1)

        similar = np.full((n_rows, self.n_blocks * WIDTH), -1.0)
        most, first = min(NEIGHBOURS, self.n_examples), min(FIRST, self.n_blocks)
        opened = np.zeros(bounds.shape, bool)
        np.put_along_axis(opened, np.argpartition(-bounds, first - 1, axis=1)[:, :first], True, 1)
        chosen = opened
        for last in (False, True):
            for block in np.flatnonzero(chosen.any(axis=0)):
                own, span = np.flatnonzero(chosen[:, block]), slice(block * WIDTH, (block + 1) * WIDTH)
                similar[own, span] = texts[own] @ self.matrix[:, span]
            used = chosen.ravel()[cells]
            lengths = self.lengths[lists[used]]
            at = _ranges(self.starts[lists[used]], lengths)
            similar += np.bincount(
                np.repeat(rows[used] * similar.shape[1], lengths) + self.places[at], np.repeat(weights[used], lengths) * self.weights[at], similar.size
            ).reshape(similar.shape)
            similar[:, self.n_examples :] = -1.0
            if not last:
                least = -np.partition(-similar, most - 1, axis=1)[:, most - 1]
                chosen = (bounds >= least[:, None] - 1e-5) & ~opened
        rank = self.numbers - np.rint(similar * 1e6).astype(np.int64) * similar.shape[1]
        near = np.argpartition(rank, most - 1, axis=1)[:, :most]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(rank, near, 1), axis=1), 1)
        return np.take_along_axis(similar, near, 1), self.numbers[near]


def find_neighbours(index: BlockMaxIndex, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """``index.nearest`` for any number of texts, some at a time. ``rows`` ascend."""
    found = []
    for a in range(0, n_rows, TEXTS):
        own = slice(*np.searchsorted(rows, [a, a + TEXTS]))
        found.append(index.nearest(rows[own] - a, terms[own], weights[own], min(TEXTS, n_rows - a)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def toxic_share(similar: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The toxic share of each text's neighbours by similarity; -1 if none is similar."""
    total = similar.sum(axis=1)
    return np.where(total > 0, (similar * toxic).sum(axis=1) / np.where(total > 0, total, 1), -1.0)


def _weights(rows: np.ndarray, counts: np.ndarray, worth: np.ndarray, n_rows: int) -> np.ndarray:
    """The entries of unit vectors, from how often each term occurs and what it is worth."""
    weights = (ONCE + np.log(counts)) * worth
    return weights / np.sqrt(np.maximum(np.bincount(rows, weights**2, n_rows), 1e-30))[rows]


def _separation(n: np.ndarray, toxic: np.ndarray, squares: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """How many standard errors lie between a term's mean frequency in toxic examples and in others.

    ``n`` and ``toxic`` are sums of frequencies over all and over toxic examples.
    """
    total = n_toxic + n_other
    spread = squares / total - (n / total) ** 2 + 1 / total
    return np.abs(toxic / n_toxic - (n - toxic) / n_other) / np.sqrt(spread * (1 / n_toxic + 1 / n_other))


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote to the share of toxic examples (isotonic regression with one example's worth of doubt)."""
    steps: list[list[float]] = []  # least vote, toxic, all
    for vote in np.unique(votes):
        steps.append([vote, float(labels[votes == vote].sum()), float((votes == vote).sum())])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, toxic, n = steps.pop()
            steps[-1][1] += toxic
            steps[-1][2] += n
    share = labels.mean() if len(labels) else 0.0
    return np.array([s[0] for s in steps]), np.array([(s[1] + share) / (s[2] + 1) for s in steps])


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        row, found = text_terms(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
        for i in range(batch.num_rows):
            terms, counts = np.unique(found[order[cuts[i] : cuts[i + 1]]], return_counts=True)
            columns = [terms, ONCE + np.log(counts), np.full(len(terms), toxic[i], np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["term", "frequency", "toxic"])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_examples: int = 8000, reject_from: float = 0.7,
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` (1 from ``reject_from`` on) and ``neighbours`` for every row of ``docs``.

    ``neighbours`` lists the nearest examples by ``id``, ``similarity`` and
    ``toxic``, nearest first; those that share no term are left out.

    ``labels`` has ``id_col`` and ``label_col`` (1 for toxic). Repeated labels
    count as toxic if one is; rows with a null id or label are skipped. A text
    that shares no term with any example, such as an empty or null one, gets
    the toxic share among examples of that kind. Without both toxic and other
    examples, every score is 0.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(max_examples)
    path = fresh_dir(spark, "toxicity-examples")
    rows.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).write.parquet(path)  # at most max_examples small rows are sent
    examples = spark.read.schema(f"id {id_type}, text string, toxic int").parquet(path)
    examples = examples.withColumn("test", F.pmod(F.xxhash64("id", F.lit(4)), F.lit(4)) == 0)
    sizes = {(r["test"], r["toxic"]): r["count"] for r in examples.groupBy("test", "toxic").count().collect()}
    n_toxic, n_other = sizes.get((False, 1), 0), sizes.get((False, 0), 0)

    # Terms of fewer examples can't tell the labels apart. The driver gets one row per term, however long the texts.
    frequency = F.col("frequency")
    terms = examples.filter("NOT test").select("toxic", "text").mapInArrow(_example_terms, "term long, frequency double, toxic int")
    terms = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("examples"), F.sum(frequency).alias("n"), F.sum(frequency * F.col("toxic")).alias("toxic"), F.sum(frequency**2).alias("squares"))
    learnt = terms.filter(F.col("examples") >= MIN_EXAMPLES).orderBy("term").toArrow() if n_toxic and n_other else None
    vocabulary, separation = np.zeros(0, np.int64), np.zeros(0)
    if learnt:
        vocabulary, *sums = (learnt[c].to_numpy() for c in ("term", "n", "toxic", "squares"))
        separation = _separation(*sums, n_toxic, n_other)
        vocabulary, separation = vocabulary[separation >= MIN_SEPARATION], separation[separation >= MIN_SEPARATION]
    shared = spark.sparkContext.broadcast(vocabulary)

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in small_batches(batches):
            total[:-1] += np.bincount(term_counts(batch.column("text"), shared.value)[1], minlength=len(total) - 1)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    def packed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            row, terms, counts = term_counts(batch.column("text"), shared.value)
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            packed = [pack_slices(x.astype(np.uint32), cuts) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "test", "toxic")), *packed], ["id", "test", "toxic", "terms", "counts"])

    index, worth, ids, toxic, least, scores = None, np.zeros(0), None, np.zeros(0), np.zeros(0), np.zeros(0)
    if len(vocabulary):
        found = np.zeros(len(vocabulary) + 1)
        counted = rows.select("text").mapInArrow(document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        found[counted["term"].to_numpy()] = counted["n"].to_numpy()
        worth = (np.log((1 + found[-1]) / (1 + found[:-1])) + 1) * separation
        packed = examples.orderBy("id").select("id", "test", "toxic", "text").mapInArrow(
            packed_terms, f"id {id_type}, test boolean, toxic int, terms binary, counts binary").toArrow()
        parts = []
        for part in (packed.filter(pc.invert(packed["test"])), packed.filter(packed["test"])):
            terms, counts = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint32).astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(part)), [len(x) // 4 for x in part["terms"].to_pylist()])
            parts.append((row, terms, _weights(row, counts, worth[terms], len(part)), len(part), part["toxic"].to_numpy().astype(np.float64)))
            ids = part["id"].combine_chunks() if ids is None else ids
        (row, terms, weights, size, toxic), (*tests, answers) = parts
        index = BlockMaxIndex(row, terms, weights, len(vocabulary), size)
        if len(answers):
            similar, numbers = find_neighbours(index, *tests)
            least, scores = calibrate(toxic_share(similar, toxic[numbers]), answers)
    model = spark.sparkContext.broadcast((vocabulary, worth, index, ids, toxic, least, scores))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, worth, index, ids, toxic, least, scores = model.value
        for batch in small_batches(batches):
            similar, numbers = np.zeros((batch.num_rows, 0)), np.zeros((batch.num_rows, 0), np.int64)
            if index:
                row, terms, counts = term_counts(batch.column("text"), vocabulary)
                similar, numbers = find_neighbours(index, row, terms, _weights(row, counts, worth[terms], batch.num_rows), batch.num_rows)
            near = similar > 0
            step = np.maximum(np.searchsorted(least, toxic_share(similar, toxic[numbers]), side="right") - 1, 0)
            number = pa.array(numbers[near])
            evidence = pa.StructArray.from_arrays(
                [ids.take(number) if index else pa.nulls(0, batch.schema.field("id").type), pa.array(similar[near]), pa.array(toxic[numbers[near]].astype(np.int32))],
                ["id", "similarity", "toxic"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)), evidence)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores[step] if len(scores) else np.zeros(len(near))), lists], ["id", "score", "neighbours"])

    evidence = f"array<struct<id: {id_type}, similarity: double, toxic: int>>"
    scored = rows.mapInArrow(score, f"id {id_type}, score double, neighbours {evidence}")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= reject_from).cast("int").alias("predicted"), "neighbours")
