"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a document's class is everything reachable over
links. The steps:

1. Each document gets 256 minima over its distinct shingles. The first 128
   form 32 band keys. Of every minimum the two low bits are kept and packed
   into 64 bytes. Equal sets are then treated as one.
2. Documents that share a band key are compared by counting equal packed
   bits, corrected for chance matches. Pairs estimated clearly below the
   threshold are left out; the rest form candidate groups.
3. Inside each candidate group, full shingle sets decide every link.

Steps 2 and 3 never list all pairs of a group. A task returns just enough
links to keep its members connected (a spanning forest), which leaves the
classes unchanged. Groups too large for one task are cut into blocks and every
two blocks are compared in a task of their own, so a group may hold any share
of the documents.

A pair at a similarity of exactly 0.8 shares no band with probability 5e-8,
and the estimate drops it with probability below 1e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import bound_batches, complete_groups, hash_words, mix, only_chunk, packed_values, small_batches, span_hashes
from feedlens.operators.graph import star_components
from feedlens.session import fresh_dir

HASHES = 256
BANDS, ROWS_PER_BAND = 32, 4
SKETCH_BYTES = HASHES * 2 // 8
FACTORS = np.random.default_rng(8).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = np.random.default_rng(9).integers(0, 2**32, HASHES, dtype=np.uint32)
BAND_NUMBERS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
ODD_BITS = np.uint64(0x5555555555555555)
# Standard errors of the estimated similarity allowed below the threshold.
SLACK = 5
# Ids of candidates that are sent to all tasks instead of moving the texts to them.
SENT_IDS = 2_000_000


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``length`` count as one shingle."""
    if len(words) >= length:
        return np.unique(span_hashes(words, length))
    return mix(span_hashes(words, len(words)) + np.uint64(len(words))) if len(words) else words


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(HASHES, 2**32 - 1, np.uint32)
    for a in range(0, len(low), 128):
        np.minimum(minima, (low[a : a + 128, None] * FACTORS + SHIFTS).min(axis=0), out=minima)
    return minima


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = hash_words(batch.column("text"), lower=True)
            sizes, keys, bands, sketches = [], [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                shingles = shingle_set(words[a:b], length)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    sketches.append(None)
                    continue
                minima = _minima(shingles)
                # The low bits of a linear hash are weak, so they are taken after mixing.
                mixed = mix(minima.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32)))
                rows = mixed[: BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(mix(rows.sum(axis=1, dtype=np.uint64) ^ BAND_NUMBERS).view(np.int64))
                pairs = (mixed & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
                sketches.append((pairs << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "set_key", "bands", "sketch"],
            )
    return run


def _forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links connect: a search that never revisits a reached member.

    ``linked(i, others)`` says which of ``others`` member ``i`` is linked with.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = linked(at, left)
            found = left[hit].tolist()
            links += [(at, x) for x in found]
            queue += found
            left = left[~hit]
    return links


def _matches(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    differ = sketch ^ others
    return HASHES - np.bitwise_count((differ | (differ >> np.uint64(1))) & ODD_BITS).sum(axis=-1, dtype=np.int64)


def least_matches(threshold: float) -> int:
    """Equal 2-bit values, of 256, that a pair at ``threshold`` reaches but for ``SLACK`` standard errors."""
    share = threshold + (1 - threshold) / 4  # a quarter of the other minima match by chance
    return int(np.floor(HASHES * share - SLACK * np.sqrt(HASHES * share * (1 - share))))


LINKS = "src long, dst long"


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    src, dst = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in pairs)]) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])


def _estimated_links(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, "task"):
            task, ids = table.column("task").to_numpy(), table.column("id").to_numpy()
            sketches = packed_values(only_chunk(table, "sketch"), np.uint64)[0].reshape(-1, SKETCH_BYTES // 8)
            starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            near = pairs[_matches(sketches[pairs], sketches[pairs + 1]) >= least]
            out = [(ids[near], ids[near + 1])]
            for a, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                own, names = sketches[a : a + n], ids[a : a + n]
                found = np.array(_forest(n, lambda i, others: _matches(own[i], own[others]) >= least), np.int64).reshape(-1, 2)
                out.append((names[found[:, 0]], names[found[:, 1]]))
            yield _links(out)
    return run


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with ``100 * intersection >= percent * union``."""
    sizes = np.array([len(x) for x in sets])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.append(0, np.cumsum(sizes))
    marked = np.zeros(len(values), bool)
    state = {"members": np.arange(len(sets)), "numbers": numbers, "starts": first[:-1]}

    def linked(at: int, others: np.ndarray) -> np.ndarray:
        if len(others) < len(state["members"]) * 0.7:
            keep = np.isin(state["members"], others, assume_unique=True)
            spread = np.repeat(keep, sizes[state["members"]])
            members = state["members"][keep]
            state.update(members=members, numbers=state["numbers"][spread], starts=np.append(0, np.cumsum(sizes[members])[:-1]))
        own = numbers[first[at] : first[at + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[state["numbers"]], state["starts"], dtype=np.int64)
        marked[own] = False
        common = common[np.searchsorted(state["members"], others)]
        return 100 * common >= percent * (sizes[at] + sizes[others] - common)

    return _forest(len(sets), linked)


def _confirmed_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, "task"):
            task, ids = table.column("task").to_numpy(), table.column("id").to_numpy()
            flat, sizes = packed_values(only_chunk(table, "shingles"), np.uint64)
            cuts = np.append(0, np.cumsum(sizes))
            starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            out = []
            for a, b in zip(starts[:-1], starts[1:]):
                sets = [flat[cuts[i] : cuts[i + 1]] for i in range(a, b)]
                found = np.array(exact_links(sets, percent), np.int64).reshape(-1, 2) + a
                out.append((ids[found[:, 0]], ids[found[:, 1]]))
            yield _links(out)
    return run


def _shingle_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = hash_words(batch.column("text"), lower=True)
            sets = [shingle_set(words[a:b], length).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("id"), pa.array(sets, pa.binary())], ["group", "id", "shingles"])
    return run


def _in_tasks(members: DataFrame, sizes: DataFrame, group: str, per_block: int) -> DataFrame:
    """Deal each group's members to tasks so that every two of them meet in one.

    ``sizes`` has each group's ``weight``. A group of up to ``per_block`` is
    one task. A larger one is cut into blocks and each two blocks are a task.
    """
    blocks = F.ceil(F.col("weight") / per_block).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(5)), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)))
    dealt = members.join(sizes.select(group, blocks.alias("blocks")), group).select("*", own.alias("own")).select("*", other.alias("other"))
    task = F.when(F.col("blocks") <= 2, F.xxhash64(F.col(group))).otherwise(
        F.xxhash64(F.col(group), F.least("own", "other"), F.greatest("own", "other")))
    return dealt.withColumn("task", task).drop("blocks", "own", "other").repartition("task").sortWithinPartitions("task")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps start from it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
    block_members: int = 4096, block_shingles: int = 1 << 21,
) -> DataFrame:
    """The near-duplicate class of every row: ``id_col``, ``n_shingles``, ``component_id``.

    A-Z is lower-cased; words are runs of characters other than space and
    0x09-0x0D. ``component_id`` is the smallest id reachable over links, the
    row's own id if there is none. Null, empty and blank texts have no
    shingles and no links. A row with a null id is linked with nothing and has
    a null class. Rows that repeat an id share one class.
    """
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = _saved(
        source.mapInArrow(_describe(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>, sketch binary"),
        "near-duplicate-sketches",
    )
    distinct = described.filter("id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("id", "n_shingles", "bands", "sketch")).alias("first")
    )
    sets = _saved(distinct.select("set_key", "first.*"), "near-duplicate-sets")

    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("weight")).filter("weight > 1")
    members = banded.join(shared, "band").join(sets.select("id", "sketch").distinct(), "id")
    candidates = _in_tasks(members.select("band", "id", "sketch"), shared, "band", block_members)
    near = candidates.select("task", "id", "sketch").mapInArrow(_estimated_links(least_matches(percent / 100)), LINKS)
    groups = _saved(star_components(near).select(F.col("node").alias("id"), F.col("component").alias("group")), "near-duplicate-groups")
    # A few ids go to the texts, so that only texts in groups are moved. Each takes 16 bytes.
    few = groups.count() <= SENT_IDS

    weights = sets.join(groups, "id").groupBy("group").agg(F.sum("n_shingles").alias("weight"))
    full = (
        source.join(F.broadcast(groups) if few else groups.hint("merge"), "id").mapInArrow(_shingle_sets(shingle_words), "group long, id long, shingles binary")
    )
    tasks = _in_tasks(full, weights, "group", block_shingles).select("task", "id", "shingles")
    links = tasks.mapInArrow(_confirmed_links(percent), LINKS)
    classes = sets.select("set_key", "id").join(
        star_components(links).withColumnRenamed("node", "id"), "id", "left"
    ).select("set_key", F.coalesce("component", "id").alias("component_id"))
    return (
        described.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
        .join(classes, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
