"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its prefixes,
modulo a prime. The hash of any span follows from two entries, so two spans
are compared in constant time, and binary search finds how far two texts agree
from given positions. The fingerprint is the hash of the whole text followed
by the smallest hashes among all spans of a fixed length. Two fingerprints
share those in proportion to what their texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import mix

PRIME = 2**31 - 1
BASES = (1_000_003, 1_299_709_099)
P = np.uint64(PRIME)
SPAN = 16
SAMPLES = 64

_tables: dict[int, np.ndarray] = {}


def _modulo(values: np.ndarray) -> np.ndarray:
    values = (values & P) + (values >> np.uint64(31))
    values = (values & P) + (values >> np.uint64(31))
    return np.where(values >= P, values - P, values)


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, doubled in length until ``size`` are there."""
    table = _tables.get(base, np.ones(1, np.uint64))
    while len(table) < size:
        table = np.concatenate([table, _modulo(table * np.uint64(pow(base, len(table), PRIME)))])
    _tables[base] = table
    return table[:size]


class PrefixHashes:
    """Constant-time span hashes of one text; positions are code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for base in BASES:
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(_modulo(codes * _powers(base, self.length)), out=sums[1:])
            self.prefixes.append(_modulo(sums))

    def spans(self, length: int) -> np.ndarray:
        """The 62-bit hash of every span of ``length`` code points."""
        parts = []
        for base, sums in zip(BASES, self.prefixes):
            moved = _powers(pow(base, -1, PRIME), self.length + 1)[: self.length + 1 - length]
            parts.append(_modulo(_modulo(sums[length:] + P - sums[: len(sums) - length]) * moved))
        return (parts[0] << np.uint64(31)) | parts[1]

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans are equal."""
        for base, a, b in zip(BASES, self.prefixes, other.prefixes):
            left = (int(a[start + length]) - int(a[start])) * pow(base, other_start, PRIME)
            right = (int(b[other_start + length]) - int(b[other_start])) * pow(base, start, PRIME)
            if (left - right) % PRIME:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from the two positions on are equal, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        whole = int(self.spans(self.length)[0]) if self.length else 0
        spans = mix(self.spans(min(SPAN, self.length))) if self.length else np.zeros(0, np.uint64)
        share = 4 * SAMPLES / max(len(spans), 1)
        while True:
            low = spans if share >= 1 else spans[spans < np.uint64(int(share * 2**64))]
            found = np.unique(low)
            if len(found) >= SAMPLES or share >= 1:
                break
            share *= 8
        return f"{whole:016x}" + found[:SAMPLES].astype(">u8").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The estimated share of spans that two texts have in common (Jaccard), from their fingerprints."""
    if a == b:
        return 1.0
    left, right = ({x[i : i + 16] for i in range(16, len(x), 16)} for x in (a, b))
    lowest = sorted(left | right)[:SAMPLES]
    return sum(x in left and x in right for x in lowest) / len(lowest) if lowest else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_until long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document and its edit with the row after it; rows come sorted within ranges."""
    before = None
    for batch in batches:
        rows = []
        for part, extra, id_, text in zip(*(batch.column(c).to_pylist() for c in ("part", "extra", "id", "text"))):
            text = text or ""
            hashes = PrefixHashes(text)
            now = (part, extra, id_, text, hashes, hashes.fingerprint())
            if before and before[0] == part and not before[1]:
                _, _, own_id, own, own_hashes, own_print = before
                changed = edited(own, text)
                other = PrefixHashes(changed)
                other_print = other.fingerprint()
                rows.append((own_id, len(own), hashlib.sha256(changed.encode()).hexdigest(), own_print, other_print,
                             likeness(own_print, other_print), likeness(own_print, now[5]), own_hashes.common_extension(0, other, 0)))
            before = now
        names = [x.split()[0] for x in RESULT.split(", ")]
        kinds = [pa.float64() if "double" in x else pa.string() if "string" in x else pa.int64() for x in RESULT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))], names)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edit with the next document's start, and how alike they are.

    The next document is the one with the next larger id; after the last comes
    the first. Rows that share an id follow each other in the order of their
    texts, rows with a null id come last. A null text is empty.
    ``same_until`` is the position where the edit departs from the text.

    Documents are dealt to ranges of ids and sorted there. The first document
    of each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(place.alias("place"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / ranges for i in range(ranges)]
    found = rows.agg(F.min("place").alias("least"), F.percentile_approx("place", shares, 100 * ranges).alias("starts")).first()
    starts = sorted({found["least"], *(found["starts"] or [])} - {None}) or [0]
    edges = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, places.to_numpy(), side="right") - 1).astype("int32")

    own = F.struct(F.col("range").alias("part"), F.lit(False).alias("extra"))
    previous = F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("extra"))
    dealt = rows.withColumn("range", range_of("place")).withColumn(
        "to", F.explode(F.when(F.col("place").isin(starts), F.array(own, previous)).otherwise(F.array(own)))
    ).select("to.part", "to.extra", "place", "id", "text")
    ordered = dealt.repartition(len(starts), "part").sortWithinPartitions("part", "extra", "place", "text")
    return ordered.select("part", "extra", "id", "text").mapInArrow(_compare, RESULT).withColumnRenamed("id", id_col)
