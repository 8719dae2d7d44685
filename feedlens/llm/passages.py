"""Removal of passages that repeat across documents.

A window is a run of consecutive words of one document. A word goes when a
window that covers it also starts in a document with a smaller id. Three
passes read the texts:

1. Each task counts its windows in a count-min sketch (two hash rows, cells
   saturating at two). The sketches are merged by cell range. Counts are
   never too low, so a window that repeats is always estimated as repeating.
2. Windows estimated as repeating are grouped exactly by their 64-bit hash to
   find the smallest id that holds each. A task first settles the windows it
   sees more than once by itself and passes on one holder, so a passage
   shared by a third of all documents costs one entry per batch there. The
   settled windows are dealt by document, so no task gets all of a passage.
3. Covered words are cut from each text.

The sketch has a fixed size (``2 * 2**sketch_bits`` bits are broadcast). On
inputs whose windows outnumber its cells the estimate gets coarser and more
windows are grouped exactly; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import (
    complete_groups, hash_words, mix, only_chunk, pack_slices, packed_values, row_of, row_spans, span_hashes,
)

ROW_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
INNER_WORDS = 4
RANGE_BITS = 16
DOCUMENT_BITS = 24
RANGE_BYTES = (1 << RANGE_BITS) // 8


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (windows * ROW_FACTORS[row]) >> np.uint64(64 - bits)


def _count_cells(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, _ = row_spans(*hash_words(batch.column("text")), window)
            for row in range(len(ROW_FACTORS)):
                cells = np.sort(_cells(windows, row, bits).astype(np.uint32))
                cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]
                ranges, first = np.unique(cells >> np.uint32(RANGE_BITS), return_index=True)
                if len(ranges):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ranges.astype(np.int64) + (row << (bits - RANGE_BITS))),
                         pack_slices(cells.astype(np.uint16), np.append(first, len(cells)))],
                        ["cell_range", "cells"],
                    )
    return run


def _repeated_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range, the cells counted at least twice: a list, or a bitmap once that is smaller."""
    for table in complete_groups(batches, "cell_range"):
        low, counts = packed_values(only_chunk(table, "cells"), np.uint16)
        ranges = table.column("cell_range").to_numpy()
        cells = np.sort((np.repeat(ranges, counts) << RANGE_BITS) | low)
        repeated = np.unique(cells[1:][cells[1:] == cells[:-1]])
        found, first = np.unique(repeated >> RANGE_BITS, return_index=True)
        packed = []
        for part in np.split(repeated.astype(np.uint16), first[1:]) if len(found) else []:
            if part.nbytes >= RANGE_BYTES:
                bitmap = np.zeros(1 << RANGE_BITS, bool)
                bitmap[part] = True
                packed.append(np.packbits(bitmap, bitorder="little").tobytes())
            else:
                packed.append(part.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["cell_range", "cells"])


def _merged_sketch(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether its count reaches two."""
    partial = texts.select("text").mapInArrow(_count_cells(window, bits), "cell_range long, cells binary")
    merged = partial.repartition("cell_range").sortWithinPartitions("cell_range").mapInArrow(
        _repeated_cells, "cell_range long, cells binary"
    )
    sketch = np.zeros((len(ROW_FACTORS) << (bits - RANGE_BITS), RANGE_BYTES), np.uint8)
    for cell_range, cells in merged.toLocalIterator():
        if len(cells) == RANGE_BYTES:
            sketch[cell_range] = np.frombuffer(cells, np.uint8)
        else:
            bitmap = np.zeros(1 << RANGE_BITS, bool)
            bitmap[np.frombuffer(cells, np.uint16)] = True
            sketch[cell_range] = np.packbits(bitmap, bitorder="little")
    return sketch.reshape(len(ROW_FACTORS), -1)


def _estimated_repeated(windows: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the windows whose count is at least two in every row of the sketch."""
    left = np.arange(len(windows))
    for row in range(len(ROW_FACTORS)):
        cells = _cells(windows[left], row, bits)
        left = left[(sketch[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return left


def _part_of(words: np.ndarray, at: np.ndarray, window: int, part_bits: int) -> np.ndarray:
    """A part for each window, taken from its smallest inner n-gram, so that overlapping windows mostly share it."""
    length = min(INNER_WORDS, window)
    least, size = span_hashes(words, length), 1
    count = window - length + 1
    while 2 * size <= count:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return mix(np.minimum(least[at], least[at + count - size])) >> np.uint64(64 - part_bits)


def _steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Each value's distance from the one before it within its slice; mostly 1 here, so it compresses well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    steps[cuts[:-1]] = values[cuts[:-1]]
    return steps


def _from_steps(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.cumsum(steps, dtype=steps.dtype)
    first = np.cumsum(counts) - counts
    before = np.concatenate([np.zeros(1, steps.dtype), sums])[first]
    return sums - np.repeat(before, counts)


def _later_holders(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the same window is also held by a smaller id."""
    order = np.lexsort((ids, hashes))
    ordered = hashes[order]
    new = np.concatenate([np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1]])
    smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = ids[order] > smallest
    return later


def _pack(part: np.ndarray, hashes: np.ndarray | None, ids: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One row per value of ``part``, its windows packed in their given order."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    cuts = np.append(first, len(order))
    columns = [pack_slices(x[order], cuts) for x in (ids, keys)] + [pack_slices(_steps(at[order], cuts), cuts)]
    empty = pa.nulls(len(parts), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int64)), empty if hashes is None else pack_slices(hashes[order], cuts), *columns],
        ["part", "hashes", "ids", "row_keys", "starts"],
    )


PACKED = "part long, hashes binary, ids binary, row_keys binary, starts binary"


def _repeating_windows(window: int, bits: int, sketch, part_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hash_words(batch.column("text"))
            windows, at = row_spans(words, bounds, window)
            left = _estimated_repeated(windows, sketch.value, bits)
            if not len(left):
                continue
            hashes, at = windows[left], at[left]
            rows = row_of(bounds)[at]
            ids = batch.column("id").to_numpy(zero_copy_only=False)[rows]
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)[rows]
            starts = (at - bounds[rows]).astype(np.uint32)
            part = _part_of(words, at, window, part_bits)
            later = _later_holders(hashes, ids)
            yield _pack(part[~later], hashes[~later], ids[~later], keys[~later], starts[~later])
            if later.any():
                by_document = -1 - (mix(keys[later].astype(np.uint64) ^ mix(ids[later].astype(np.uint64))) >> np.uint64(64 - DOCUMENT_BITS)).astype(np.int64)
                yield _pack(by_document, None, ids[later], keys[later], starts[later])
    return run


def _covered_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows to cut, packed per document row."""
    for table in complete_groups(batches, "part"):
        known = only_chunk(table, "hashes").is_valid().to_numpy(zero_copy_only=False)
        ids, counts = packed_values(only_chunk(table, "ids"), np.int64)
        keys, _ = packed_values(only_chunk(table, "row_keys"), np.int64)
        starts = _from_steps(packed_values(only_chunk(table, "starts"), np.uint32)[0], counts)
        later = np.repeat(~known, counts)
        hashes, _ = packed_values(only_chunk(table.filter(pa.array(known)).combine_chunks(), "hashes"), np.uint64) if known.any() else (np.zeros(0, np.uint64), 0)
        open_windows = np.flatnonzero(~later)
        later[open_windows] = _later_holders(hashes, ids[open_windows])
        ids, keys, starts = ids[later], keys[later], starts[later]
        if not len(ids):
            continue
        order = np.lexsort((starts, keys, ids))
        ids, keys, starts = ids[order], keys[order], starts[order]
        cuts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]), [True]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[cuts[:-1]]), pa.array(keys[cuts[:-1]]), pack_slices(starts, cuts)], ["id", "row_key", "starts"]
        )


def _cut_words(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, covers in zip(batch.column("text"), batch.column("covers")):
                words = (text.as_py() or "").encode().split()  # splits at 0x20 and 0x09-0x0D only
                n = len(words)
                if covers.is_valid and len(covers):
                    change = np.zeros(n + 1, np.int64)
                    starts = np.concatenate([np.frombuffer(x, np.uint32) for x in covers.as_py()]).astype(np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                totals.append(n)
                removed.append(n - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )
    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, sketch_bits: int = 28, part_bits: int = 12
) -> DataFrame:
    """Cut words covered by a window that also starts in a document with a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (kept
    words joined by one space), one row per input row. A null text is empty.
    A row with a null id keeps all its words and takes none from others. Rows
    that share an id never cut each other. Other input columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("row_key"), F.col(text_col).alias("text")
    )
    known = rows.filter(F.col("id").isNotNull())
    sketch = spark.sparkContext.broadcast(_merged_sketch(known, window, sketch_bits))
    covers = (
        known.mapInArrow(_repeating_windows(window, sketch_bits, sketch, part_bits), PACKED)
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(_covered_windows, "id long, row_key long, starts binary")
        .groupBy("id", "row_key").agg(F.collect_list("starts").alias("covers"))
    )
    cut = rows.join(covers, ["id", "row_key"], "left").select("id", "text", "covers").mapInArrow(
        _cut_words(window), "id long, n_words long, n_removed long, kept_text string"
    )
    return cut.withColumnRenamed("id", id_col)
