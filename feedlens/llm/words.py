"""Vectorised word hashing over Arrow text columns.

Words are runs of characters other than space and the controls 0x09-0x0D.
Everything works on the UTF-8 bytes that Spark hands over, so no Python
string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 18
LEFT = np.uint64(0xBF58476D1CE4E5B9)
RIGHT = np.uint64(0x94D049BB133111EB)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64; grown when one word is longer than the table."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 2 * SEGMENT), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * LEFT
    values = (values ^ (values >> np.uint64(27))) * RIGHT
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its ``rows + 1`` offsets into them; a null is an empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python 4 MB at a time instead of 64, unless the session names a size.

    Executors hold each batch several times over, in the JVM and in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "4m")


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size`` bytes of text at most, or of one longer text.

    Work on a batch takes many times its bytes, so this bounds a task's memory.
    """
    for batch in batches:
        bounds, at = text_bytes(batch.column("text"))[1], 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    joined = inside[1:] & inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))] - 1
    joined[cuts] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's bounds in that array.

    ``lower`` maps A-Z to a-z first; other letters keep their case.
    """
    data, bounds = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    if lower:
        data = np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)
    starts, ends = _word_edges(data, bounds)
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(BASE, -1, 2**64)
    groups = np.searchsorted(starts, np.arange(0, len(data) + SEGMENT, SEGMENT))
    for a, b in zip(groups[:-1], groups[1:]):
        if a == b:
            continue
        base, size = starts[a], ends[b - 1] - starts[a]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base : base + size]] * _power_table(BASE, size), out=sums[1:])
        at = starts[a:b] - base
        hashes[a:b] = (sums[ends[a:b] - base] - sums[at]) * _power_table(inverse, size)[at]
    return mix(hashes), np.searchsorted(starts, bounds)


def _join_spans(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = left[: len(right)] * LEFT + right * RIGHT
    return joined ^ (joined >> np.uint64(29))


def span_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by doubling; row bounds are ignored."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    result, done, power, size = None, 0, words, 1
    while length:
        if length & 1:
            result = power if result is None else _join_spans(result, power[done:])
            done += size
        length >>= 1
        if length:
            power = _join_spans(power, power[size:])
            size *= 2
    return mix(result)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each word, the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_spans(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` words that lie within one row: their hashes and where they start."""
    spans = span_hashes(words, length)
    rest = np.repeat(bounds[1:], np.diff(bounds))[: len(spans)] - np.arange(len(spans))
    at = np.flatnonzero(rest >= length)
    return spans[at], at


def complete_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no key spans two tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (pending and pending[-1].column(key)[-1].as_py() != keys[0]):
            done = pending + ([batch.slice(0, last)] if last else [])
            if done:
                yield pa.Table.from_batches(done).combine_chunks()
            pending = []
        pending.append(batch.slice(last))
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def only_chunk(table: pa.Table, name: str) -> pa.Array:
    """A column of a combined table as one array."""
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)


def packed_values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, row after row, and how many each row holds."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, kind), np.zeros(len(column), np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return raw.view(kind) if raw.flags.aligned and not raw.ctypes.data % 8 else np.frombuffer(raw.tobytes(), kind), np.diff(bounds) // np.dtype(kind).itemsize


def pack_slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the slices of ``values`` between consecutive ``cuts``."""
    size = values.dtype.itemsize
    offsets = np.asarray(cuts - cuts[0], np.int64) * size
    data = np.ascontiguousarray(values[cuts[0] : cuts[-1]])
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
