"""A lasting record of the posts seen, to tell which posts of a new dump file earlier files already held.

The record keeps every post id with the first file that held it. Beside it lies a
Bloom filter in blocks of 4 KB. New ids are looked up there first, so the few that
may be known are all that is compared with the record itself. No dump is read
twice, and a run cut short, or given the same files again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.parse import accepted_posts, parse_lines
from feedlens.plans import commits as C
from feedlens.session import saved

BLOCK_BITS = 32_768  # what one Spark bitmap holds
POSTS_PER_BLOCK = BLOCK_BITS // 10
PROBES = 5
SCHEMAS = {
    "seen": "post_id BIGINT, first_file STRING, batch STRING",
    "index": "block BIGINT, bits BINARY, blocks BIGINT, batch STRING",
    "repeats": "source_file STRING, post_id BIGINT, first_file STRING, n_lines BIGINT, batch STRING",
}


def _read(spark: SparkSession, store: str, name: str, commits: DataFrame) -> DataFrame:
    """The committed rows of one of the store's tables."""
    if commits.isEmpty():
        return spark.createDataFrame([], SCHEMAS[name])
    return C.committed(spark.read.schema(SCHEMAS[name]).parquet(f"{store}/{name}"), commits)


def _positions() -> list[Column]:
    """The bits of a post id within its block."""
    return [F.pmod(F.xxhash64("post_id", F.lit(probe)), F.lit(BLOCK_BITS)) for probe in range(1, PROBES + 1)]


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("post_id"), F.lit(blocks)).alias("block")


def filter_blocks(ids: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of all ``post_id`` values: block, bits, blocks."""
    bits = ids.select(_block(blocks), F.explode(F.array(*_positions())).alias("bit"))
    return bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).withColumn("blocks", F.lit(blocks).cast("long"))


def possibly_seen(ids: DataFrame, index: DataFrame, blocks: int) -> DataFrame:
    """Rows whose ``post_id`` the filter may hold: all that it holds, and about one in a hundred others."""
    merged = index.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    matched = ids.withColumn("block", _block(blocks)).join(merged, "block")
    for bit in _positions():
        byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        matched = matched.filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return matched.drop("block", "bits")


def record_new_files(spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None, capacity: int = 10_000_000) -> None:
    """Check the dump files not yet recorded against the record, then add their posts to it.

    Files count as arriving in the order of their names. ``capacity`` is how
    many posts the record is expected to hold in the end; it counts when the
    first files are recorded. Beyond it the filter lets more ids through to the
    exact comparison, with the same result.
    """
    commits = C.read_commits(spark, store)
    batch = C.new_batch_id()
    planned = C.plan_batch(spark, store, C.pending_files(lines, commits, max_files), batch, C.next_seq(commits))
    if planned.isEmpty():
        return
    new_lines = lines.join(planned.select("source_file"), "source_file", "left_semi")
    held = saved(accepted_posts(parse_lines(new_lines)).groupBy("source_file", "post_id").agg(F.count(F.lit(1)).alias("n_lines")))
    ids = saved(held.groupBy("post_id").agg(F.min("source_file").alias("new_file")))

    index = _read(spark, store, "index", commits)
    sized = index.select("blocks").first()
    blocks = sized["blocks"] if sized else -(-capacity // POSTS_PER_BLOCK)
    possible = saved(possibly_seen(ids.select("post_id"), index, blocks))
    lowest, highest = possible.agg(F.min("post_id"), F.max("post_id")).first()
    record = _read(spark, store, "seen", commits)
    # The record is sorted by id, so the range skips most of it: repeats are mostly recent posts.
    record = record.filter(F.col("post_id").between(lowest, highest)) if lowest is not None else record.limit(0)
    known = saved(possible.join(record.select("post_id", "first_file"), "post_id"))

    repeats = held.join(ids.join(known, "post_id", "left"), "post_id").withColumn("first_file", F.coalesce("first_file", "new_file"))
    repeats.filter("first_file < source_file").select("source_file", "post_id", "first_file", "n_lines").write.parquet(f"{store}/repeats/batch={batch}")
    added = ids.join(known, "post_id", "left_anti").select("post_id", F.col("new_file").alias("first_file"))
    added.repartitionByRange("post_id").sortWithinPartitions("post_id").write.parquet(f"{store}/seen/batch={batch}")
    filter_blocks(added, blocks).write.parquet(f"{store}/index/batch={batch}")
    C.commit_batch(store, planned, batch)


def read_repeats(spark: SparkSession, store: str) -> DataFrame:
    """source_file, post_id, first_file, n_lines: every post that a file held after an earlier one."""
    return _read(spark, store, "repeats", C.read_commits(spark, store)).drop("batch")
