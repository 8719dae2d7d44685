"""Raw text inputs: JSON-lines dumps and the tab-separated language lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.lookup import small_side

LOOKUP_COLUMNS = ["iso639_2", "code", "language", "name_fr", "name_de"]
# One row per file split: a million splits (about 128 TB of text) is a few tens of MB.
SPLITS_BROADCAST_MAX = 1_000_000


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``source_file`` and a 1-based ``line_no`` in file order to a text read.

    One task reads each file split in order, so within a split a row's
    ``monotonically_increasing_id`` grows by one per line. A line's number is
    the lines in earlier splits of its file plus its distance from its
    split's first id. Only a small table with one row per split is
    aggregated and joined back; the lines themselves are never shuffled.
    """
    rows = raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
        "value",
    )
    splits = rows.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "source_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    return rows.join(small_side(offsets, SPLITS_BROADCAST_MAX), ["source_file", "_block"]).select(
        "source_file",
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def read_dump_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read dump files as raw lines, inferring no schema.

    ``paths`` is a file, folder, glob or list of them (a comma-joined string
    is not split); folders are read with every file below them. Returns the columns of the ``feed_lines`` table: a
    ``line_id`` hashed from the file and line number, ``source_file``,
    1-based ``line_no`` and the line ``value`` without its ``\n``.
    """
    if isinstance(paths, str):
        paths = [paths]
    # Dumps are usually nested by collector and day; read every file below the
    # given folders. Lines end at "\n" only, so a carriage return stays part of
    # its line, as received.
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    numbered = number_lines(reader.text(paths))
    return numbered.select(
        F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", "value"
    )


def read_lookup_tsv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a tab-separated language lookup by column position: UTF-8, no quoting.

    Returns the columns of the ``language_names`` table: ``row_no`` (the line
    number in the file, so data rows start at 2 when there is a header), then
    the five cells by position. A short row gives NULL for its missing cells;
    empty cells stay empty strings.
    """
    numbered = number_lines(spark.read.option("encoding", "UTF-8").text(path))
    if header:
        numbered = numbered.filter(F.col("line_no") > 1)
    cells = F.split(F.col("value"), "\t")
    return numbered.select(
        F.col("line_no").alias("row_no"),
        *[F.get(cells, i).alias(name) for i, name in enumerate(LOOKUP_COLUMNS)],
    )
