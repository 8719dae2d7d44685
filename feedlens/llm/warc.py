"""Web archive files (WARC) written and read by Spark.

Writing gives one record per page; equal payloads are stored once and other
pages refer to them. Files are read in splits at every occurrence of the
record magic, also those inside payloads. Each such place is only a candidate:
its header says where the next record would start. The chain of these
successors from the start of a file is followed by pointer jumping, and only
candidates on the chain are records. What lies between two of them is payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpoint_dir, fresh_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0,
) -> None:
    """Write one record per row below ``path``, which must not exist yet.

    Among rows with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id is a response and the others are revisits that name
    it. A null payload is empty, line breaks in addresses are dropped, and a
    row with a null id is always a response.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": sha1_base32(F.col("payload").cast("binary"))})
    repeated = rows.filter(F.col("bytes") >= least_revisit_bytes).groupBy("digest", "bytes").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    table = fresh_dir(spark, "archive-repeats")
    repeated.filter("n > 1").select("digest", "bytes", "first").write.parquet(table)
    repeated = spark.read.schema("digest string, bytes long, first long").parquet(table)
    refers = F.when(F.col("id") != F.col("first"), F.col("first"))
    record = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(refers.isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nWARC-Payload-Length: "), F.col("bytes"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), refers, F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(refers.isNull(), F.col("bytes")).otherwise(0), F.lit(END),
        F.when(refers.isNull(), F.col("payload")).otherwise(""),
    )
    rows.join(repeated, ["digest", "bytes"], "left").select(record.alias("value")).write.option("lineSep", END).text(path)


def _chained(candidates: DataFrame) -> DataFrame:
    """The candidates (file, block, at, next) that the chain of successors reaches from offset 0 of their file.

    Candidates that follow each other without a gap form runs, and pointer
    jumping goes from run to run: after k rounds, runs up to 2^k jumps away are
    known.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    order = Window.partitionBy("file", "block").orderBy("at")
    fresh = F.when(F.lag("next").over(order) == F.col("at"), 0).otherwise(1)
    numbered = candidates.withColumn("fresh", fresh).withColumn("run", F.max(F.when(F.col("fresh") == 1, F.col("at"))).over(order)).drop("fresh")
    runs = numbered.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = runs.join(numbered.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", F.col("at").alias("entry")).checkpoint()
    reached = numbered.filter("at = 0").select("file", "run", F.col("at").alias("entry")).checkpoint()
    known = reached.count()
    while True:
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.unionByName(further).distinct().checkpoint()
        before, known = known, reached.count()
        if known == before:
            break
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("last_entry"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("last_entry").alias("entry")).checkpoint()
    return numbered.join(reached, ["file", "run"]).filter("at >= entry").select("file", "at")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``: ``header`` (text) and ``payload`` (bytes), with false record starts rejected.

    Uncompressed files are read in splits. An empty archive gives no rows.
    """
    table = fresh_dir(spark, "archive-pieces")
    spark.read.option("lineSep", MAGIC).option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value",
    ).write.option("compression", "zstd").parquet(table)
    pieces = spark.read.schema("file string, block long, piece long, value string").parquet(table)

    magic = len(MAGIC)
    head = F.substring_index("value", END, 1)
    length = F.expr(r"try_cast(regexp_extract(value, '(?i)^(?:[^\r\n]+\r\n)*?Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n', 1) AS BIGINT)")
    index = pieces.select("file", "block", "piece", F.octet_length("value").alias("size"), (F.octet_length(head) + length + 2 * len(END)).alias("span"))
    blocks = index.groupBy("file", "block").agg(F.sum(F.col("size") + magic).alias("total"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file", "block").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum(F.col("size") + magic).over(inside), F.lit(0)) - magic
    placed = index.join(blocks, ["file", "block"]).select("file", "block", "piece", start.alias("at"), (start + magic + F.col("span")).alias("next")).checkpoint()

    records = _chained(placed.filter("at >= 0 AND next IS NOT NULL").select("file", "block", "at", "next"))
    marked = placed.join(records.withColumn("record", F.col("at")), ["file", "at"], "left")
    # A piece belongs to the last record that starts at or before it, in its own block or an earlier one.
    carried = marked.groupBy("file", "block").agg(F.max("record").alias("last")).select("file", "block", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("file", "block").orderBy("piece")
    owned = marked.join(carried, ["file", "block"]).select("file", "piece", "at", "record", F.coalesce(F.max("record").over(so_far), "carried").alias("owner"))
    loose = owned.filter("record IS NULL")
    split = loose.select("file", "owner").distinct().join(owned, ["file", "owner"])
    table = fresh_dir(spark, "archive-joints")
    loose.filter("owner IS NULL").unionByName(split.select(*loose.columns)).select("piece", "at", "owner", F.col("file").alias("archive")).write.parquet(table)
    joints = spark.read.schema("piece long, at long, owner long, archive string").parquet(table)

    # Most records are one piece and stay where they were read; the others are put together again.
    joined = pieces.join(joints, "piece", "left")
    whole = joined.filter("archive IS NULL").select("value")
    parts = joined.filter("owner IS NOT NULL").groupBy("archive", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    value = whole.unionByName(parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    start = F.octet_length(head) + len(END) + 1
    return value.select(head.alias("header"), F.substring(F.col("value").cast("binary"), start, length.cast("int")).alias("payload"))


def header_field(name: str) -> Column:
    """A named field of ``header``; null if it is missing."""
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def archived_pages(records: DataFrame) -> DataFrame:
    """Records as pages: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    Digest and length of a response are taken from its payload; a revisit
    has none of its own and gives those it was stored with.
    """
    def page(name: str) -> Column:
        return F.regexp_extract(header_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    own = header_field("WARC-Type") == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(own, F.octet_length("payload").cast("long")).otherwise(header_field("WARC-Payload-Length").cast("long")).alias("payload_bytes"),
        F.when(own, sha1_base32(F.col("payload"))).otherwise(F.regexp_replace(header_field("WARC-Payload-Digest"), "^sha1:", "")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Target-URI").alias("url"), "payload",
    )
