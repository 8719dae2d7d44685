"""A training corpus from raw documents, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents that
contain benchmark items go, personal data is replaced, and the sources are
mixed to their weights. Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.contamination import find_benchmark_copies
from feedlens.llm.mixing import mix_sources
from feedlens.llm.near_duplicates import near_duplicate_classes
from feedlens.llm.queries import surrogate_key
from feedlens.llm.surrogates import replace_personal_data
from feedlens.llm.toxicity import score_toxicity
from feedlens.session import fresh_dir
from feedlens.sources import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of their id and text, so that rows with null or repeated ids are judged one by one."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def _without(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """``docs`` without the rows of the given keys.

    The keys are saved first. With their size known, Spark sends them to the
    documents if they are few and shuffles both sides if they aren't.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "dropped-rows")
    row_keys.select("row_key").distinct().write.parquet(path)
    dropped = spark.read.schema("row_key long").parquet(path)
    return _keyed(docs).join(dropped, "row_key", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't scored as toxic."""
    keyed = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").join(keyed.select("doc_id", "row_key"), "doc_id")
    scores = score_toxicity(keyed.select("row_key", "text"), labels, id_col="row_key")
    return _without(docs, scores.filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Exactly repeated rows count as one."""
    keyed = _keyed(docs)
    path = fresh_dir(spark, "duplicate-groups")
    classes = near_duplicate_classes(keyed.select("row_key", "text"), id_col="row_key").distinct()
    rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    classes.join(rows, "row_key").select("row_key", "component_id", "n", order.alias("order")).write.parquet(path)
    members = spark.read.parquet(path)
    first = members.groupBy("component_id").agg(F.min("order")["row_key"].alias("first"), F.count(F.lit(1)).alias("m")).filter("m > 1")
    kept = _without(docs, members.join(first, "component_id").filter("row_key != first"))
    repeated = members.filter("n > 1").select("row_key")
    if repeated.isEmpty():
        return kept
    again = _keyed(kept).join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
    return _without(kept, repeated).unionByName(again)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_copies(_keyed(docs).select("row_key", "text"), read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    return _without(docs, found)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` brought up to date."""
    replaced = replace_personal_data(docs.select(*docs.columns), surrogate_key(spark), count_col="replaced mentions")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix; ``copies`` says how many times training reads each."""
    return mix_sources(docs).filter("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", replace_private_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is saved and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
