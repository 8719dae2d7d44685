"""The operators of this package over a folder of Parquet tables.

Every function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``embeddings.parquet`` (files or folders of part files) and returns a
DataFrame; ``formatted_conversations`` takes the table itself.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.chat import format_reply_trees, read_turns, replies_in_order, unescape
from feedlens.llm.clusters import cluster_vectors
from feedlens.llm.contamination import find_benchmark_copies
from feedlens.llm.filter_audit import audit_filters, document_failures
from feedlens.llm.fingerprints import fingerprint_documents
from feedlens.llm.html_text import extract_main_text
from feedlens.llm.mixing import mix_sources
from feedlens.llm.near_duplicates import near_duplicate_classes
from feedlens.llm.passages import remove_repeated_passages
from feedlens.llm.surrogates import replace_personal_data
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.toxicity import score_toxicity
from feedlens.llm.warc import archived_pages, read_archive, write_archive
from feedlens.session import fresh_dir
from feedlens.sources import read_table


def surrogate_key(spark: SparkSession) -> str:
    """The secret for surrogates: the setting ``spark.feedlens.surrogateKey``, or a new random one.

    Only with the same secret do two runs replace a value alike.
    """
    return spark.conf.get("spark.feedlens.surrogateKey", None) or secrets.token_hex(32)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that toxicity labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those cut as repeats of an earlier document, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its near-duplicate class over two-word shingles, and whether it stands for the class."""
    classes = near_duplicate_classes(read_table(spark, sf_dir, "documents"), shingle_words=2)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels, with the examples that decided it."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "neighbours")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with weights 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of the item they hold."""
    return find_benchmark_copies(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archive files and list what the files hold."""
    path = fresh_dir(spark, "web-archive")
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return archived_pages(read_archive(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and how alike they are."""
    return fingerprint_documents(read_table(spark, sf_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, sf_dir, "documents"), surrogate_key(spark)).select("doc_id", "text", "n_replaced")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order, and each one's share of all removals."""
    return audit_filters(document_failures(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "labels"))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(batch["conv_id"], batch["text"], batch["loss_spans"]):
            turns = read_turns(text)
            learnt = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learnt)]
            rows.append((conv_id, len(turns), digests[0], len(learnt), digests[1], len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: their turns, and the text a model would learn from, as digests."""
    formatted = format_reply_trees(*replies_in_order(turns)).select("conv_id", "text", "loss_spans")
    return formatted.mapInPandas(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid and the clusters' inertia."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
