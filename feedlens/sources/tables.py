"""Parquet tables of a feed folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    A file written as one row group is read by one task; parsing its lines
    would then use one core. Large inputs already have many splits and are
    returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw dump lines: line_id, source_file, line_no, value."""
    return spread(read_table(spark, base, "feed_lines"))


def live_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw queue deliveries: delivery_id, topic_partition, queue_offset, received_at, value."""
    return spread(read_table(spark, base, "live_lines"))


def language_names(spark: SparkSession, base: str) -> DataFrame:
    """Language lookup rows: row_no, iso639_2, code, language, name_fr, name_de."""
    return read_table(spark, base, "language_names")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")
