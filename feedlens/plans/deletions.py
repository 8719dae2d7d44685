"""A posts table that honours delete notices.

Feeds announce deleted posts as lines of their own, before or after the posts
they name. Whoever stores posts has to remove every copy of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.variant import integer_or_null
from feedlens.operators.parse import posts
from feedlens.plans.ingest import POSTS_TABLE_SCHEMA

# Lines that can hold the key "delete", as it is or with escaped letters; only these are parsed for notices.
MAY_BE_NOTICE = r"delete|\\u00[67]"


def deleted_post_ids(lines: DataFrame) -> DataFrame:
    """The different post ids that delete notices among ``lines`` name: post_id."""
    found = F.try_variant_get(F.try_parse_json("value"), "$.delete.status.id", "variant")
    ids = lines.filter(F.col("value").rlike(MAY_BE_NOTICE)).select(found.alias("found"))
    return ids.select(integer_or_null(F.col("found")).alias("post_id")).filter("post_id IS NOT NULL").distinct()


def store_undeleted_posts(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Write the accepted posts to ``<store>/posts``, remove those with a delete notice, and return the table.

    ``store`` must not hold a posts table yet. What stays is saved in full
    below ``<store>/kept`` before it replaces the table, so nothing is lost if
    the job stops in between.
    """
    def read(name: str, schema: str = POSTS_TABLE_SCHEMA) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{store}/{name}")

    posts(lines).write.parquet(f"{store}/posts")
    deleted_post_ids(lines).write.parquet(f"{store}/deleted")
    kept = read("posts").join(read("deleted", "post_id BIGINT"), "post_id", "left_anti")
    kept.select(*read("posts").columns).write.parquet(f"{store}/kept")
    read("kept").write.mode("overwrite").parquet(f"{store}/posts")  # the table written above
    return read("posts")
