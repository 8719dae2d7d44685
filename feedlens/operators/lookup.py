"""Language lookup: cleaning, validation, deduplication and name resolution.

A lookup row is usable when both its two-letter ``code`` and English
``language`` are present and non-empty. Codes match a post's ``lang``
exactly: case, padding and all. Any post whose code has no usable row
(NULL, ``und`` and withdrawn codes included) is named ``Undetermined``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens import UNDETERMINED

# Lookups up to this many rows are shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Number of sub-keys a hot code is spread over when the lookup is too big to broadcast.
JOIN_SALT_BUCKETS = 64


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def usable_lookup(names: DataFrame) -> DataFrame:
    """Rows with both a code and a name, repeats kept, values unchanged: row_no, code, language."""
    return names.filter(_present("code") & _present("language")).select("row_no", "code", "language")


def lookup_problems(names: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with why: row_no, reason (missing_code or missing_language)."""
    reason = F.when(~_present("code"), F.lit("missing_code")).when(
        ~_present("language"), F.lit("missing_language")
    )
    return names.select("row_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def dedupe_lookup(names: DataFrame) -> DataFrame:
    """One usable row per exact code, the one with the largest row_no: code, language, row_no."""
    latest = F.max_by(F.struct("language", "row_no"), "row_no")
    return (
        usable_lookup(names)
        .groupBy("code")
        .agg(latest.alias("_row"))
        .select("code", "_row.language", "_row.row_no")
    )


def lookup_conflicts(names: DataFrame) -> DataFrame:
    """Codes in several usable rows, and names shared by several codes.

    kind 'repeated_code': value is the code, n_rows its rows, members its
    distinct names. kind 'shared_name': value is the name, n_rows its rows,
    members its distinct codes. Members are sorted ascending.
    """
    rows = usable_lookup(names)
    codes = (
        rows.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("language")).alias("members"))
        .filter(F.col("n_rows") >= 2)
        .select(F.lit("repeated_code").alias("kind"), F.col("code").alias("value"), "n_rows", "members")
    )
    shared = (
        rows.groupBy("language")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("code")).alias("members"))
        .filter(F.size("members") >= 2)
        .select(F.lit("shared_name").alias("kind"), F.col("language").alias("value"), "n_rows", "members")
    )
    return codes.unionByName(shared)


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a lookup is small enough to ship to every task (one cheap count)."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows it is small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def attach_names(
    posts: DataFrame,
    lookup: DataFrame,
    code_column: str = "lang",
    label: str = UNDETERMINED,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Give every post one ``language`` from a deduplicated lookup (code, language).

    A lookup within ``max_broadcast_rows`` is broadcast, so posts are never
    shuffled. A bigger one is joined by shuffle with each code split into
    salt buckets, so a code holding a third of all posts still spreads over
    many tasks. Misses, NULL codes included, get ``label``.
    """
    names = lookup.select(F.col("code").alias("_code"), F.col("language").alias("_language"))
    if fits_broadcast(names, max_broadcast_rows):
        joined = posts.join(F.broadcast(names), F.col(code_column) == F.col("_code"), "left")
    else:
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(JOIN_SALT_BUCKETS))
        salted_posts = posts.withColumn("_salt", salt.cast("int"))
        salted_names = names.withColumn(
            "_name_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALT_BUCKETS - 1)))
        )
        joined = salted_posts.join(
            salted_names,
            (F.col(code_column) == F.col("_code")) & (F.col("_salt") == F.col("_name_salt")),
            "left",
        ).drop("_salt", "_name_salt")
    return joined.withColumn("language", F.coalesce(F.col("_language"), F.lit(label))).drop(
        "_code", "_language"
    )


def code_lookup_join(code_counts: DataFrame, names: DataFrame, label: str = UNDETERMINED) -> DataFrame:
    """Left join per-code counts (lang, n_posts) to every usable lookup row.

    One row per matching (lang, lookup row), so a code in three rows appears
    three times; a code without a row (NULL included) gives one row with
    row_no NULL and ``label``. Both sides are small (one row per code), and
    the join is a shuffle join, as a lookup of any size would need.
    """
    rows = usable_lookup(names).withColumnRenamed("language", "_language")
    joined = code_counts.join(rows.hint("merge"), F.col("lang") == F.col("code"), "left")
    return joined.select(
        "lang", "row_no", F.coalesce(F.col("_language"), F.lit(label)).alias("language"), "n_posts"
    )



# Reference SQL (DuckDB dialect) over a table named language_names, used to
# check the functions above.

USABLE_LOOKUP_SQL = """
SELECT row_no, code, language
FROM language_names
WHERE code IS NOT NULL AND code <> '' AND language IS NOT NULL AND language <> ''
"""

LOOKUP_PROBLEMS_SQL = """
SELECT row_no,
       CASE WHEN code IS NULL OR code = '' THEN 'missing_code' ELSE 'missing_language' END AS reason
FROM language_names
WHERE code IS NULL OR code = '' OR language IS NULL OR language = ''
"""

DEDUPE_LOOKUP_SQL = """
SELECT code, arg_max(language, row_no) AS language, max(row_no) AS row_no
FROM language_names
WHERE code IS NOT NULL AND code <> '' AND language IS NOT NULL AND language <> ''
GROUP BY code
"""

LOOKUP_CONFLICTS_SQL = """
WITH usable AS (
  SELECT code, language FROM language_names
  WHERE code IS NOT NULL AND code <> '' AND language IS NOT NULL AND language <> ''
)
SELECT 'repeated_code' AS kind, code AS value, count(*) AS n_rows, list_sort(list(DISTINCT language)) AS members
FROM usable GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'shared_name' AS kind, language AS value, count(*) AS n_rows, list_sort(list(DISTINCT code)) AS members
FROM usable GROUP BY language HAVING count(DISTINCT code) >= 2
"""
