"""Validate and flatten raw JSON lines into typed post columns.

Each non-empty line is parsed once into a variant and then judged by an
ordered chain of checks; the first failure names the ``reject_reason``:

1. ``malformed_json`` - not JSON (a repeated key also counts as malformed;
   text after the first complete value is ignored);
2. ``not_object`` - JSON, but not an object;
3. then, for each field in this order, ``missing_<f>`` when a required key is
   absent, or ``invalid_<f>`` when the key holds null or a value of the wrong
   type: ``id``, ``text``, ``user``, ``user_id``, ``user_name``,
   ``followers_count``, ``timestamp_ms``, ``retweet``, ``retweet_user``,
   ``retweet_user_id``, ``retweet_user_name``, ``lang``.

Required: ``id``, ``user`` (an object) with ``id`` and ``followers_count``,
and ``timestamp_ms``, all integers. Optional scalars: ``text``,
``user.name`` and ``lang``. ``retweeted_status`` is optional; when present it
must be an object whose ``user`` is an object holding the key ``id`` (an
integer, or null meaning unknown) and optionally a scalar ``name``.

Only the keys above are read; look-alikes such as ``id_str``, ``retweeted``,
``user.lang`` or ``retweeted_status.lang`` are never used as fallbacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.variant import integer_or_null, is_scalar, scalar_text

POST_SCHEMA = (
    "post_id BIGINT, text STRING, user_id BIGINT, user_name STRING, followers_count BIGINT, "
    "is_retweet BOOLEAN, retweeted_user_id BIGINT, retweeted_user_name STRING, "
    "timestamp_ms BIGINT, lang STRING"
)
POST_COLUMNS = [field.strip().split(" ")[0] for field in POST_SCHEMA.split(",")]

REJECT_REASONS = [
    "malformed_json", "not_object",
    "missing_id", "invalid_id", "invalid_text", "missing_user", "invalid_user",
    "missing_user_id", "invalid_user_id", "invalid_user_name",
    "missing_followers_count", "invalid_followers_count",
    "missing_timestamp_ms", "invalid_timestamp_ms", "invalid_retweet",
    "missing_retweet_user", "invalid_retweet_user",
    "missing_retweet_user_id", "invalid_retweet_user_id", "invalid_retweet_user_name",
    "invalid_lang",
]

# Leaf values read straight from the parsed line by path. Reading a leaf
# copies only that value; whole sub-objects (a user, a retweeted post) are
# read only for the rare lines where a leaf is missing, to say why.
_LEAVES = {
    "_id": "$.id",
    "_text": "$.text",
    "_uid": "$.user.id",
    "_uname": "$.user.name",
    "_ufc": "$.user.followers_count",
    "_ts": "$.timestamp_ms",
    "_ruid": "$.retweeted_status.user.id",
    "_runame": "$.retweeted_status.user.name",
    "_lang": "$.lang",
}


def drop_empty_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop lines whose value is the empty string; whitespace-only lines stay."""
    return lines.filter(F.col(value) != "")


def _required_integer(x: Column, name: str) -> Column:
    return F.when(x.isNull(), F.lit(f"missing_{name}")).when(
        integer_or_null(x).isNull(), F.lit(f"invalid_{name}")
    )


def _optional_scalar(x: Column, name: str) -> Column:
    return F.when(x.isNotNull() & ~is_scalar(x), F.lit(f"invalid_{name}"))


def parse_lines(lines: DataFrame, value: str = "value", keep_empty: bool = False) -> DataFrame:
    """Judge every non-empty line and flatten the accepted ones.

    Keeps every input column and adds the ten post columns (NULL on rejected
    rows) and ``reject_reason`` (NULL on accepted rows). The JSON text is
    parsed once per line: the parse sits in a generator, so filters on the
    result are not pushed below it and never re-parse the line.

    Empty lines are dropped; with ``keep_empty`` they stay, with every added
    column NULL, and an ``attempted`` column tells them apart.
    """
    keep = [c for c in lines.columns if c != value]
    source = lines if keep_empty else drop_empty_lines(lines, value)
    parsed = source.select(
        *keep, F.col(value), F.explode(F.array(F.try_parse_json(F.col(value)))).alias("_v")
    )
    leaves = parsed.select(
        *keep, value, "_v",
        *[F.try_variant_get(F.col("_v"), path, "variant").alias(name) for name, path in _LEAVES.items()],
    )
    v = F.col("_v")
    x = {name: F.col(name) for name in _LEAVES}

    def node(path: str) -> Column:
        return F.try_variant_get(v, path, "variant")

    def is_object(c: Column) -> Column:
        return F.schema_of_variant(c).startswith("OBJECT")

    # A present leaf proves every object on its path; only a missing leaf
    # needs its parents read to tell "absent" from "not an object".
    user, retweet, retweet_user = node("$.user"), node("$.retweeted_status"), node("$.retweeted_status.user")
    retweet_id_ok = F.is_variant_null(x["_ruid"]) | integer_or_null(x["_ruid"]).isNotNull()
    reason = F.coalesce(
        F.when(v.isNull(), F.lit("malformed_json")),
        F.when(x["_id"].isNull() & ~is_object(v), F.lit("not_object")),
        _required_integer(x["_id"], "id"),
        _optional_scalar(x["_text"], "text"),
        F.when(x["_uid"].isNull(), F.when(user.isNull(), F.lit("missing_user"))
               .when(~is_object(user), F.lit("invalid_user"))
               .otherwise(F.lit("missing_user_id"))),
        _required_integer(x["_uid"], "user_id"),
        _optional_scalar(x["_uname"], "user_name"),
        _required_integer(x["_ufc"], "followers_count"),
        _required_integer(x["_ts"], "timestamp_ms"),
        F.when(x["_ruid"].isNull() & retweet.isNotNull(),
               F.when(~is_object(retweet), F.lit("invalid_retweet"))
               .when(retweet_user.isNull(), F.lit("missing_retweet_user"))
               .when(~is_object(retweet_user), F.lit("invalid_retweet_user"))
               .otherwise(F.lit("missing_retweet_user_id"))),
        F.when(x["_ruid"].isNotNull() & ~retweet_id_ok, F.lit("invalid_retweet_user_id")),
        F.when(x["_ruid"].isNotNull(), _optional_scalar(x["_runame"], "retweet_user_name")),
        _optional_scalar(x["_lang"], "lang"),
    )
    attempted = F.col(value) != ""
    judged = leaves.withColumn("reject_reason", F.when(attempted, reason))
    # The outcome and the leaves leave through a generator: a later filter
    # on any result column stays above it instead of being pushed down and
    # copying the whole validation chain into its condition. Post columns
    # are derived above the generator, so a query computes only those it uses.
    carried = F.struct(
        F.col("reject_reason"),
        attempted.alias("_attempted"),
        *[F.col(name) for name in _LEAVES],
    )
    out = judged.select(*keep, value, F.inline(F.array(carried)))
    ok = F.col("_attempted") & F.col("reject_reason").isNull()
    leaf = {name: F.col(name) for name in _LEAVES}

    def written(name: str) -> Column:
        return scalar_text(leaf[name], F.col(value), _LEAVES[name])

    post = {
        "post_id": integer_or_null(leaf["_id"]),
        "text": written("_text"),
        "user_id": integer_or_null(leaf["_uid"]),
        "user_name": written("_uname"),
        "followers_count": integer_or_null(leaf["_ufc"]),
        "is_retweet": leaf["_ruid"].isNotNull(),
        "retweeted_user_id": F.coalesce(integer_or_null(leaf["_ruid"]), F.lit(0).cast("bigint")),
        "retweeted_user_name": written("_runame"),
        "timestamp_ms": integer_or_null(leaf["_ts"]),
        "lang": written("_lang"),
    }
    return out.select(
        *keep, value,
        *[F.when(ok, expr).alias(name) for name, expr in post.items()],
        "reject_reason",
        *([F.col("_attempted").alias("attempted")] if keep_empty else []),
    )


def accepted_posts(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that passed every check."""
    return parsed.filter(F.col("reject_reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that failed a check, repeats included."""
    return parsed.filter(F.col("reject_reason").isNotNull())


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """The parse result over a ``feed_lines`` table: line_id, the post columns, reject_reason."""
    return parse_lines(lines).select("line_id", *POST_COLUMNS, "reject_reason")


def posts(lines: DataFrame, id_column: str = "line_id") -> DataFrame:
    """Accepted posts of a feed with their line id and the ten post columns."""
    return accepted_posts(parse_lines(lines)).select(id_column, *POST_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected non-empty lines of a feed: line_id, source_file, line_no, value, reject_reason."""
    return rejected_lines(parse_lines(lines)).select(
        "line_id", "source_file", "line_no", "value", "reject_reason"
    )
