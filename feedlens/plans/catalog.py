"""Jobs over a folder of feed tables, each a function of (spark, base_dir).

``base_dir`` holds ``feed_lines``, ``live_lines``, ``language_names`` and
``documents`` as Parquet. Every function reads whole tables and returns a
DataFrame with the columns its docstring names; jobs that also write
(reports, tables) write below a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import audit as A
from feedlens.operators import languages as L
from feedlens.operators import lookup as K
from feedlens.operators.dedupe import first_per_post
from feedlens.operators.history import posting_sessions as _posting_sessions, profile_history, reach_at_retweet
from feedlens.operators.parse import accepted_posts, parse_feed_lines, parse_lines
from feedlens.operators.phrases import frequent_word_pairs, trending_hashtags
from feedlens.operators.stats import count_by, ranked, undetermined_share
from feedlens.operators.users import most_retweeted_users as _most_retweeted, profile_aggregates
from feedlens.operators.users import top_users_by_posts as _top_users
from feedlens.plans import ingest as I
from feedlens.plans import reports as R
from feedlens.session import fresh_dir, saved
from feedlens.sinks.text import write_lookup
from feedlens.sources import tables as T


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return accepted_posts(parse_lines(T.feed_lines(spark, base)))


def _names(spark: SparkSession, base: str) -> DataFrame:
    return T.language_names(spark, base)


def _named(spark: SparkSession, base: str) -> DataFrame:
    return L.post_languages(_posts(spark, base), _names(spark, base))


# Parsing and quarantine


def parse_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty line: line_id, the ten post columns, reject_reason."""
    return parse_feed_lines(T.feed_lines(spark, base))


def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines: line_id, source_file, line_no, value, reject_reason."""
    parsed = parse_lines(T.feed_lines(spark, base))
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "value", "reject_reason"
    )


def ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Write posts and quarantine tables in one pass; returns the posts table."""
    out = fresh_dir(spark, "ingest-posts")
    posts, _, _ = I.ingest_posts(spark, T.feed_lines(spark, base), out)
    return posts


def incremental_ingest(spark: SparkSession, base: str, first_files: int = 24) -> DataFrame:
    """Ingest the first files of the dump, then resume with all that are pending; returns the committed posts."""
    store = fresh_dir(spark, "incremental-ingest")
    lines = T.feed_lines(spark, base)
    I.ingest_new_files(spark, lines, store, first_files)
    I.ingest_new_files(spark, lines, store)
    return I.read_ingested_posts(spark, store)


# Audits


def audit_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row: attempts, valid, failed."""
    return A.audit_counts(parse_lines(T.feed_lines(spark, base)))


def sample_rejects(spark: SparkSession, base: str) -> DataFrame:
    """First 15 rejected lines in input order: sample_no, line_id, value, reject_reason."""
    return A.sample_rejects(parse_lines(T.feed_lines(spark, base)), 15)


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit report (report_line, line), also written as one text file."""
    return R.ingest_audit(T.feed_lines(spark, base), fresh_dir(spark, "ingest-audit"))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """reject_reason, n_lines, example_line_id."""
    return A.reject_reason_counts(parse_lines(T.feed_lines(spark, base)))


def file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per dump file: source_file, lines, attempts, valid, failed, max_line_no."""
    return A.file_audit(parse_lines(T.feed_lines(spark, base), keep_empty=True))


def file_line_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per dump file: rows, distinct_lines, max_line_no, missing_lines, repeated_lines."""
    return A.file_line_gaps(T.feed_lines(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: arrival_hour_ms, n_posts, n_late (an hour or more behind), max_lag_hours."""
    return A.late_arrivals(_posts(spark, base).select("source_file", "timestamp_ms"))


# Lookup


def lookup_export(spark: SparkSession, base: str) -> DataFrame:
    """Usable lookup rows, repeats kept: row_no, code, language; also written as text lines to ``map/``."""
    rows = K.usable_lookup(_names(spark, base))
    write_lookup(rows, fresh_dir(spark, "lookup-export") + "/map")
    return rows


def lookup_validation(spark: SparkSession, base: str) -> DataFrame:
    """Dropped lookup rows: row_no, reason."""
    return K.lookup_problems(_names(spark, base))


def dedupe_lookup(spark: SparkSession, base: str) -> DataFrame:
    """code, language, row_no; the largest row_no wins."""
    return K.dedupe_lookup(_names(spark, base))


def lookup_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """kind, value, n_rows, members."""
    return K.lookup_conflicts(_names(spark, base))


# Language reports


def count_by_code(spark: SparkSession, base: str) -> DataFrame:
    """lang, n_posts over accepted posts, raw codes."""
    return count_by(_posts(spark, base).select("lang"), "lang")


def post_languages(spark: SparkSession, base: str) -> DataFrame:
    """line_id, post_id, lang, language for every accepted line."""
    return _named(spark, base).select("line_id", "post_id", "lang", "language")


def code_lookup_join(spark: SparkSession, base: str) -> DataFrame:
    """lang, row_no, language, n_posts: per-code counts against every usable lookup row."""
    codes = count_by(_posts(spark, base).select("lang"), "lang")
    return K.code_lookup_join(codes, _names(spark, base))


def language_counts(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts: accepted posts per name through the deduplicated lookup."""
    return L.language_counts(_posts(spark, base), _names(spark, base))


def fanout_counts(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts: per-code counts summed over every usable lookup row (repeats fan out)."""
    return L.fanout_language_counts(_posts(spark, base), _names(spark, base))


def language_report_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts; also writes all/, top10/, bottom10/ and ratio/."""
    lines = T.feed_lines(spark, base)
    return R.language_report_broadcast(lines, _names(spark, base), fresh_dir(spark, "report-broadcast"))


def language_report_bundled(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts through the lookup bundled with feedlens; also writes the reports."""
    from feedlens.sources.bundled import default_lookup

    lines = T.feed_lines(spark, base)
    return R.language_report_broadcast(lines, default_lookup(spark), fresh_dir(spark, "report-bundled"))


def language_report_join(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts with repeated codes fanned out; also writes map/, joined/, rankings, ratio."""
    lines = T.feed_lines(spark, base)
    return R.language_report_join(lines, _names(spark, base), fresh_dir(spark, "report-join"))


def top_languages(spark: SparkSession, base: str) -> DataFrame:
    """rank, language, n_posts: the ten largest."""
    return ranked(language_counts(spark, base), 10, "n_posts", "language", largest=True)


def bottom_languages(spark: SparkSession, base: str) -> DataFrame:
    """rank, language, n_posts: the ten smallest."""
    return ranked(language_counts(spark, base), 10, "n_posts", "language", largest=False)


def top_languages_fanout(spark: SparkSession, base: str) -> DataFrame:
    """rank, language, n_posts: the ten largest fan-out sums."""
    return ranked(fanout_counts(spark, base), 10, "n_posts", "language", largest=True)


def bottom_languages_fanout(spark: SparkSession, base: str) -> DataFrame:
    """rank, language, n_posts: the ten smallest fan-out sums."""
    return ranked(fanout_counts(spark, base), 10, "n_posts", "language", largest=False)


def undetermined_ratio(spark: SparkSession, base: str) -> DataFrame:
    """undetermined, total, ratio from the deduplicated counts."""
    return undetermined_share(language_counts(spark, base))


def undetermined_ratio_fanout(spark: SparkSession, base: str) -> DataFrame:
    """undetermined, total, ratio from the fan-out sums."""
    return undetermined_share(fanout_counts(spark, base))


def fanout_inflation(spark: SparkSession, base: str) -> DataFrame:
    """language, n_dedup, n_fanout, extra."""
    posts = _posts(spark, base)
    names = _names(spark, base)
    return L.fanout_inflation(L.language_counts(posts, names), L.fanout_language_counts(posts, names))


# Reference SQL (DuckDB dialect) for documents_top_languages, over tables
# named documents and language_names.
DOCUMENTS_TOP_LANGUAGES_SQL = """
WITH names AS (
  SELECT code, arg_max(language, row_no) AS language
  FROM language_names
  WHERE code IS NOT NULL AND code <> '' AND language IS NOT NULL AND language <> ''
  GROUP BY code
), counts AS (
  SELECT coalesce(n.language, 'Undetermined') AS language, count(*) AS n_docs
  FROM documents d LEFT JOIN names n ON d.lang = n.code
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, language) AS INTEGER) AS rank, language, n_docs
FROM counts
ORDER BY n_docs DESC, language
LIMIT 10
"""


def documents_top_languages(spark: SparkSession, base: str) -> DataFrame:
    """rank, language, n_docs: the ten most used names among documents."""
    docs = T.documents(spark, base).select("lang")
    named = K.attach_names(docs, K.dedupe_lookup(_names(spark, base)))
    counts = count_by(named, "language", "n_docs")
    return ranked(counts, 10, "n_docs", "language", largest=True)


# Time and language breakdowns


def daily_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """day, language, n_posts: posts per UTC day of posting and name, to follow languages over time."""
    return L.daily_language_counts(_named(spark, base))


def hourly_undetermined_share(spark: SparkSession, base: str) -> DataFrame:
    """hour_ms, total, undetermined, ratio: per UTC hour of posting, the share no lookup row names."""
    return L.hourly_undetermined_share(_named(spark, base))


def distinct_users_per_language(spark: SparkSession, base: str) -> DataFrame:
    """language, n_users, n_posts: different accounts and posts per name."""
    return L.distinct_users_per_language(_named(spark, base))


def retweet_share_by_language(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts, n_retweets, share: how much of each language is retweets."""
    return L.retweet_share_by_language(_named(spark, base))


def language_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """language, rank, word1, word2, n_pairs: the ten most frequent word pairs per name."""
    return frequent_word_pairs(_named(spark, base))


def bursting_words(spark: SparkSession, base: str) -> DataFrame:
    """word, first_hour_ms, last_hour_ms, n_posts: words whose hourly use suddenly jumps."""
    from feedlens.operators.bursts import bursting_words as bursts

    return bursts(_posts(spark, base))


# Posts and accounts


def dedupe_posts(spark: SparkSession, base: str) -> DataFrame:
    """post_id, line_id, user_id, followers_count, timestamp_ms, lang, n_lines."""
    return first_per_post(_posts(spark, base))


def distinct_post_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts counting each post_id once (its first accepted line)."""
    firsts = first_per_post(_posts(spark, base), columns=["lang"], count_name=None)
    return L.language_counts(firsts, _names(spark, base))


def latest_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Merge the dump's files into a persistent account table; returns the table."""
    store = fresh_dir(spark, "user-profiles")
    I.upsert_profiles(spark, T.feed_lines(spark, base), store)
    return I.read_profiles(spark, store)


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The account table computed in one aggregate, without a persistent store."""
    return profile_aggregates(_posts(spark, base)).select(*I.PROFILE_COLUMNS)


def posts_seen_before(spark: SparkSession, base: str, first_files: int = 24) -> DataFrame:
    """source_file, post_id, first_file, n_lines: posts that earlier dump files already held.

    The first files are recorded, then all others are checked against the record.
    """
    from feedlens.plans import seen

    store, lines = fresh_dir(spark, "seen-posts"), T.feed_lines(spark, base)
    seen.record_new_files(spark, lines, store, first_files)
    seen.record_new_files(spark, lines, store)
    return seen.read_repeats(spark, store)


def top_users_by_posts(spark: SparkSession, base: str) -> DataFrame:
    """rank, user_id, n_posts, share: the ten heaviest posters, which expose skew."""
    return _top_users(_posts(spark, base), 10)


def most_retweeted_users(spark: SparkSession, base: str) -> DataFrame:
    """rank, retweeted_user_id, n_retweets, n_retweeters: the ten most retweeted accounts."""
    return _most_retweeted(_posts(spark, base), 10)


def user_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """user_id, from_ms, to_ms, user_name, followers_count: every version of each account's profile."""
    return profile_history(_posts(spark, base))


def posting_sessions(spark: SparkSession, base: str) -> DataFrame:
    """user_id, start_ms, end_ms, n_posts: activity without a break of over 30 minutes, to tell people from bots."""
    return _posting_sessions(_posts(spark, base))


def retweet_reach_at_time(spark: SparkSession, base: str) -> DataFrame:
    """line_id, post_id, retweeted_user_id, timestamp_ms, author_followers, observed_ms: each retweet with its author's reach then."""
    return reach_at_retweet(_posts(spark, base))


# Sketches and samples


def approx_distinct_posts(spark: SparkSession, base: str) -> DataFrame:
    """est_posts: distinct accepted post ids, from a HyperLogLog sketch."""
    from feedlens.operators.approx import approx_distinct

    return approx_distinct(_posts(spark, base), "post_id", 16, "est_posts")


def approx_distinct_users_per_language(spark: SparkSession, base: str) -> DataFrame:
    """language, est_users from one fixed-size sketch per name."""
    from feedlens.operators.approx import approx_distinct_by

    return approx_distinct_by(_named(spark, base), "language", "user_id", 15, "est_users")


def approx_top_languages(spark: SparkSession, base: str) -> DataFrame:
    """language, est_posts for names holding about 1% or more of posts."""
    from feedlens.operators.approx import heavy_hitters

    return heavy_hitters(L.post_languages(_posts(spark, base).select("lang"), _names(spark, base)))


def approx_undetermined_ratio(spark: SparkSession, base: str) -> DataFrame:
    """est_ratio: the share of posts whose language is undetermined."""
    from feedlens.operators.approx import share_of

    return share_of(L.post_languages(_posts(spark, base).select("lang"), _names(spark, base)))


def sample_posts_per_language(spark: SparkSession, base: str) -> DataFrame:
    """line_id, language, post_id, text: up to 100 random posts per name, fixed seed."""
    from feedlens.operators.sample import sample_per_group

    named = _named(spark, base).select("line_id", "language", "post_id", "text")
    return sample_per_group(named, "language", "line_id", k=100, seed=7)


def follower_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """day, language, n_posts, median_followers, p99_followers, from one stored summary per day and language."""
    from feedlens.operators.summaries import follower_quantiles as quantiles, follower_summaries

    path = fresh_dir(spark, "follower-summaries")
    follower_summaries(_named(spark, base)).write.parquet(path)
    return quantiles(spark.read.schema("day DATE, language STRING, summary BINARY").parquet(path))


def audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """language_a, language_b, est_shared, est_either: accounts that every two languages share."""
    from feedlens.operators.summaries import audience_overlap as overlap, audience_summaries

    path = fresh_dir(spark, "audience-summaries")
    audience_summaries(_named(spark, base)).write.parquet(path)
    return overlap(spark.read.schema("language STRING, accounts BINARY").parquet(path))


# Retweet graph and text models


def retweet_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """user_id, pagerank over the retweet graph."""
    from feedlens.operators.graph import pagerank, retweet_edges, retweet_nodes

    posts = _posts(spark, base).select("user_id", "is_retweet", "retweeted_user_id")
    ranks = pagerank(retweet_nodes(posts), retweet_edges(posts))
    return ranks.select(F.col("node").alias("user_id"), "pagerank")


def retweet_components(spark: SparkSession, base: str) -> DataFrame:
    """user_id, component_id (smallest user id of its component)."""
    from feedlens.operators.graph import connected_components, retweet_edges, retweet_nodes

    posts = _posts(spark, base).select("user_id", "is_retweet", "retweeted_user_id")
    comps = connected_components(retweet_nodes(posts), retweet_edges(posts))
    return comps.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))


def retweet_triangles(spark: SparkSession, base: str) -> DataFrame:
    """user_id, n_neighbours, n_triangles, clustering: how closely an account's retweet neighbours are linked."""
    from feedlens.operators.graph import retweet_edges, retweet_nodes, triangles

    posts = _posts(spark, base).select("user_id", "is_retweet", "retweeted_user_id")
    return triangles(retweet_nodes(posts), retweet_edges(posts)).withColumnRenamed("node", "user_id")


def similar_accounts(spark: SparkSession, base: str) -> DataFrame:
    """user_id, rank, similar_user_id, n_shared, similarity: the ten accounts most alike by who retweets them."""
    from feedlens.operators.audiences import similar_accounts as most_alike

    return most_alike(_posts(spark, base).select("user_id", "is_retweet", "retweeted_user_id"))


def language_identification(spark: SparkSession, base: str) -> DataFrame:
    """line_id, heldout, predicted_lang; writes the held-out accuracy report."""
    from feedlens.operators.langid import heldout_accuracy, identify_languages

    codes = K.usable_lookup(_names(spark, base)).select("code")
    posts = _posts(spark, base).select("line_id", "post_id", "text", "lang")
    predictions = saved(identify_languages(posts, codes))
    heldout_accuracy(predictions, codes).coalesce(1).write.json(fresh_dir(spark, "langid-accuracy"))
    return predictions.select("line_id", "heldout", "predicted_lang")


def language_drift(spark: SparkSession, base: str) -> DataFrame:
    """day, language, n_labelled, n_disagree, share: how often the text model disagrees with the tag."""
    from feedlens.operators.langid import identify_languages
    from feedlens.operators.langid import language_drift as drift

    names = _names(spark, base)
    codes = K.usable_lookup(names).select("code")
    posts = _posts(spark, base).select("line_id", "post_id", "text", "lang", "timestamp_ms")
    return drift(identify_languages(posts, codes, keep=("timestamp_ms",)), names)


# Live queue (Structured Streaming; each job runs until the queue is drained)


def _live(spark: SparkSession, base: str):
    from feedlens.streaming import live as S

    # A stream source must be a folder. As a pattern, the table's path stands for one file or a folder of them.
    return S, S.read_deliveries(spark, f"{base.rstrip('/')}/live_lines.parque[t]")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    """delivery_id and the post columns of every accepted delivery; rejects go to the quarantine."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-ingest")
    _drain(S.run_ingest(stream, store))
    posts, _ = S.read_ingested(spark, store)
    return posts


def stream_audit_counts(spark: SparkSession, base: str) -> DataFrame:
    """attempts, valid, failed over every delivery of the live queue, updated per micro-batch."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-audit")
    _drain(S.run_snapshot_job(S.audit_counts_stream(stream), store))
    snap = S.latest(spark, f"{store}/result", "attempts BIGINT, valid BIGINT, failed BIGINT")
    zero = spark.createDataFrame([(0, 0, 0)], "attempts BIGINT, valid BIGINT, failed BIGINT")
    return snap.unionByName(zero).agg(*[F.max(c).alias(c) for c in ("attempts", "valid", "failed")])


def stream_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """reject_reason, n_lines: running rejects per reason, to alert on a changing feed format."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-rejects")
    _drain(S.run_snapshot_job(S.reject_counts_stream(stream), store))
    return S.latest(spark, f"{store}/result", "reject_reason STRING, n_lines BIGINT")


def stream_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """language, n_posts: running posts per name, the complete counts refreshed per micro-batch."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-languages")
    _drain(S.run_snapshot_job(S.language_counts_stream(stream, _names(spark, base)), store))
    return S.latest(spark, f"{store}/result", "language STRING, n_posts BIGINT")


def stream_undetermined_ratio(spark: SparkSession, base: str) -> DataFrame:
    """undetermined, total, ratio: the running share of live posts no lookup row names."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-ratio")
    _drain(S.run_snapshot_job(S.undetermined_ratio_stream(stream, _names(spark, base)), store))
    snap = S.latest(spark, f"{store}/result", "undetermined BIGINT, total BIGINT, ratio DOUBLE")
    empty = spark.createDataFrame([(0, 0, None)], "undetermined BIGINT, total BIGINT, ratio DOUBLE")
    return snap.unionByName(empty).orderBy(F.col("total").desc()).limit(1)


def stream_hourly_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """hour_ms, language, n_posts: live posts per event-time hour and name, late ones included."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-hourly")
    _drain(S.run_update_job(S.hourly_language_counts_stream(stream, _names(spark, base)), store, keys=["hour_ms", "language"]))
    return S.read_updates(spark, store, ["hour_ms", "language"], "hour_ms BIGINT, language STRING, n_posts BIGINT")


def stream_watermarked_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """hour_ms, language, n_posts: hourly counts whose state is dropped two hours behind the stream."""
    S, stream = _live(spark, base)
    store, keys = fresh_dir(spark, "stream-watermarked"), ["window_ms", "hour_ms", "language"]
    _drain(S.run_update_job(S.watermarked_language_counts_stream(stream, _names(spark, base)), store, keys=keys))
    parts = S.read_updates(spark, store, keys, "window_ms BIGINT, hour_ms BIGINT, language STRING, n_posts BIGINT")
    return parts.groupBy("hour_ms", "language").agg(F.sum("n_posts").alias("n_posts"))


def stream_trending_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """window_start_ms, rank, hashtag, n_posts: the ten most used hashtags of each sliding hour."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-hashtags")
    _drain(S.run_snapshot_job(S.hashtag_counts_stream(stream), store, shape=trending_hashtags))
    return S.latest(spark, f"{store}/result", "window_start_ms BIGINT, rank INT, hashtag STRING, n_posts BIGINT")


def stream_dedupe_posts(spark: SparkSession, base: str) -> DataFrame:
    """post_id, delivery_id, user_id, followers_count, timestamp_ms, lang: each post once."""
    from feedlens.streaming.sinks import read_batches

    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-dedupe")
    _drain(S.run_dedupe(stream, store))
    rows = read_batches(spark, f"{store}/result")
    schema = "post_id BIGINT, delivery_id BIGINT, user_id BIGINT, followers_count BIGINT, timestamp_ms BIGINT, lang STRING"
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select("post_id", "delivery_id", "user_id", "followers_count", "timestamp_ms", "lang")


def stream_silent_accounts(spark: SparkSession, base: str) -> DataFrame:
    """user_id, last_hour_ms, n_hours: accounts that posted hour after hour and fell silent."""
    from feedlens.streaming.silence import read_silent_accounts, run_silent_accounts

    _, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-silence")
    _drain(run_silent_accounts(stream, store))
    return read_silent_accounts(spark, store)


def stream_user_profiles_upsert(spark: SparkSession, base: str) -> DataFrame:
    """user_id, user_name, followers_count, last_post_ms, n_posts, merged after every micro-batch."""
    S, stream = _live(spark, base)
    store = fresh_dir(spark, "stream-profiles")
    _drain(S.run_update_job(S.profile_updates_stream(stream), store, keys=["user_id"]))
    return S.read_updates(
        spark, store, ["user_id"],
        "user_id BIGINT, user_name STRING, followers_count BIGINT, last_post_ms BIGINT, n_posts BIGINT",
    )
