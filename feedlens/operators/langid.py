"""Language identification from post text, trained on posts with a known code.

Features are hashed character 1- to 3-grams of the lower-cased text with
mentions, links and the retweet prefix removed; the model is a multinomial
naive Bayes classifier. Tasks count grams per code, Spark adds the counts up,
and only those counts travel to the tasks that score texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.lookup import small_side
from feedlens.session import saved

NUM_FEATURES = 1 << 16
#: Grams whose weights are added up at once: with 60 codes, 1 MB, which stays in a processor cache.
GRAMS_AT_ONCE = 1 << 11
#: Characters whose grams are made at once, or one longer text: this bounds memory when a batch holds long texts.
CHARS_AT_ONCE = 1 << 16
#: Masks that keep the first 0 to 3 bytes of a word.
_LOW_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


def clean_text(text: Column) -> Column:
    """Lower-cased text without the retweet prefix, @mentions, #tags and links."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"^rt @\S+:?\s*", "")
    t = F.regexp_replace(t, r"(https?://\S+|[@#]\S+)", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def padded_text(text: Column) -> Column:
    """Cleaned text between two spaces, which mark the edges of its first and last word."""
    return F.concat(F.lit(" "), clean_text(text), F.lit(" "))


def with_grams(posts: DataFrame) -> DataFrame:
    """Adds ``_grams``: the 1-, 2- and 3-grams of the cleaned ``text``, word edges marked by spaces.

    Characters and pairs are columns of their own, so that each is made once
    per post and the work grows with the length of the text. An expression
    written inside a lambda would run again for every gram.
    """
    def joined(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.concat(a, b))

    chars, pairs = F.col("_chars"), F.col("_pairs")
    cut = posts.withColumn("_chars", F.split(padded_text(F.col("text")), "")).withColumn(
        "_pairs", joined(F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars)))
    )
    triples = joined(F.slice(pairs, 1, F.size(pairs) - 1), F.slice(chars, 3, F.size(chars)))
    # Cleaned text has no two spaces in a row, so a gram is blank only as a single space or, without text, as two.
    grams = F.array_remove(F.array_remove(F.concat(chars, pairs, triples), " "), "  ")
    return cut.withColumn("_grams", grams).drop("_chars", "_pairs")


def gram_features(texts: Sequence[str], num_features: int = NUM_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every gram of the padded texts, and the place of the text that each belongs to.

    The numbers are those that ``HashingTF`` gives the grams of
    :func:`with_grams`: MurmurHash3 of their UTF-8 bytes, cut to
    ``num_features``, a power of two.
    """
    raw = np.frombuffer("".join(texts).encode() + bytes(16), np.uint8)
    starts = np.flatnonzero((raw & 0xC0) != 0x80)[:-15]  # of each character, and the end of the last
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    wide = np.concatenate([raw, np.zeros(3, np.uint8)]).astype(np.uint32)
    words = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24  # four bytes from each place on

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << bits | x >> (32 - bits)

    def mixed(x: np.ndarray) -> np.ndarray:
        return turned(x * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)

    features, places = [], []
    for k in (1, 2, 3):
        inside = np.flatnonzero(owners[:len(owners) - k + 1] == owners[k - 1:])
        at, size = starts[inside], starts[inside + k] - starts[inside]
        blank = (size == k) & (words[at] & _LOW_BYTES[k] == 0x20202020 & _LOW_BYTES[k])
        at, size, inside = at[~blank], size[~blank], inside[~blank]
        h = np.full(len(at), 42, np.uint32)
        for block in (0, 4, 8):
            full = np.flatnonzero(size >= block + 4)
            h[full] = turned(h[full] ^ mixed(words[at[full] + block]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
        h ^= mixed(words[at + (size & ~3)] & _LOW_BYTES[size & 3])
        h ^= size.astype(np.uint32)
        h = (h ^ h >> 16) * np.uint32(0x85EBCA6B)
        h = (h ^ h >> 13) * np.uint32(0xC2B2AE35)
        features.append((h ^ h >> 16) & np.uint32(num_features - 1))
        places.append(owners[inside])
    return np.concatenate(features), np.concatenate(places)


def best_labels(texts: Sequence[str], prior: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The likeliest label of each padded text; ``weights`` has a row per feature and a column per label."""
    features, places = gram_features(texts, len(weights))
    order = np.argsort(places, kind="stable")
    features, places = features[order], places[order]
    scores = np.tile(prior, (len(texts), 1))
    for at in range(0, len(features), GRAMS_AT_ONCE):
        part = places[at:at + GRAMS_AT_ONCE]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        scores[part[first]] += np.add.reduceat(weights[features[at:at + GRAMS_AT_ONCE]], first, axis=0)
    return scores.argmax(axis=1)


@dataclass
class LanguageModel:
    """Multinomial naive Bayes as counts: posts per label, and how often a gram feature occurs under a label."""

    labels: list[str]
    posts: np.ndarray
    label: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    smoothing: float

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Log prior per label, and log likelihoods with a row per feature and a column per label."""
        n = len(self.labels)
        prior = np.log(self.posts + self.smoothing) - np.log(self.posts.sum() + n * self.smoothing)
        weights = np.full((NUM_FEATURES, n), np.log(self.smoothing))
        weights[self.feature, self.label] = np.log(self.count + self.smoothing)
        totals = np.bincount(self.label, self.count, n)
        weights -= np.log(totals + NUM_FEATURES * self.smoothing)
        return prior, weights


def short_parts(padded: pd.Series) -> Iterator[slice]:
    """Slices of a batch of texts, each of about ``CHARS_AT_ONCE`` characters or one longer text."""
    cuts = np.flatnonzero(np.diff(padded.str.len().cumsum() // CHARS_AT_ONCE)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(padded)]))


def train(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the classifier on rows with ``text`` and a known ``lang``."""
    sizes = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    if not sizes:
        raise ValueError("no post with a known language to learn from")
    labels = [r["lang"] for r in sizes]
    numbers = {lang: i for i, lang in enumerate(labels)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(numbers) * NUM_FEATURES, np.int64)
        for batch in batches:
            label = batch["lang"].map(numbers).to_numpy(np.int64)
            for part in short_parts(batch["padded"]):
                features, places = gram_features(batch["padded"].iloc[part].tolist())
                np.add.at(totals, label[part][places] * NUM_FEATURES + features, 1)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"label": seen // NUM_FEATURES, "feature": seen % NUM_FEATURES, "n": totals[seen]})

    texts = labelled.select("lang", padded_text(F.col("text")).alias("padded"))
    counts = texts.mapInPandas(counted, "label int, feature int, n bigint").groupBy("label", "feature").agg(
        F.sum("n").alias("n")
    ).toArrow()
    return LanguageModel(labels, np.array([r["count"] for r in sizes]),
                         *(counts[name].to_numpy() for name in ("label", "feature", "n")), smoothing)


def predict(model: LanguageModel, posts: DataFrame) -> DataFrame:
    """Adds ``predicted_lang`` (one of the trained codes) to every post, scoring texts in batches."""
    shared = posts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = np.array(shared.value.labels, dtype=object)
        weights = shared.value.weights()
        for padded in batches:
            best = [best_labels(padded.iloc[part].tolist(), *weights) for part in short_parts(padded)]
            yield pd.Series(labels[np.concatenate(best)], dtype=object)

    return posts.withColumn("predicted_lang", likeliest(padded_text(F.col("text"))))


def identify_languages(posts: DataFrame, usable_codes: DataFrame, heldout_every: int = 10,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict a code for every post with text: line_id, heldout, lang, predicted_lang.

    Labelled posts are those whose ``lang`` is a usable lookup code
    (``usable_codes`` has one column ``code``). A post is held out when
    ``post_id`` is a multiple of ``heldout_every``; held-out posts are never
    used for training, so their accuracy measures the model honestly.
    """
    heldout = F.pmod(F.col("post_id"), F.lit(heldout_every)) == 0
    # Training and prediction read the posts three times, so they are parsed once and kept.
    candidates = saved(posts.filter(F.col("text").isNotNull()).select(
        "line_id", heldout.alias("heldout"), "lang", "text", *keep
    ))
    codes = usable_codes.select(F.col("code").alias("lang")).distinct()
    labelled = candidates.join(small_side(codes), "lang", "left_semi")
    model = train(labelled.filter(~F.col("heldout")))
    return predict(model, candidates).select("line_id", "heldout", "lang", "predicted_lang", *keep)


def heldout_accuracy(predictions: DataFrame, usable_codes: DataFrame) -> DataFrame:
    """One row: labelled held-out rows, how many were right, and the accuracy."""
    codes = usable_codes.select(F.col("code").alias("lang")).distinct()
    held = predictions.filter("heldout").join(small_side(codes), "lang", "left_semi")
    return held.agg(
        F.count(F.lit(1)).alias("n_heldout"),
        F.count_if(F.col("predicted_lang") == F.col("lang")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_heldout").cast("double")))


def language_drift(predictions: DataFrame, names: DataFrame) -> DataFrame:
    """Per UTC day and tagged language name: labelled posts, those the model reads otherwise, and the share.

    ``predictions`` comes from :func:`identify_languages` with
    ``timestamp_ms`` kept. Only posts whose tag is a usable code count; a
    rising share for one name and day points at a collector tagging wrongly.
    """
    from feedlens.operators.languages import utc_day
    from feedlens.operators.lookup import attach_names, dedupe_lookup, usable_lookup

    codes = usable_lookup(names).select(F.col("code").alias("lang")).distinct()
    labelled = predictions.join(small_side(codes), "lang", "left_semi")
    named = attach_names(labelled, dedupe_lookup(names))
    day = utc_day("timestamp_ms")
    return named.groupBy(day.alias("day"), "language").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("predicted_lang") != F.col("lang")).alias("n_disagree"),
    ).withColumn("share", F.col("n_disagree").cast("double") / F.col("n_labelled").cast("double"))
