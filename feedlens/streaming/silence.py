"""Accounts that post hour after hour and then fall silent, reported while the stream runs.

Each account keeps the last hours it was heard in, and a timer two hours after the
latest. The hours are kept until none of them can matter again. The timer runs on the arrival times of all deliveries, so a silence is
noticed even if the account never posts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.operators.languages import HOUR_MS
from feedlens.operators.parse import parse_lines
from feedlens.streaming.live import run_batches
from feedlens.streaming.sinks import read_batches, write_batch_once

SILENCES = "user_id BIGINT, last_hour_ms BIGINT, n_hours BIGINT"
SPAN, LEAST, WAIT = 6, 4, 2  # hours looked back on, how many of them need posts, and hours of silence


def follow(known: list[int], reported: bool, new: Iterable[int]) -> tuple[list[int], bool, list[tuple[int, int]]]:
    """The hours that still matter after ``new`` ones, and the silences between them: last hour, active hours.

    Hours are numbers in ascending order. ``reported`` says whether the silence
    after the last known hour has been reported.
    """
    silent = []
    for hour in new:
        if known and hour == known[-1]:
            continue
        if known and hour - known[-1] > WAIT and len(known) >= LEAST and not reported:
            silent.append((known[-1], len(known)))
        known, reported = [h for h in known if h > hour - SPAN] + [hour], False
    return known, reported, silent


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, reported = state.get if state.exists else ([], False)
    new: set[int] = set()
    if not state.hasTimedOut:
        for batch in batches:
            new.update(batch["hour"].tolist())
    known, reported, silent = follow(list(known), reported, sorted(new))
    # A timer fires once a delivery has arrived after its moment: first to report, then to forget the account.
    now = state.getCurrentWatermarkMs()
    if not reported and now > (over := (known[-1] + WAIT + 1) * HOUR_MS - 1):
        silent += [(known[-1], len(known))] if len(known) >= LEAST else []
        reported = True
    if reported:
        over = (known[-1] + SPAN) * HOUR_MS
    if over < now:
        state.remove()
    else:
        state.update((known, reported))
        state.setTimeoutTimestamp(max(over, now + 1))
    yield pd.DataFrame([(key[0], hour * HOUR_MS, n) for hour, n in silent], columns=["user_id", "last_hour_ms", "n_hours"]).astype("int64")


def silent_accounts_stream(deliveries: DataFrame) -> DataFrame:
    """user_id, last_hour_ms, n_hours: each silence once, when it is certain.

    An account falls silent after an hour if it posted in it, in at least four
    of the six hours up to it, and not in the next two. Hours are those of
    arrival; rejected deliveries only move the time on.
    """
    # Rejected and empty deliveries have to reach the timers' clock, so it is set before they are left out.
    timed = parse_lines(deliveries.withWatermark("received_at", "0 seconds"), keep_empty=True)
    posts = timed.filter("user_id IS NOT NULL").select("user_id", "received_at", F.expr(f"unix_millis(received_at) DIV {HOUR_MS}").alias("hour"))
    return posts.groupBy("user_id").applyInPandasWithState(_watch, SILENCES, "hours array<long>, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)


def run_silent_accounts(deliveries: DataFrame, store: str, once: bool = True) -> StreamingQuery:
    """Record the silences of every micro-batch below ``store`` exactly once."""
    return run_batches(silent_accounts_stream(deliveries), f"{store}/checkpoint",
                       lambda found, batch_id: write_batch_once(found, f"{store}/result", batch_id), "append", once)


def read_silent_accounts(spark: SparkSession, store: str) -> DataFrame:
    """user_id, last_hour_ms, n_hours of every silence reported so far."""
    found = read_batches(spark, f"{store}/result")
    return spark.createDataFrame([], SILENCES) if found is None else found.drop("batch_id")
