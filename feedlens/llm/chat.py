"""Conversations from reply trees, formatted for training a chat model.

A message names the one it replies to, so a thread is a tree whose every path
from root to leaf is one possible conversation. Paths are found by joining the
messages with themselves: each knows its parent, after one join its ancestor two
steps up, then four, and so on, with the scores in between summed on the way. The
best branches of each tree are chosen by these sums, and only their texts are
gathered.

A formatted turn is ``### <role>: <text></turn>`` and a line break. A backslash
before each backslash, and inside whatever looks like a mark, keeps texts apart from
marks, and taking it away restores them exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.joins import frequent_keys, join_to_one
from feedlens.session import fresh_dir

TURN_END = "</turn>\n"
TEXT_MARKS = re.compile(r"\\|(?<=#)#(?=#)|/(?=turn>)")
ROLE_MARKS = re.compile(r"[\\:/]")
HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def format_turns(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and where its assistant turns start and end in it, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        header = f"### {ROLE_MARKS.sub(r'\\\g<0>', role or '')}: "
        body = TEXT_MARKS.sub(r"\\\g<0>", text or "")
        if role == "assistant":
            spans.append((at + len(header), at + len(header) + len(body)))
        parts += [header, body, TURN_END]
        at += len(header) + len(body) + len(TURN_END)
    return "".join(parts), spans


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN_END)[:-1]:
        header = HEADER.match(turn)
        turns.append((unescape(header[1]), unescape(turn[header.end():])))
    return turns


def replies_in_order(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain conversations as reply trees: each turn answers the one before it.

    ``turns`` has conv_id, turn, role and text. Returns the messages and the
    replies that :func:`format_reply_trees` takes. Null turns come last.
    """
    messages = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("message_id"), "role", "text")
    before = F.lag("message_id").over(Window.partitionBy("conv_id").orderBy("message_id"))
    return messages, messages.select("conv_id", "message_id").distinct().withColumn("parent_id", before).withColumn("score", F.lit(0.0))


NODE = ["thread", "id"]


def _rows_per(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))


def _ancestors(replies: DataFrame) -> list[DataFrame]:
    """Tables of messages with their ancestor (``up``) 1, 2, 4, ... steps above, each of those that had one in the table before.

    ``top`` is the last message before ``up``, ``steps`` how many there are up
    to it and ``total`` their scores. Without ``up``, ``top`` is the root.
    """
    spark, total = replies.sparkSession, replies.count()
    answers = replies.filter("parent IS NOT NULL").select("thread", "id", F.col("parent").alias("up"), "score")
    known = replies.select("thread", F.col("id").alias("up"), F.lit(True).alias("known")).hint("merge")
    frequent = frequent_keys(_rows_per(answers, ["thread", "up"]), ["thread", "up"], total)
    linked = join_to_one(answers, known, ["thread", "up"], frequent, "left").withColumn("up", F.when(F.col("known"), F.col("up")))
    roots = replies.filter("parent IS NULL").select("thread", "id", F.lit(None).cast(replies.schema["id"].dataType).alias("up"), "score")
    level = linked.select(*roots.columns).unionByName(roots).select(
        "thread", "id", "up", F.col("id").alias("top"), F.lit(1).alias("steps"), F.col("score").alias("total"))
    levels, schema = [], level.schema
    while True:
        path = fresh_dir(spark, "reply-paths")
        level.write.parquet(path)
        levels.append(spark.read.schema(schema).parquet(path))
        waiting = levels[-1].filter("up IS NOT NULL")
        # Replies that go round in a circle never reach a root; no path is longer than the table.
        if waiting.isEmpty() or 2 ** (len(levels) - 1) > total:
            return levels
        upper = reduce(DataFrame.unionByName, [levels[-1], *[table.filter("up IS NULL") for table in levels[:-1]]]).select(
            "thread", F.col("id").alias("up"), *[F.col(c).alias(f"next_{c}") for c in ("up", "top", "steps", "total")]).hint("merge")
        frequent = frequent_keys(_rows_per(waiting, ["thread", "up"]), ["thread", "up"], total)
        level = join_to_one(waiting, upper, ["thread", "up"], frequent).select(
            *NODE, F.col("next_up").alias("up"), F.col("next_top").alias("top"), (F.col("steps") + F.col("next_steps")).alias("steps"),
            (F.col("total") + F.col("next_total")).alias("total"))


def best_branches(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every tree: thread, id, leaf, above, branch.

    ``replies`` has thread, id, parent and score. ``above`` counts the messages
    between one and its leaf; ``branch`` ranks the tree's paths by mean score,
    equal ones by length, then leaf id.
    """
    levels = _ancestors(replies)
    ended = reduce(DataFrame.unionByName, [table.filter("up IS NULL") for table in levels])
    parents = replies.filter("parent IS NOT NULL").select("thread", F.col("parent").alias("id")).distinct()
    paths = ended.join(parents.hint("merge"), NODE, "left_anti")
    rank = Window.partitionBy("thread", "top").orderBy((F.col("total") / F.col("steps")).desc(), F.col("steps").desc(), "id")
    chosen = paths.withColumn("branch", F.row_number().over(rank)).filter(F.col("branch") <= branches)
    spark, found = replies.sparkSession, []

    def keep(members: DataFrame) -> None:
        path = fresh_dir(spark, "reply-branches")
        members.write.parquet(path)
        found.append(spark.read.schema(members.schema).parquet(path))

    keep(chosen.select(*NODE, F.col("id").alias("leaf"), F.lit(0).alias("above"), "branch"))
    # Any distance is a sum of different powers of two, so going up by each in turn meets every ancestor once.
    for power in reversed(range(len(levels) - 1)):
        up = levels[power].filter("up IS NOT NULL").select(*NODE, "up").hint("merge")
        higher = reduce(DataFrame.unionByName, found).join(up, NODE)
        keep(higher.select("thread", F.col("up").alias("id"), "leaf", (F.col("above") + 2**power).alias("above"), "branch"))
    return reduce(DataFrame.unionByName, found)


def _gather(messages: DataFrame, on_path: DataFrame, together: list[str]) -> DataFrame:
    """The turns of every chosen path in order: thread, leaf, branch, turns.

    ``together`` says what is brought into one task first. By thread, texts
    move once; by message, they move once more to their path.
    """
    place = F.struct("leaf", "branch", (-F.col("above")).alias("place"))
    said = messages.select(*NODE, F.struct("role", "text").alias("said"))
    both = said.unionByName(on_path.select(*NODE, place.alias("place")), allowMissingColumns=True).repartition(*together)
    by_message = both.groupBy(*NODE).agg(F.collect_list("place").alias("places"), F.collect_list("said").alias("said"))
    turns = by_message.select("thread", "said", F.inline("places")).select("thread", "leaf", "branch", "place", F.inline("said"))
    return turns.groupBy("thread", "leaf", "branch").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))


FORMATTED = "text string, n_turns long, loss_spans array<struct<start:long,end:long>>"


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [format_turns((turn["role"], turn["text"]) for turn in turns) for turns in batch["turns"]]
        yield batch.drop(columns="turns").assign(
            text=[text for text, _ in texts], n_turns=[len(turns) for turns in batch["turns"]],
            loss_spans=[[{"start": a, "end": b} for a, b in spans] for _, spans in texts])


def format_reply_trees(messages: DataFrame, replies: DataFrame, branches: int = 1, thread_col: str = "conv_id") -> DataFrame:
    """The best ``branches`` conversations of every reply tree, one row each.

    ``messages`` has the thread, ``message_id``, ``role`` and ``text``;
    ``replies`` has the thread, ``message_id``, ``parent_id`` and ``score``
    (null: 0), one row per message. Ids need to be unique within a thread only.
    A message whose parent is missing is a root. Null roles and texts are empty.
    Message rows that share an id stand together, ordered by role and text. Of
    replies that repeat an id one counts. Rows with a null thread or id, and
    replies that go round in a circle, belong to no path.

    Columns: the thread, ``branch``, ``text``, ``n_turns`` and ``loss_spans``, the
    parts of the text that a model should learn from: what assistants say.
    """
    spark, path = messages.sparkSession, fresh_dir(messages.sparkSession, "replies")
    keyed = replies.select(F.col(thread_col).alias("thread"), F.col("message_id").alias("id"), F.col("parent_id").alias("parent"),
                           F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).filter("thread IS NOT NULL AND id IS NOT NULL")
    keyed.groupBy(*NODE).agg(F.min(F.struct("parent", "score")).alias("row")).select(*NODE, "row.*").write.parquet(path)
    saved = spark.read.schema(keyed.schema).parquet(path)
    on_path = best_branches(saved, branches)
    said = messages.select(F.col(thread_col).alias("thread"), F.col("message_id").alias("id"), "role", "text")
    large = frequent_keys(_rows_per(saved, ["thread"]), ["thread"], saved.count())
    if large.isEmpty():
        turns = _gather(said, on_path, ["thread"])
    else:
        large = F.broadcast(large)
        turns = _gather(said.join(large, "thread", "left_anti"), on_path.join(large, "thread", "left_anti"), ["thread"]).unionByName(
            _gather(said.join(large, "thread", "left_semi"), on_path.join(large, "thread", "left_semi"), NODE))
    kind = saved.schema["thread"].dataType.simpleString()
    return turns.select("thread", "branch", "turns").mapInPandas(_format, f"thread {kind}, branch int, {FORMATTED}").withColumnRenamed("thread", thread_col)
