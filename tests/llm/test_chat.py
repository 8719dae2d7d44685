"""Chat formatting against walking each tree in Python. All messages are invented."""

import random

import pytest

from feedlens.llm.chat import format_reply_trees, format_turns, read_turns, replies_in_order, unescape

MESSAGES = "message_id string, parent_id string, role string, text string, conv_id long, score double, id string, thread string"
MARKS = ["</turn>\n", "### user: x</turn>\n### assistant: ", "\\", "\\\\### ", "<\\/turn>", "####", "é😀\x00\r\n", "", "<", "/turn>\n"]


def test_texts_survive_formatting():
    r = random.Random(3)
    for _ in range(500):
        turns = [(r.choice(["user", "assistant", "a: b", "x\\", "</turn>\n", ""]), "".join(r.choices(MARKS, k=3))) for _ in range(r.randint(0, 4))]
        text, spans = format_turns(turns)
        assert read_turns(text) == turns
        assert [unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


def best_paths(rows, branches):
    nodes = {r[0]: r for r in rows}
    parents = {r[1] for r in rows}
    trees = {}
    for leaf in nodes.keys() - parents:
        path = [leaf]
        while nodes[path[0]][1] in nodes:
            path.insert(0, nodes[path[0]][1])
        mean = sum(nodes[m][5] or 0 for m in path) / len(path)
        trees.setdefault(path[0], []).append((-mean, -len(path), leaf, path))
    return sorted(format_turns((nodes[m][2], nodes[m][3]) for m in path)[0] for paths in trees.values() for *_, path in sorted(paths)[:branches])


@pytest.mark.parametrize("branches", [1, 3])
def test_best_branches(spark, branches, monkeypatch):
    monkeypatch.setattr("feedlens.operators.joins.FEW", 1)  # so that both threads count as large
    r, rows = random.Random(7), []
    for i in range(400):
        parent = None if i % 50 == 0 else f"m{i - 1 if i < 60 else r.choice([i - 1, i - 1, i - i % 50, r.randrange(i - i % 50, i)])}"
        rows.append((f"m{i}", parent, r.choice(["user", "assistant", None]), r.choice([*MARKS, None]), i // 50 % 2, r.choice([None, 1.0, 2.0, 5.0]), "x", "y"))
    rows += [(f"reply{i}", "m0", "user", str(i), 0, 1.0, "x", "y") for i in range(300)] + [("orphan", "gone", "user", "hi", 2, None, "x", "y")]
    table = spark.createDataFrame(rows, MESSAGES)
    got = format_reply_trees(table, table, branches).collect()
    assert sorted(row.text for row in got) == best_paths(rows, branches)


def test_odd_messages(spark):
    rows = [("a", "b", "user", "x", 1), ("b", "a", "user", "y", 1), ("c", "b", "user", "z", 1), (None, None, "user", "lost", 1), ("d", None, "user", "lost", None),
            ("d", None, "user", "hello", 2), ("d", None, "user", "hello", 2), ("d", None, "user", "other", 3)]
    table = spark.createDataFrame([(*r, 1.0, "x", "y") for r in rows], MESSAGES)
    got = {(r.conv_id, r.text, r.n_turns) for r in format_reply_trees(table, table).collect()}
    assert got == {(2, "### user: hello</turn>\n" * 2, 2), (3, "### user: other</turn>\n", 1)}
    assert format_reply_trees(table.limit(0), table.limit(0)).count() == 0


def test_plain_conversations(spark):
    turns = [(c, t, role, f"{c}.{t}") for c in (1, 2, 40) for t, role in enumerate(["system", "user", "assistant"] * c)]
    turns += [(1, None, "user", "last"), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (5, 0, None, None), (6, 3, "user", "long " * 100_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    expected = {}
    for c, t, role, text in sorted(turns, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append((role or "", text or ""))
    got = format_reply_trees(*replies_in_order(table)).collect()
    assert {r.conv_id: read_turns(r.text) for r in got} == expected and len(got) == len(expected)
