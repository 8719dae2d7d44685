"""The filter audit against applying the filters one after the other. All documents are invented."""

import random
import re
from itertools import permutations

from feedlens.llm.filter_audit import audit_filters, document_failures, potentials

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, part string, good int"


def plain_audit(docs, labels):
    first, parts = {}, {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        own = [row for row in labels if row[0] == i and i is not None]
        parts.setdefault(lang or "", []).append(({f for f, failed in tests.items() if failed}, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    rows = []
    for part, members in parts.items():
        removals, steps = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                removals[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in m[0] for m in members) - len(gone),
                              sum(m[0] == {name} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone)))
        rows += [(*s, removals[s[1][s[2] - 1]]) for s in steps]
    return rows


def test_audit_equals_applying_filters(spark):
    r, docs = random.Random(1), []
    for i in range(240):
        words = ["".join(r.choices("abcdefgh", k=r.choice([1, 5]))) for _ in range(r.choice([0, 3, 99, 100, 130]))]
        text = r.choice([" ", "\n", "\x0b "]).join(words)
        text = text.upper() if r.random() < 0.2 else text
        docs.append((i, text + r.choice(["", "", " #", "\x85", " é😀"]), r.choice(["en", "de", "", None])))
    docs += [(500 + i, docs[i % 7][1], "en") for i in range(90)] + [(0, docs[9][1], "en"), (0, docs[9][1], "en"), (None, docs[2][1], None), (None, None, "en"), (901, None, "x")]
    docs.append((902, "word " * 200_000, "en"))
    labels = [(i % 200, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(250)] + [(None, 1, 1)]
    table = spark.createDataFrame([(*d, "other", 9) for d in docs], DOCS).repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(document_failures(table), marks)
    assert sorted(map(tuple, got.collect())) == sorted(plain_audit(docs, labels))
    assert audit_filters(document_failures(table.limit(0)), marks).count() == 0


def test_potential_gives_shapley_values():
    worth = [0, 4, 7, 9]  # two filters that overlap in two documents
    potential = potentials(worth, 2)
    assert (potential[3] - potential[2], potential[3] - potential[1]) == (4 + 2, 7 + 5)
