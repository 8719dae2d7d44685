"""Expected query results computed in plain Python from the test tables.

The tables are read with pandas and each line is judged by
:mod:`tests.brute`; nothing here uses Spark, so the comparisons check the
Spark jobs against an independent statement of the same rules.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cached_property

import pandas as pd

from tests import brute

UND = "Undetermined"


def _none(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    return x


class Model:
    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def lines(self) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/feed_lines.parquet")

    @cached_property
    def names(self) -> list[dict]:
        df = pd.read_parquet(f"{self.folder}/language_names.parquet")
        return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]

    @cached_property
    def parsed(self) -> list[dict]:
        """Every non-empty line in input order with its reason and post fields."""
        out = []
        df = self.lines.sort_values(["source_file", "line_no"])
        for r in df.itertuples(index=False):
            if r.value == "":
                continue
            reason, post = brute.judge(r.value)
            row = {"line_id": r.line_id, "source_file": r.source_file, "line_no": r.line_no,
                   "value": r.value, "reject_reason": reason}
            row.update(post or {})
            out.append(row)
        return out

    @cached_property
    def posts(self) -> list[dict]:
        return [r for r in self.parsed if r["reject_reason"] is None]

    @cached_property
    def usable(self) -> list[dict]:
        return [r for r in self.names if r["code"] not in (None, "") and r["language"] not in (None, "")]

    @cached_property
    def dedup(self) -> dict[str, tuple[str, int]]:
        best = {}
        for r in self.usable:
            if r["code"] not in best or r["row_no"] > best[r["code"]][1]:
                best[r["code"]] = (r["language"], r["row_no"])
        return best

    def name_of(self, lang):
        hit = self.dedup.get(lang) if lang is not None else None
        return hit[0] if hit else UND

    @cached_property
    def language_counts(self) -> dict[str, int]:
        return dict(Counter(self.name_of(p["lang"]) for p in self.posts))

    @cached_property
    def code_counts(self) -> dict:
        return dict(Counter(p["lang"] for p in self.posts))

    @cached_property
    def fanout_counts(self) -> dict[str, int]:
        rows_by_code = defaultdict(list)
        for r in self.usable:
            rows_by_code[r["code"]].append(r)
        sums = Counter()
        for lang, n in self.code_counts.items():
            rows = rows_by_code.get(lang, []) if lang is not None else []
            if rows:
                for r in rows:
                    sums[r["language"]] += n
            else:
                sums[UND] += n
        return {k: v for k, v in sums.items() if v != 0}

    @staticmethod
    def ranking(counts: dict, k: int = 10, largest: bool = True):
        items = sorted(counts.items(), key=lambda kv: ((-kv[1] if largest else kv[1]), kv[0].encode()))
        return [(i + 1, name, n) for i, (name, n) in enumerate(items[:k])]

    def share(self, counts: dict):
        und = counts.get(UND, 0)
        total = sum(counts.values())
        return und, total, (und / total if total else None)

    @cached_property
    def first_lines(self) -> dict:
        first = {}
        n = Counter()
        for p in self.posts:
            n[p["post_id"]] += 1
            first.setdefault(p["post_id"], p)
        return {pid: (row, n[pid]) for pid, row in first.items()}
