"""Main text of web pages, found by agreement among the pages of a host.

Each page is read into blocks of text and the containers that hold them. A
container scores by the text of its own blocks and, at half weight for each
level, of those below it. Containers are named by their path of tags and
classes without numbers, so that the pages of one template share names. Every
page votes for its paths, the votes are summed per host, and the text is then
taken from the winning path. A page without that path uses its own best one.

Where the winning container lies in an article element, the text is that of the
whole article. Elsewhere it is that of the container, and what stands beside it,
such as teasers or legal notes, stays out.

Elements named like page furniture are left out, unless the article is inside:
layouts put such names on wrappers around the whole page, too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import bound_batches
from feedlens.session import fresh_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
LEAVES = set("dd dt h1 h2 h3 h4 h5 h6 li p pre summary figcaption tr blockquote".split())
# An element that opens ends an open one of the same kind, up to the given parents.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "option": {"select"}}
# Elements and class, id or role words that mark what isn't the article.
ASIDES = set("nav footer aside button select dialog menu head".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination pager "
    "popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)


class Page:
    """Blocks of text and their containers: ``blocks`` holds (container, text, linked characters).

    An element that is left out by its name is a region. Its blocks are read,
    too, and dropped at the end if the article is elsewhere.
    """

    def __init__(self, source: str):
        self.parents, self.paths, self.blocks = [-1], [""], []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, whether it is left out
        self._regions, self._region_of = [-1], [0]  # outer region; each container's region
        self._text: list[str] = []
        self._linked = self._in_link = 0
        at = 0
        for found in MARKUP.finditer(source):
            self._add(source[at : found.start()])
            at = found.end()
            if tag := (found["tag"] or "").lower():
                (self._close if found["end"] else self._start)(tag, found["attrs"])
        self._add(source[at:])
        self._flush()
        self._drop_regions()

    def _add(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = html.unescape(text)
            self._text.append(text)
            self._linked += len(text) if self._in_link else 0

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _pop_to(self, at: int) -> None:
        self._flush()
        del self._open[at:]
        self._in_link = any(x[0] == "a" for x in self._open)

    def _start(self, tag: str, attrs: str) -> None:
        if tag in ("br", "td", "th", "img"):
            self._text.append(" ")
        if tag in BLOCKS:
            self._flush()
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == "p":
                    self._pop_to(i)
                    break
                if self._open[i][0] in BLOCKS and self._open[i][0] != tag:
                    break
        for i in range(len(self._open) - 1, 0, -1) if tag in SIBLINGS else ():
            if self._open[i][0] in SIBLINGS[tag]:
                break
            if self._open[i][0] == tag or {tag, self._open[i][0]} == {"dd", "dt"}:
                self._pop_to(i)
                break
        if tag in VOID:
            return
        _, container, out = self._open[-1]
        if not out:
            named = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(attrs)} if attrs else {}
            words = {w.lower() for x in named.values() for w in WORD_BREAK.split(x)}
            inside = any(x[0] in ("article", "main") for x in self._open)
            region = tag == "form" or bool(tag not in ("html", "body", "article", "main") and words & ASIDE_WORDS)
            out = tag in ASIDES or tag == "header" and not inside or bool(attrs and HIDDEN.search(attrs)) or region and tag not in BLOCKS
            if tag in BLOCKS and (region or tag not in LEAVES):
                if region:
                    self._regions.append(self._region_of[container])
                self._region_of.append(len(self._regions) - 1 if region else self._region_of[container])
                label = ".".join([tag, *sorted({re.sub(r"\d+", "", x) for x in named.get("class", "").lower().split()} - {""})])
                self.parents.append(container)
                self.paths.append(f"{self.paths[container]}/{label}")
                container = len(self.paths) - 1
        self._open.append((tag, container, out))
        self._in_link = self._in_link or tag == "a"

    def _close(self, tag: str, _: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                if tag in BLOCKS:
                    self._pop_to(i)
                else:
                    del self._open[i:]
                    self._in_link = any(x[0] == "a" for x in self._open)
                return
            if self._open[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def _tag(self, container: int) -> str:
        return self.paths[container].rpartition("/")[2].partition(".")[0]

    def _drop_regions(self) -> None:
        """Drop the blocks of all regions, except of those around nearly all of the article, or of a page without one."""
        if len(self._regions) == 1:
            return
        marked = [False]
        for c in range(1, len(self.paths)):
            marked.append(marked[self.parents[c]] or self._tag(c) in ("article", "main"))
        any_marked = any(marked[c] and len(text) > linked for c, text, linked in self.blocks)
        own = [0] * len(self._regions)
        for container, text, linked in self.blocks:
            own[self._region_of[container]] += (len(text) - linked) * (marked[container] or not any_marked)
        below = own.copy()
        for i in range(len(own) - 1, 0, -1):
            below[self._regions[i]] += below[i]
        kept, found = [True], own[0]
        for i in range(1, len(own)):
            kept.append(kept[self._regions[i]] and 10 * found < below[i])
            found += own[i] * kept[i]
        self.blocks = [b for b in self.blocks if kept[self._region_of[b[0]]]]

    def _whole(self, path: str) -> set[int]:
        """The containers named ``path``, or the outermost articles around them."""
        found = set()
        for container in (c for c, p in enumerate(self.paths) if p == path):
            around = [container]
            while around[-1] > 0:
                around.append(self.parents[around[-1]])
            found.add(next((c for c in reversed(around) if self._tag(c) == "article"), container))
        return found

    def scores(self) -> dict[str, float]:
        """The best container's score for each path."""
        own: dict[int, float] = defaultdict(float)
        for container, text, linked in self.blocks:
            score = float(len(text) - 2 * linked)
            while container >= 0 and abs(score) >= 1:
                own[container] += score
                container, score = self.parents[container], score / 2
        best: dict[str, float] = {}
        for container, score in own.items():
            if score > 0:
                best[self.paths[container]] = max(score, best.get(self.paths[container], 0))
        return best

    def text(self, path: str | None) -> str:
        """The blocks below ``path``, or below the page's own best path if it has no such container."""
        scores = self.scores()
        if path not in scores:
            path = max(scores, key=lambda x: (scores[x], x), default="")
        whole = self._whole(path)
        inside = [c in whole for c in range(len(self.paths))]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        return "\n\n".join(text for container, text, _ in self.blocks if inside[container])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
            scores = Page(source.as_py() or "").scores()
            most = max(scores.values(), default=1)
            for path, score in scores.items():
                votes[host, path] += score / most
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in votes], pa.string()) for i in (0, 1)] + [pa.array(list(votes.values()), pa.float64())], ["host", "path", "votes"]
        )


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null page gives an empty
    text. Pages without a readable host vote together.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.coalesce(F.regexp_extract(F.lower(F.col(url_col)), HOST, 1), F.lit("")).alias("host"),
    )
    path = fresh_dir(spark, "host-paths")
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string, votes double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")).write.parquet(path)
    winners = spark.read.schema("host string, path string").parquet(path)

    @F.udf("string", useArrow=True)
    def main_text(source: str | None, winner: str | None) -> str:
        return Page(source or "").text(winner)

    # Saved, the winners' size is known, so Spark broadcasts them only if they are small.
    text = rows.join(winners, "host", "left").select("id", "url", main_text("html", "path").alias("text"))
    return text.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
