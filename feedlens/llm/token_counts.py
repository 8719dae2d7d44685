"""Token counts of whole texts under a byte-level BPE vocabulary.

A text is first split into pre-tokens (a word with its space, a number, a run
of signs), and merges never cross them. A vocabulary string that encodes alone
as one token therefore counts as one wherever it is a whole pre-token. Which
strings these are is proved once per task by encoding each of them with the
tokenizer itself. Other pre-tokens go through the merges, once per spelling
and task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.words import bound_batches

LAST_SHARED = 0x52F


def _class(name: str) -> str:
    """The characters of one Unicode class up to U+052F, for a pattern of the standard library."""
    return "".join(re.escape(chr(c)) for c in range(LAST_SHARED + 1) if regex.match(name, chr(c)))


LETTERS, NUMBERS, BLANKS = _class(r"\p{L}"), _class(r"\p{N}"), _class(r"\s")
# How byte-level BPE splits text into pre-tokens. Up to U+052F these classes
# and the tokenizer's agree on every character; above, their Unicode versions
# differ, so the tokenizer splits such texts itself.
PRE_TOKEN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)
OTHER_SCRIPTS = re.compile(f"[{chr(LAST_SHARED + 1)}-\U0010ffff]")
CACHE_SIZE = 1 << 20


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte: itself where printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens with one tokenizer: byte-level, its own split, no normaliser."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.normalizer is not None or "ByteLevel" not in type(self.tokenizer.pre_tokenizer).__name__:
            raise ValueError("token counts need a byte-level tokenizer without a normaliser")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(x.single_word or x.lstrip or x.rstrip for x in added):
            raise ValueError("added tokens that absorb white space or need word edges aren't supported")
        names = sorted((x.content for x in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.letters = byte_letters()
        self.counts = self._whole_tokens({x.content for x in added})
        self.whole = len(self.counts)

    def _whole_tokens(self, special: set[str]) -> dict[str, int]:
        """Vocabulary strings that are valid text and encode alone as one token."""
        of_letter = {c: b for b, c in self.letters.items()}
        texts = []
        for token in self.tokenizer.get_vocab():
            if token not in special:
                try:
                    texts.append(bytes(of_letter[c] for c in token).decode())
                except UnicodeDecodeError:
                    continue
        encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return {text: 1 for text, tokens in zip(texts, encoded) if len(tokens.ids) == 1}

    def _pieces(self, text: str) -> list[str]:
        if not OTHER_SCRIPTS.search(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _count_part(self, text: str) -> int:
        pieces, counts = self._pieces(text), self.counts
        try:
            return sum(map(counts.__getitem__, pieces))
        except KeyError:
            pass
        if len(counts) > self.whole + CACHE_SIZE:
            counts = self.counts = dict(islice(counts.items(), self.whole))
        for piece in pieces:
            if piece not in counts:
                counts[piece] = self._merged(piece)
        return sum(map(counts.__getitem__, pieces))

    def _merged(self, piece: str) -> int:
        return len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))

    def count(self, text: str) -> int:
        if self.special is None:
            return self._count_part(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_part, parts))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row's whole text.

    ``tokenizer_path`` names the vocabulary's .json file, read where the job
    is started. Special strings inside a text count as the one token they
    stand for; none is added around it. A null text is empty and has 0 tokens.
    Ids are returned as they are, null and repeated ones included.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
