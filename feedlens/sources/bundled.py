"""The language lookup that ships with feedlens: ISO 639-1 codes and English names.

For callers without a lookup file. The list (``iso639_1.tsv``) holds the 184
two-letter codes of the public ISO 639-1 standard, one per line, with the
English name as the ISO 639-2 registry gives it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

LOOKUP_SCHEMA = "row_no BIGINT, code STRING, language STRING"


def bundled_pairs() -> list[tuple[str, str]]:
    text = resources.files("feedlens.sources").joinpath("iso639_1.tsv").read_text(encoding="utf-8")
    return [tuple(line.split("\t", 1)) for line in text.splitlines() if line]


def default_lookup(spark: SparkSession) -> DataFrame:
    """The bundled lookup as (row_no, code, language); small and fixed, so safe to broadcast."""
    rows = [(i + 1, code, name) for i, (code, name) in enumerate(bundled_pairs())]
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)
