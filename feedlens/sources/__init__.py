"""Readers for feeds and lookups: Parquet tables, raw text dumps and tab-separated lookups."""

from feedlens.sources.tables import read_table, feed_lines, live_lines, language_names, documents
from feedlens.sources.text import read_dump_lines, read_lookup_tsv
from feedlens.sources.bundled import default_lookup

__all__ = [
    "read_table", "feed_lines", "live_lines", "language_names", "documents",
    "read_dump_lines", "read_lookup_tsv", "default_lookup",
]
