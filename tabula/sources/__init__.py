"""Sources and sinks: CSV, text lines, line parsers, cached and published tables."""

from tabula.sources.csv import infer_schema, ingest_csv, ingest_numbers, read_csv, schema_table
from tabula.sources.lines import parse_delimited, parse_whitespace, read_lines, reject_tokens
from tabula.sources.views import cache_table, cached, preview, publish_view

__all__ = [
    "read_csv",
    "infer_schema",
    "schema_table",
    "ingest_csv",
    "ingest_numbers",
    "read_lines",
    "reject_tokens",
    "parse_delimited",
    "parse_whitespace",
    "cache_table",
    "cached",
    "publish_view",
    "preview",
]
