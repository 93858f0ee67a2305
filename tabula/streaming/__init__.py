"""Structured Streaming jobs: ingest into a current-version table, and scoring."""

from tabula.streaming.current import feed, ingest_current, read_current, rewrite_current
from tabula.streaming.scoring import score_stream

__all__ = ["feed", "ingest_current", "read_current", "rewrite_current", "score_stream"]
