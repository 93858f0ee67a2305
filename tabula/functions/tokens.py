"""Splitting lines of text into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimited_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``, keeping empty and trailing fields.

    Fields are not trimmed; read them with ``F.get`` so a missing position is
    NULL rather than an error.
    """
    return F.split(_col(c), re.escape(sep), -1)


def whitespace_tokens(c: Column | str) -> Column:
    """The runs of non-blank characters in a line; blanks, tabs and CRs separate them.

    Leading and trailing white space gives no empty token, and an empty line
    gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(r"(\S+)"), 1)
