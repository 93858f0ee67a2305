"""Boolean flags as numbers or text, and exact value replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_int(c: Column | str) -> Column:
    """true → 1, false → 0, NULL stays NULL."""
    return _col(c).cast("int")


def flag_to_text(c: Column | str) -> Column:
    """true → ``'true'``, false → ``'false'``, NULL stays NULL."""
    return F.lower(_col(c).cast("string"))


def replace_exact(c: Column | str, old, new) -> Column:
    """Replace one exact value and pass every other value through."""
    c = _col(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)
