"""Which rows are kept from learning, so that results can be judged on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` divided by ``folds``; no for NULL."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
