"""Keeping, publishing and previewing tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cache_table(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` materialised across actions; rows are unchanged.

    Blocks that do not fit in memory spill to local disk, and blocks lost with
    an executor are recomputed from the plan.  Pair with ``unpersist`` or use
    ``cached``.
    """
    return df.persist(level)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Context manager: the table is cached inside the block and released after it."""
    kept = cache_table(df, level)
    try:
        yield kept
    finally:
        kept.unpersist()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under an application-wide name and return it read back.

    SQL from any session of the application reads it as ``global_temp.<name>``.
    Publishing again under the same name replaces the earlier view.
    """
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return df.sparkSession.table(f"{db}.{name}")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the rows with the smallest keys.

    An ordered preview plans as a distributed top-k (each task keeps its own
    ``n`` best rows), so it never sorts the whole table.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
