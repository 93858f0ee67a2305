"""Setting aside rows a job cannot use, each with the reason.

Checks are evaluated in order as column expressions; a row's reason is the
first check it fails.  The passing rows and the quarantined rows come from
the same projection, so together they are exactly the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition is true, else NULL."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def quarantine(
    df: DataFrame, checks: Sequence[tuple[str, Column]], reason: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (passing rows unchanged, failing rows with ``reason``).

    ``checks`` lists (reason, failure condition) pairs in priority order.
    """
    tagged = df.withColumn(reason, first_failure(checks))
    passed = tagged.where(F.col(reason).isNull()).drop(reason)
    failed = tagged.where(F.col(reason).isNotNull())
    return passed, failed
