"""What was known about an entity before each of its events.

Features for a model must not use later knowledge.  ``prior_totals`` gives each
row aggregates over the strictly earlier rows of the same entity.  One entity
may hold a large share of all rows, so its history is cut into spans of time:
totals run over the spans first, then over the rows inside one span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload

# How to aggregate values, and how to join two partial results of which either may be NULL.
AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}
#: Length of one span of an entity's history.
SPAN_SECONDS = 3600


def first_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the least ``order``, all columns unchanged."""
    packed = F.struct(*[df[c] for c in df.columns])
    picked = df.groupBy(df[key]).agg(F.min_by(packed, df[order]).alias("_row"))
    return picked.select("_row.*")


def prior_totals(
    df: DataFrame,
    entity: str,
    time: str,
    totals: dict[str, tuple[str, Column]],
    span_seconds: int = SPAN_SECONDS,
) -> DataFrame:
    """Add aggregates over the rows of the same ``entity`` with a strictly earlier ``time``.

    ``totals`` maps each new column to ``(aggregate, value)``, the aggregate being
    ``sum``, ``min`` or ``max``.  Without earlier
    rows, or without values in them, the result is NULL.  Rows without an entity
    have no history.
    """
    micros = F.unix_micros(time)
    valued = df.withColumns(
        {"_at": micros, "_span": F.floor(micros / (span_seconds * 1_000_000))}
        | {f"_{name}": value for name, (_, value) in totals.items()}
    )
    rows = write_and_reload(valued, fresh_dir(df.sparkSession, "history"))

    def over(window, suffix: str) -> dict[str, Column]:
        return {f"_{n}_{suffix}": AGGREGATES[kind][0](F.col(f"_{n}")).over(window) for n, (kind, _) in totals.items()}

    spans = rows.groupBy(entity, "_span").agg(
        *[AGGREGATES[kind][0](F.col(f"_{n}")).alias(f"_{n}") for n, (kind, _) in totals.items()]
    )
    spans_before = Window.partitionBy(entity).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumns(over(spans_before, "spans")).drop(*[f"_{n}" for n in totals])
    before = Window.partitionBy(entity, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    both = rows.withColumns(over(before, "rows")).join(spans, [entity, "_span"], "left")
    known = F.col(entity).isNotNull()
    return both.select(
        *df.columns,
        *[
            F.when(known, AGGREGATES[kind][1](F.col(f"_{n}_spans"), F.col(f"_{n}_rows"))).alias(n)
            for n, (kind, _) in totals.items()
        ],
    )
