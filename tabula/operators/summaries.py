"""Small mergeable summaries per month, from which any longer period is answered.

Distinct values are summarised by HyperLogLog sketches, distributions by KLL
sketches.  Both merge: a year comes from its months' sketches, not from their
rows.  A new month is appended to the stored table and changes no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Registers of a distinct count, as a power of two: a standard error of 0.8% at 14.
DISTINCT_BITS = 14
#: Size of a distribution's sketch: a rank error of about 0.7% at 400.
RANK_SIZE = 400


def utc_month(time: str) -> Column:
    """The first day of the month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def distinct_by_month(df: DataFrame, time: str, value: str) -> DataFrame:
    """``month, sketch``: the distinct non-NULL values of every month that has rows."""
    return df.groupBy(utc_month(time).alias("month")).agg(F.hll_sketch_agg(value, F.lit(DISTINCT_BITS)).alias("sketch"))


def distribution_by_month(df: DataFrame, time: str, value: str) -> DataFrame:
    """``month, n, sketch``: the double ``value`` of every month that has rows, without NULL and NaN."""
    known = F.nanvl(value, F.lit(None).cast("double"))
    return df.groupBy(utc_month(time).alias("month")).agg(
        F.count(known).alias("n"), F.kll_sketch_agg_double(known, F.lit(RANK_SIZE)).alias("sketch")
    )


def by_period(months: DataFrame, *merged: Column) -> DataFrame:
    """Merge a stored monthly table into months, years and the whole time.

    ``merged`` are aggregates over the months' columns.  Returns ``period``
    (``month``, ``year`` or ``all``), ``start`` and the aggregates.
    """
    periods = F.explode(F.array(
        F.struct(F.lit("month").alias("period"), F.col("month").alias("of")),
        F.struct(F.lit("year").alias("period"), F.trunc("month", "year").alias("of")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("of")),
    ))
    spread = months.select("*", periods.alias("_period"))
    grouped = spread.groupBy("_period").agg(F.min("month").alias("_first"), *merged)
    names = [c for c in grouped.columns if c not in ("_period", "_first")]
    return grouped.select("_period.period", F.coalesce("_period.of", "_first").alias("start"), *names)
