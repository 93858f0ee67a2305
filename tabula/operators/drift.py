"""How far the distribution of a column has moved from a baseline.

The measure is the Kolmogorov-Smirnov distance: the greatest difference, over
all numbers x, between two shares of values at or below x.  It is exact.  Rows
are first counted per distinct value, so a frequent value is one row per task.
Quantiles of the baseline then cut the number line into ranges, and running
totals are taken inside each range and shifted by the totals of the ranges
below it, so no task sorts a whole column.  The quantiles only divide the work:
any cuts give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload

#: Ranges that one column's values are dealt out to.
RANGES = 256


def _range_of(cuts: dict[str, list[float]]):
    """The number of cuts at or below ``value``, cuts chosen by ``feature``."""
    found = F.lit(0)
    for name, bounds in cuts.items():
        below = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda c: c <= F.col("value"))) if bounds else F.lit(0)
        found = F.when(F.col("feature") == name, below).otherwise(found)
    return found


def distribution_drift(
    df: DataFrame, cols: Sequence[str], period: str, ranges: int = RANGES
) -> DataFrame:
    """Compare each period's values of ``cols`` with the baseline's.

    Rows whose ``period`` is NULL are the baseline.  One row per period and
    column: (period, feature, n, missing, ks).  NULL and NaN are missing; ``ks``
    is NULL if the period or the baseline has no value.
    """
    spark = df.sparkSession
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]))
    long = df.select(F.col(period).alias("period"), named.alias("v")).select("period", "v.*")
    long = long.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    counts = write_and_reload(
        long.groupBy("feature", "period", "value").agg(F.count(F.lit(1)).alias("n")), fresh_dir(spark, "drift")
    )

    present = counts.where(F.col("value").isNotNull())
    steps = [i / ranges for i in range(1, ranges)]
    baseline = present.where(F.col("period").isNull()).groupBy("feature")
    cuts = {r.feature: sorted(set(r.cuts or [])) for r in baseline.agg(F.percentile_approx("value", steps).alias("cuts")).collect()}
    ranged = present.withColumn("range", _range_of(cuts))

    # Totals of the ranges below, for the baseline and for each period.
    totals = ranged.groupBy("feature", "range", "period").agg(F.sum("n").alias("in_range"))
    base_n = F.when(F.col("period").isNull(), F.col("in_range"))
    below = (Window.unboundedPreceding, -1)
    starts = totals.select(
        "feature", "range", "period",
        F.coalesce(F.sum(base_n).over(Window.partitionBy("feature").orderBy("range").rangeBetween(*below)), F.lit(0)).alias("base_start"),
        F.sum(base_n).over(Window.partitionBy("feature")).alias("base_total"),
        F.coalesce(F.sum("in_range").over(Window.partitionBy("feature", "period").orderBy("range").rowsBetween(*below)), F.lit(0)).alias("own_start"),
    )

    # Running totals inside a range; the default frame takes in all rows of an equal value.
    is_base = F.when(F.col("period").isNull(), F.col("n")).otherwise(0)
    in_range = Window.partitionBy("feature", "range").orderBy("value")
    own = Window.partitionBy("feature", "range", "period").orderBy("value")
    running = ranged.select(
        "*",
        F.sum(is_base).over(in_range).alias("base_upto"),
        F.sum(is_base).over(Window.partitionBy("feature", "range", "value")).alias("base_here"),
        F.sum("n").over(own).alias("own_upto"),
    ).where(F.col("period").isNotNull())

    sizes = counts.where(F.col("period").isNotNull()).groupBy("feature", "period").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
    )
    # Between two values of a period only the baseline's share grows, so the greatest
    # difference lies at one of the period's values or just below one.
    own_share = (F.col("own_start") + F.col("own_upto")) / F.col("present")
    own_below = (F.col("own_start") + F.col("own_upto") - F.col("n")) / F.col("present")
    base_share = (F.col("base_start") + F.col("base_upto")) / F.col("base_total")
    base_below = (F.col("base_start") + F.col("base_upto") - F.col("base_here")) / F.col("base_total")
    distances = (
        running.join(starts, ["feature", "range", "period"])
        .join(sizes, ["feature", "period"])
        .groupBy("feature", "period")
        .agg(F.max(F.greatest(F.abs(own_share - base_share), F.abs(own_below - base_below))).alias("ks"))
    )
    return sizes.join(distances, ["feature", "period"], "left").select(
        "period", "feature", F.col("present").alias("n"), "missing", "ks"
    )
