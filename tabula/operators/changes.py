"""What changed between two deliveries of a keyed table, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that isn't the same in both tables of equal columns, each holding a key once.

    Returns the key, ``change`` (``added``, ``removed`` or ``changed``),
    ``changed_columns`` (in table order, NULL unless changed) and ``row``, the whole
    new row (NULL if removed).  NULL equals NULL, and NaN equals NaN.
    """
    sides = [df.select(F.col(key).alias("_key"), F.struct(*old.columns).alias(side)) for side, df in (("_old", old), ("row", new))]
    both = sides[0].join(sides[1], "_key", "full")
    differs = [F.when(~F.col("_old")[c].eqNullSafe(F.col("row")[c]), F.lit(c)) for c in old.columns]
    columns = F.array_compact(F.array(*differs))
    in_both = F.col("_old").isNotNull() & F.col("row").isNotNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return both.where(~in_both | (F.size(columns) > 0)).select(
        F.col("_key").alias(key), change.alias("change"), F.when(in_both, columns).alias("changed_columns"), "row"
    )


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new table, from the old one and what :func:`table_changes` found."""
    return old.join(changes, key, "left_anti").select(*old.columns).union(changes.where("row IS NOT NULL").select("row.*"))
