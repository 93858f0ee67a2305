"""Random train/test splits.

``randomSplit`` with a seed is only repeatable for the same partitioning of
the same input; a different file layout or executor count moves rows between
the parts.  A keyed split instead hashes each row's key with the seed, so a
row's part depends only on (key, seed, weights): rows sharing a key always
land together (no leakage of a revised record across parts), and the result
is the same under any partitioning.  It is a plain projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the split: the key hash is reduced to [0, BUCKETS).
BUCKETS = 10_000


def key_bucket(key: Column, seed: int) -> Column:
    """A number in [0, BUCKETS) from the first 32 bits of md5("<seed>:<key>")."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(BUCKETS))


def _cuts(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    acc, cuts = 0.0, []
    for w in weights:
        acc += w / total
        cuts.append(round(acc * BUCKETS, 6))
    cuts[-1] = float(BUCKETS)
    return cuts


def assign_part(df: DataFrame, weights: Sequence[float], seed: int, key: str, out: str = "part") -> DataFrame:
    """Add ``out`` = index of the part each row falls in, by its key's hash."""
    bucket = key_bucket(df[key], seed)
    cuts = _cuts(weights)
    expr = None
    for i, cut in enumerate(cuts[:-1]):
        expr = (F.when if expr is None else expr.when)(bucket < F.lit(cut), F.lit(i))
    last = F.lit(len(cuts) - 1)
    part = last if expr is None else expr.otherwise(last)
    return df.withColumn(out, part.cast("int"))


def split_rows(
    df: DataFrame, weights: Sequence[float], seed: int | None = None, key: str | None = None
) -> list[DataFrame]:
    """Disjoint, exhaustive split with approximate ``weights``.

    With ``key`` the split is keyed (repeatable under any partitioning); without
    it Spark's ``randomSplit`` is used.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    tagged = assign_part(df, weights, seed if seed is not None else 0, key, out="_part")
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(len(weights))]
