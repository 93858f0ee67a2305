"""Connected components of a graph given as pairs, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(least, "a").filter("b > a").select("b", F.least("a", "low").alias("low")).toDF("a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return down.join(least, "a").filter("b <> low").select("b", "low").union(least).toDF("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` but the smallest of its component.

    The component is named by its smallest node.  Each round is written to the
    shared folder; the number of rounds grows with the logarithm of the longest
    path.  Groups are only ever reduced to their minimum, never collected.
    """
    spark = edges.sparkSession
    state = None
    current = write_and_reload(edges.filter("a <> b").select("a", "b").distinct(), fresh_dir(spark, "components"))
    while True:
        current = write_and_reload(_small_star(_large_star(current)).distinct(), fresh_dir(spark, "components"))
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return current.toDF("node", "component")
        state = seen
