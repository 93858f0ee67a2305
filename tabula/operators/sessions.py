"""Group each entity's events into sessions that end after a silence.

Events of one entity in the same clock cell, no wider than the silence, always
share a session.  So events are first counted by cell, which is combined in every
task before anything is shuffled, and only the cells are put in order.  However
many events an entity has, its cells are bounded by the time they span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes of silence that end a session; a divisor of 60.
SILENCE_MINUTES = 30


def sessions(events: DataFrame, entity: str, time: str, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row per session: ``entity, session_start, session_end, events``.

    A session begins with an entity's first event and after more than ``minutes``
    without one; exactly ``minutes`` continue it.  Rows with a NULL entity or time
    are left out.  Repeated rows count each time.
    """
    cell = [F.to_date(time).alias("day"), F.hour(time).alias("hour"), F.floor(F.minute(time) / minutes).alias("part")]
    known = events.where(F.col(entity).isNotNull() & F.col(time).isNotNull()).select(F.col(entity), F.col(time).alias("at"), *cell)
    cells = known.groupBy(entity, "day", "hour", "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy(entity).orderBy("first")
    begins = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL '{minutes}' MINUTE")
    numbered = cells.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(entity, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events")
    ).drop("session")
