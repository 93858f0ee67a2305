"""Count events per hour from a live feed, and set aside those that arrive too late.

An event is late if it arrives more than ``TOLERANCE`` after it happened.  Two
streams read the feed, each with its own checkpoint and exactly-once file sink:

* late events go to a table of their own, with all their columns;
* of the others each key is written once an hour.  The stream remembers the keys
  it has seen, and forgets an hour's once the watermark has passed the moment up
  to which an event of that hour could still be on time.

The counts are read from both tables, so they include the latest hours, which no
watermark has closed yet.  The feed is read in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.streaming.current import feed

HOUR = 3600
#: Seconds after an event up to which its report is on time.
TOLERANCE = 2 * 24 * HOUR


def hour_of(time: Column | str) -> Column:
    """The start of the hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / HOUR) * HOUR)


def arrived_late(event: str, arrival: str, tolerance: int = TOLERANCE) -> Column:
    """Whether a row arrived more than ``tolerance`` seconds after its event, to the microsecond."""
    return F.unix_micros(arrival) - F.unix_micros(event) > tolerance * 1_000_000


def split_hourly(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    key: str,
    event: str,
    arrival: str,
    output_path: str,
    checkpoint_path: str,
    tolerance: int = TOLERANCE,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process what has arrived under ``source`` since the last run with the same paths.

    Returns both tables as they then stand: the keys that were on time, as
    ``hour`` and ``key``, and the late rows.
    """
    rows = feed(spark, source, schema, pattern, max_files_per_trigger)
    late = arrived_late(event, arrival, tolerance)
    # reports of events yet to come must not push the watermark ahead of the arrivals
    reached = F.least(hour_of(event), hour_of(arrival))
    on_time = (
        rows.where(~late)
        .select(hour_of(event).alias("hour"), key, reached.alias("reached"))
        .withWatermark("reached", f"{tolerance + HOUR} seconds")
        .dropDuplicates(["hour", key, "reached"])
        .select("hour", key)
    )
    tables = []
    for name, found in (("on_time", on_time), ("late", rows.where(late))):
        query = (
            found.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_path}/{name}")
            .trigger(availableNow=True)
            .start(f"{output_path}/{name}")
        )
        query.awaitTermination()
        tables.append(spark.read.schema(found.schema).parquet(f"{output_path}/{name}"))
    return tables[0], tables[1]


def hourly_counts(on_time: DataFrame, late: DataFrame, key: str, event: str) -> DataFrame:
    """``hour, on_time, late`` for every hour with rows: distinct keys on time, and late rows."""
    both = on_time.select("hour", key, F.lit(False).alias("late")).union(
        late.select(hour_of(event), F.lit(None).cast(on_time.schema[key].dataType), F.lit(True))
    )
    return both.groupBy("hour").agg(F.count_distinct(key).alias("on_time"), F.count_if("late").alias("late"))
