"""Report every change of an entity's flag from a live feed, once each.

The stream keeps the last report of every entity as state, in its checkpoint.
Entities are dealt to ``BUCKETS`` groups, each with one state, so a micro-batch
costs that many calls however many entities report.  The stream appends changes through the exactly-once file sink: a stop and restart neither
repeats nor loses one.  Reports arrive in order; within a micro-batch they may
lie in any order, and copies of reports already seen change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabula.streaming.current import feed


#: Groups of entities that share a state.  A checkpoint is only good for the number it was made with.
BUCKETS = 256
REPORT = ["entity", "report", "at", "flag"]


def _packed(reports: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(reports, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _changes(_key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The reports of a group of entities, of one micro-batch, whose flag differs from the entity's report before.

    The state holds the last report of every entity of the group.
    """
    known = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    rows = pd.concat([*known, *(part[REPORT] for part in parts)], ignore_index=True)
    entity = pd.factorize(rows["entity"], use_na_sentinel=False)[0]
    order = np.lexsort([rows["report"], rows["at"], entity])  # of equal reports the known one comes first
    rows, entity, old = rows.iloc[order], entity[order], order < sum(map(len, known))
    at, report = rows["at"].to_numpy(), rows["report"].to_numpy()
    last = np.full(len(rows), -1)
    last[entity[old]] = np.flatnonzero(old)
    last = last[entity]
    seen = (last >= 0) & (at == at[last]) & (report == report[last])
    kept = old | ((np.arange(len(rows)) > last) & ~seen)
    rows, entity = rows[kept], entity[kept]
    flag, same = rows["flag"].to_numpy(), entity[1:] == entity[:-1]
    state.update((_packed(rows[np.append(~same, True)]),))
    yield rows[np.append(False, same & (flag[1:] != flag[:-1]))]


def watch_flag(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    entity: str,
    flag: str,
    report: str,
    arrival: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Process what has arrived since the last run with the same paths; return all changes so far.

    Reports are ordered by ``arrival``, then by the whole number ``report``.  One
    row per report whose ``flag`` differs from that of the entity's report before
    it: ``entity, report, arrival, flag``.  Reports without a flag are skipped, and
    the first report of an entity is no change.  A task holds the reports of one
    group of entities in one micro-batch, so ``max_files_per_trigger`` bounds its memory.
    """
    reports = feed(spark, source, schema, pattern, max_files_per_trigger).select(
        F.col(entity).alias("entity"), F.col(report).alias("report"), F.unix_micros(arrival).alias("at"), F.col(flag).alias("flag")
    )
    # entities that are NULL stay apart, as pandas would turn whole numbers beside them into fractions
    bucket = F.when(F.col("entity").isNull(), -1).otherwise(F.pmod(F.xxhash64("entity"), F.lit(BUCKETS)))
    changes = reports.where("flag IS NOT NULL").withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _changes,
        outputStructType=reports.schema,
        stateStructType="last binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    found = changes.select(
        F.col("entity").alias(entity), F.col("report").alias(report), F.timestamp_micros("at").alias(arrival), F.col("flag").alias(flag)
    )
    query = (
        found.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(output_path)
    )
    query.awaitTermination()
    return spark.read.schema(found.schema).parquet(output_path)
