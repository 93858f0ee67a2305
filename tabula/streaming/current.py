"""Streaming ingest of a keyed feed whose latest row per key counts.

Each micro-batch is reduced to its latest row per key and appended under
``stream=<id>/batch_id=<n>`` of the table's folder.  The stream's id comes from
its checkpoint, where batch ids count from 0, so a new checkpoint never writes
among the batches of an old one.  The current table is the latest row per key
over all that was appended.  "Latest wins" does not depend on order or repeats:

* a batch replayed after a failure (Spark re-runs the last uncommitted batch
  on restart) appends identical rows, which collapse on read, so nothing is
  counted twice and nothing is deleted;
* a revision that arrives after the original, or a row that arrives weeks
  late, still wins if its ``order`` value is newer; an older revision never
  replaces a newer one.  No watermark is used, so no time bound drops rows.

Where the table is read often, a scheduled job writes it anew with
:func:`rewrite_current`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabula.operators.versions import latest_versions, write_current

BATCH_COLUMN = "batch_id"
STREAM_COLUMN = "stream"


def feed(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files under ``source``.

    ``source`` may be a single file or a folder that receives new files; files
    in sub-folders are found too.  ``pattern`` keeps only file names matching
    a glob such as ``feed-*.parquet``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_current(
    spark: SparkSession, table_path: str, key: str, order: str, schema: T.StructType | None = None
) -> DataFrame:
    """The current table: one row per key, the greatest ``order``.

    Before any batch has arrived the table is empty (``schema`` gives its columns).
    """
    try:
        appended = spark.read.parquet(table_path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return latest_versions(appended.drop(STREAM_COLUMN, BATCH_COLUMN), key, order)


def rewrite_current(spark: SparkSession, table_path: str, out_path: str, key: str, order: str) -> DataFrame:
    """Write the current table to the new folder ``out_path``, one row per key; it may run beside the stream."""
    return write_current(spark.read.parquet(table_path).drop(STREAM_COLUMN, BATCH_COLUMN), out_path, key, order)


def ingest_current(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_path: str,
    checkpoint_path: str,
    key: str,
    order: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    wait: bool = True,
):
    """Run the ingest stream.

    By default it processes everything available now and stops; run it again
    with the same ``checkpoint_path`` to pick up new files.  With ``every``
    (such as ``"1 minute"``) it keeps running, one micro-batch per interval;
    pass ``wait=False`` to get the running query back.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.read.json(f"{checkpoint_path}/metadata").first()["id"]
        latest_versions(batch, key, order).write.mode("append").parquet(
            f"{table_path}/{STREAM_COLUMN}={stream}/{BATCH_COLUMN}={batch_id}"
        )

    writer = (
        feed(spark, source, schema, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query
