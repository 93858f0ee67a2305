"""Streaming scoring with a model fitted beforehand.

The model is loaded once, when the query is defined; scoring is a projection
inside each micro-batch.  Scores go to a Parquet file sink, whose commit log
makes output exactly-once: after a restart from the same checkpoint no row is
scored twice or lost, and readers of the output folder see only committed
batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.operators.cleaning import drop_missing
from tabula.operators.features import as_array, assemble_features
from tabula.streaming.current import feed


def score_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    model_path: str,
    required: Sequence[str],
    feature_cols: Sequence[str],
    keep: Sequence[str],
    output_path: str,
    checkpoint_path: str,
    model_class=RandomForestClassificationModel,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    wait: bool = True,
) -> DataFrame | StreamingQuery:
    """Score every row arriving under ``source`` that is complete in ``required``; append the scores.

    Output columns: ``keep``, ``probability`` (array of class probabilities)
    and ``prediction``.  By default it runs over everything available now and
    stops, and returns the output table as written.  With ``every`` (such as
    ``"1 minute"``) it keeps running, one micro-batch per interval; with
    ``wait=False`` the running query is returned instead of the table.
    """
    model = model_class.load(model_path)
    rows = drop_missing(feed(spark, source, schema, pattern, max_files_per_trigger), list(required))
    scored = model.transform(assemble_features(rows, feature_cols))
    out = scored.select(
        *keep, as_array("probability").alias("probability"), F.col("prediction")
    )
    writer = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start(output_path)
    if not wait:
        return query
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(output_path)
