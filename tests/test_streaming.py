"""Streaming ingest and scoring survive restarts without loss or double counting."""

from __future__ import annotations

import math
import os

from pyspark.ml.classification import RandomForestClassificationModel

from tabula import catalog
from tabula.plans import neo
from tabula.streaming import ingest_current, read_current, score_stream


def _split_feed(spark, data_dir, target, pieces):
    """The feed as several Parquet files in arrival order, one folder per piece."""
    feed = catalog.load(spark, data_dir, "neo_approaches")
    ordered = feed.orderBy("ingested_at", "approach_id").collect()
    size = len(ordered) // pieces + 1
    folders = []
    for i in range(pieces):
        chunk = ordered[i * size : (i + 1) * size]
        folder = os.path.join(target, f"piece{i}")
        spark.createDataFrame(chunk, catalog.NEO_APPROACHES).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return feed, folders


def _rows(df):
    """Rows as sortable tuples, NaN made comparable."""
    return sorted(
        tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()
    )


def _publish(folder, source_dir, i):
    """Make one piece's data file appear in the stream's source folder."""
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(source_dir, f"feed-{i:03d}.parquet"))


def test_a_new_checkpoint_loses_nothing(spark, scratch):
    source, table = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    feed = lambda rows: spark.createDataFrame(rows, "k int, at int").coalesce(1).write.mode("append").parquet(source)
    schema = spark.createDataFrame([], "k int, at int").schema
    for k in range(4):
        feed([(k, k)])
    ingest = lambda checkpoint: ingest_current(
        spark, source, schema, table, os.path.join(scratch, checkpoint), "k", "at", max_files_per_trigger=1
    )
    ingest("first")
    source = os.path.join(scratch, "later")
    feed([(9, 1), (0, 7)])
    ingest("second")
    assert _rows(read_current(spark, table, "k", "at")) == [(0, 7), (1, 1), (2, 2), (3, 3), (9, 1)]


def test_stream_scores_match_batch_scores_once_each(spark, tiny, scratch):
    model, rows = neo.fit_scoring_forest(spark, tiny)
    model_path = os.path.join(scratch, "model")
    model.write().save(model_path)
    _, folders = _split_feed(spark, tiny, os.path.join(scratch, "pieces"), 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out, checkpoint = os.path.join(scratch, "scores"), os.path.join(scratch, "ck")
    for i, folder in enumerate(folders):
        _publish(folder, source, i)
        scores = score_stream(
            spark, source, catalog.NEO_APPROACHES, model_path,
            required=["label", *neo.FOREST_FEATURES], feature_cols=neo.FOREST_FEATURES,
            keep=["approach_id", "ingested_at"], output_path=out, checkpoint_path=checkpoint,
            model_class=RandomForestClassificationModel, pattern="feed-*.parquet",
        )
    streamed = sorted((r.approach_id, r.ingested_at, tuple(r.probability), r.prediction) for r in scores.collect())
    batch = model.transform(rows).select("approach_id", "ingested_at", "probability", "prediction").collect()
    expected = sorted((r.approach_id, r.ingested_at, tuple(r.probability.toArray().tolist()), r.prediction) for r in batch)
    assert len(streamed) == len(expected)
    assert streamed == expected


def test_empty_table_reads_as_empty(spark, scratch):
    empty = read_current(spark, os.path.join(scratch, "none"), "approach_id", "ingested_at", catalog.NEO_APPROACHES)
    assert empty.count() == 0 and empty.schema == catalog.NEO_APPROACHES
