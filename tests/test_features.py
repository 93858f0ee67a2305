"""Assembling, label dictionaries, categorical slots and PCA."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabula.operators import features


def test_assemble_keeps_order_and_rejects_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "c double, a double, b double")
    out = features.assemble_features(df, ["b", "c"]).select(features.as_array("features").alias("f"))
    assert out.first().f == [3.0, 1.0]
    bad = spark.createDataFrame([(None, 1.0)], "a double, b double")
    with pytest.raises(Exception):
        features.assemble_features(bad, ["a", "b"]).collect()


def test_index_labels_by_falling_count_ties_by_text(spark):
    df = spark.createDataFrame([(9,), (10,), (5,), (5,), (2,)], "q int")
    indexed, model = features.index_labels(df, "q", out="label")
    assert features.dictionary_labels(model) == ["5", "10", "2", "9"]
    assert {r.q: r.label for r in indexed.collect()} == {5: 0.0, 10: 1.0, 2: 2.0, 9: 3.0}


def test_index_labels_replaces_a_boolean_label_in_place(spark):
    df = spark.createDataFrame([(True,), (False,), (False,)], "label boolean")
    indexed, model = features.index_labels(df, "label", out="label")
    assert features.dictionary_labels(model) == ["false", "true"]
    assert indexed.columns == ["label"]
    assert sorted(r.label for r in indexed.collect()) == [0.0, 0.0, 1.0]


def test_decode_round_trip_and_out_of_range(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",)], "t string")
    indexed, model = features.index_labels(df, "t", out="idx")
    labels = features.dictionary_labels(model)
    decoded = features.decode_labels(indexed, labels, col="idx", out="back").collect()
    assert all(r.t == r.back for r in decoded)
    bad = spark.createDataFrame([(5.0,)], "idx double")
    with pytest.raises(Exception):
        features.decode_labels(bad, labels, col="idx", out="back").collect()


def test_categorical_slots_zero_first_then_ascending(spark):
    rows = [(-1.0, 7.0, 1.0), (0.0, 3.0, 2.0), (2.0, 5.0, 3.0), (2.0, 9.0, 4.0), (2.0, 9.0, 5.0)]
    df = spark.createDataFrame([(Vectors.dense(r),) for r in rows], ["features"])
    out, model = features.index_categoricals(df, "features", out="indexed", max_categories=4)
    maps = model.categoryMaps
    assert maps[0] == {0.0: 0, -1.0: 1, 2.0: 2}
    assert maps[1] == {3.0: 0, 5.0: 1, 7.0: 2, 9.0: 3}
    assert 2 not in maps
    got = [list(r.i) for r in out.select(features.as_array("indexed").alias("i")).collect()]
    assert got[0] == [1.0, 2.0, 1.0] and got[1] == [0.0, 0.0, 2.0]
    table = features.category_maps(spark, model, ["a", "b", "c"])
    assert table.where(F.col("slot") == 0).count() == 3


def test_pca_matches_numpy_leading_eigenvector(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) @ np.array([[3.0, 0.5, 0.0], [0.0, 1.0, 0.2], [0.0, 0.0, 0.3]]) + 5.0
    df = spark.createDataFrame([(Vectors.dense(r.tolist()),) for r in x], ["features"])
    projected, comps = features.project_pca(df, "features", k=1, out="pca")
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    lead = vecs[:, np.argmax(vals)]
    if lead[np.argmax(np.abs(lead))] < 0:
        lead = -lead
    assert np.allclose(comps[0], lead, atol=1e-8)
    got = np.array([r.pca[0] for r in projected.collect()])
    assert np.allclose(got, x @ lead, atol=1e-8)


def test_columns_with_blanks_travel_from_csv_to_features(spark, scratch):
    import os

    from tabula.sources import read_csv

    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "w.csv")
    with open(path, "w") as fh:
        fh.write("fixed acidity,pH,quality\n7.4,3.51,5\n7.8,3.2,6\n")
    df = read_csv(spark, path)
    out = features.assemble_features(df, ["fixed acidity", "pH"]).select(features.as_array("features").alias("f"))
    assert [r.f for r in out.collect()] == [[7.4, 3.51], [7.8, 3.2]]


def test_unseen_label_is_an_error(spark):
    train = spark.createDataFrame([("a",), ("b",)], "t string")
    _, model = features.index_labels(train, "t", out="idx")
    unseen = spark.createDataFrame([("c",)], "t string").withColumn("__t_text", F.col("t"))
    with pytest.raises(Exception):
        model.transform(unseen).collect()
