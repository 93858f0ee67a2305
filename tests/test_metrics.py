"""Evaluation metrics against known answers and brute-force versions."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from tabula.operators import metrics

CONFUSION = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (2, 2), (1, 2)]
SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 1)]


def _scored(spark, rows):
    return spark.createDataFrame([(float(a), float(b)) for a, b in rows], "label double, prediction double")


def test_accuracy_f1_and_outcomes_known_answers(spark):
    df = _scored(spark, CONFUSION)
    acc = metrics.accuracy(df).first()
    assert acc.accuracy == 0.5 and acc.test_error == 0.5
    assert abs(metrics.weighted_f1(df).first().weighted_f1 - 0.489286) < 1e-6
    out = metrics.prediction_outcomes(df).first()
    assert (out.total, out.correct, out.wrong) == (8, 4, 4)
    assert (out.pred0_correct, out.pred0_wrong, out.pred1_wrong) == (2, 2, 1)
    assert out.ratio_wrong == 0.5 and out.ratio_correct == 0.5


def test_f1_matches_the_multiclass_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rng = random.Random(1)
    rows = [(rng.randrange(4), rng.randrange(5)) for _ in range(500)]
    df = _scored(spark, rows)
    ours = metrics.weighted_f1(df).first().weighted_f1
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert abs(ours - theirs) < 1e-12


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    assert metrics.weighted_f1(df).first().weighted_f1 is None
    out = metrics.prediction_outcomes(df).first()
    assert out.total == 0 and out.ratio_wrong is None
    reg = metrics.regression_metrics(df).first()
    assert reg.n == 0 and reg.rmse is None and reg.r2 is None


def test_roc_and_pr_known_answers(spark):
    df = spark.createDataFrame([(float(s), float(y)) for s, y in SCORES], "score double, label double")
    assert abs(metrics.roc_auc(df).first().auc_roc - 0.583333) < 1e-6
    assert abs(metrics.pr_auc(df).first().auc_pr - 0.794444) < 1e-6
    ties = spark.createDataFrame([(0.9, 0.0), (0.9, 1.0), (0.1, 0.0)], "score double, label double")
    assert abs(metrics.pr_auc(ties).first().auc_pr - 0.5) < 1e-12
    only_neg = spark.createDataFrame([(0.5, 0.0)], "score double, label double")
    assert metrics.roc_auc(only_neg).first().auc_roc is None
    assert metrics.pr_auc(only_neg).first().auc_pr is None


def _brute_roc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(9)
    rows = [(round(rng.random(), 1), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame([(float(s), float(y)) for s, y in rows], "score double, label double")
    assert abs(metrics.roc_auc(df).first().auc_roc - _brute_roc(rows)) < 1e-12
    shifted = df.withColumn("score", F.exp(F.col("score") * 3))
    assert abs(metrics.roc_auc(shifted).first().auc_roc - _brute_roc(rows)) < 1e-12
    binned = metrics.roc_auc(df, num_bins=5).first().auc_roc
    assert abs(binned - _brute_roc(rows)) < 0.05


def test_one_vs_rest(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense([0.7, 0.2, 0.1]), 0.0), (Vectors.dense([0.2, 0.5, 0.3]), 1.0),
            (Vectors.dense([0.1, 0.3, 0.6]), 1.0), (Vectors.dense([0.3, 0.3, 0.4]), 0.0)]
    df = spark.createDataFrame(rows, ["probability", "label"])
    out = {r.class_idx: r for r in metrics.one_vs_rest_auc(df, [(0, "a"), (1, "b"), (2, "c")]).collect()}
    assert out[0].n_pos == 2 and out[0].auc_roc == 1.0
    assert out[2].n_pos == 0 and out[2].auc_roc is None


def test_regression_metrics_and_describe(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    m = metrics.regression_metrics(df).first()
    assert abs(m.rmse - math.sqrt((0.25 + 0 + 1) / 3)) < 1e-12
    assert abs(m.r2 - (1 - 1.25 / 2.0)) < 1e-12
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert metrics.regression_metrics(const).first().r2 is None
    data = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, 3), (5.0, None)], "x double, q int")
    out = {r.name: r for r in metrics.describe_columns(data, ["x", "q"]).collect()}
    assert out["x"].n == 2 and out["x"].mean == 3.0 and abs(out["x"].stddev - math.sqrt(8)) < 1e-12
    assert out["q"].n == 3 and out["q"].min == 1.0 and out["q"].max == 3.0


def test_count_rows_in_one_pass(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "label boolean")
    out = metrics.count_rows(df, {"yes": F.col("label"), "no": ~F.col("label")}).first()
    assert (out.total, out.yes, out.no) == (4, 2, 1)
