"""Fitting, scoring and inspecting models, checked against closed forms and laws."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabula.operators import features, inspection, metrics, models


def _xy(spark, rows, names=("x",)):
    df = spark.createDataFrame([(*r[:-1], float(r[-1])) for r in rows], [*names, "label"])
    return features.assemble_features(df, list(names))


def test_least_squares_known_answer(spark):
    df = _xy(spark, [(0.0, 1), (1.0, 3), (2.0, 2), (3.0, 6)])
    model = models.fit_linear(df, reg=0.0)
    coefs = {r.term: r.coefficient for r in inspection.linear_coefficients(spark, model, ["x"]).collect()}
    assert abs(coefs["x"] - 1.4) < 1e-9 and abs(coefs["intercept"] - 0.9) < 1e-9
    res = inspection.residuals(model, df).orderBy("x").collect()
    assert np.allclose([r.residual for r in res], [0.1, 0.7, -1.7, 0.9], atol=1e-9)
    m = metrics.regression_metrics(models.score_regression(model, df)).first()
    assert m.n == 4 and abs(m.rmse - 1.024695) < 1e-6 and abs(m.r2 - 0.7) < 1e-9


def test_elastic_net_meets_its_optimality_conditions(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 3)) * [1.0, 3.0, 0.5] + [2.0, -1.0, 0.0]
    y = 0.8 * x[:, 0] - 0.05 * x[:, 1] + 0.0 * x[:, 2] + rng.normal(scale=0.7, size=600)
    df = _xy(spark, [(*r, t) for r, t in zip(x.tolist(), y.tolist())], names=("a", "b", "c"))
    lam, alpha = 0.1, 0.5
    model = models.fit_linear(df, max_iter=1000, reg=lam, l1_ratio=alpha, tol=1e-12)
    beta = model.coefficients.toArray()
    sx, sy = x.std(axis=0), y.std()
    xs = (x - x.mean(axis=0)) / sx
    ys = (y - y.mean()) / sy
    w = beta * sx / sy
    grad = xs.T @ (xs @ w - ys) / len(y) + (lam / sy) * (1 - alpha) * w
    l1 = (lam / sy) * alpha
    for j in range(3):
        if abs(w[j]) > 1e-12:
            assert abs(grad[j] + l1 * np.sign(w[j])) < 1e-6
        else:
            assert abs(grad[j]) <= l1 + 1e-6
    assert abs(model.intercept - (y.mean() - beta @ x.mean(axis=0))) < 1e-8


def test_training_history_laws(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = x @ [1.0, -2.0] + rng.normal(size=300)
    df = _xy(spark, [(*r, t) for r, t in zip(x.tolist(), y.tolist())], names=("a", "b"))
    hist = inspection.training_history(spark, models.fit_linear(df, max_iter=10, reg=0.3, l1_ratio=0.8)).orderBy("iteration").collect()
    total = hist[0].total_iterations
    assert len(hist) == total + 1 and total <= 10
    objs = [r.objective for r in hist]
    assert all(b <= a + 1e-12 for a, b in zip(objs, objs[1:]))
    direct = inspection.training_history(spark, models.fit_linear(df, reg=0.0)).collect()
    assert len(direct) == 1 and direct[0].total_iterations == 0


def test_logistic_saturated_model_reproduces_group_shares(spark):
    rows = [(0.0, 0)] * 30 + [(0.0, 1)] * 10 + [(1.0, 1)] * 24 + [(1.0, 2)] * 8 + [(1.0, 0)] * 8 + [(0.0, 2)] * 20
    df = _xy(spark, rows)
    model = models.fit_logistic(df, max_iter=500, tol=1e-12, family="multinomial")
    scored = models.score_classification(model, df)
    probs = {r.x: r.probabilities for r in scored.select("x", "probabilities").distinct().collect()}
    assert np.allclose(probs[0.0], [0.5, 1 / 6, 1 / 3], atol=1e-6)
    assert np.allclose(probs[1.0], [0.2, 0.6, 0.2], atol=1e-6)
    for r in scored.collect():
        assert abs(sum(r.probabilities) - 1.0) < 1e-9
        assert r.prediction == float(np.argmax(r.probabilities))
    coefs = inspection.logistic_coefficients(spark, model, ["x"], center_weights=True)
    per_term = coefs.groupBy("term").agg(F.sum("coefficient").alias("s")).collect()
    assert all(abs(r.s) < 1e-9 for r in per_term)


def test_strong_penalty_zeroes_weights_and_keeps_log_shares(spark):
    rows = [(float(i % 5), i % 3) for i in range(300)]
    df = _xy(spark, rows)
    model = models.fit_logistic(df, max_iter=200, reg=5.0, l1_ratio=1.0, tol=1e-10, family="multinomial")
    assert np.allclose(model.coefficientMatrix.toArray(), 0.0)
    b = model.interceptVector.toArray()
    shares = np.log(np.array([100, 100, 100]) / 300)
    assert np.allclose(b, shares - shares.mean(), atol=1e-6)


def test_tree_structure_laws_and_stump_threshold(spark):
    rows = [(float(v), 1 if v > 4 else 0) for v in range(1, 10) for _ in range(5)]
    df = _xy(spark, rows)
    stump = models.fit_tree(df, max_depth=1)
    nodes = inspection.tree_structure(spark, stump, ["x"], labels=["zero", "one"]).collect()
    root = [n for n in nodes if n.node == 0][0]
    assert root.feature == "x" and abs(root.threshold - 4.5) < 1e-9 and root.parent is None
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    y = ((x[:, 0] > 0.2) ^ (x[:, 1] < -0.5)).astype(int)
    deep = _xy(spark, [(*r, t) for r, t in zip(x.tolist(), y.tolist())], names=("a", "b", "c"))
    tree = models.fit_tree(deep, max_depth=3)
    table = inspection.tree_structure(spark, tree, ["a", "b", "c"]).collect()
    by_id = {n.node: n for n in table}
    for n in table:
        assert n.depth <= 3
        children = [c for c in table if c.parent == n.node]
        assert len(children) in (0, 2)
        assert (len(children) == 2) == (n.feature is not None)
        for c in children:
            assert c.depth == n.depth + 1
    assert by_id[0].depth == 0


def test_forest_beats_the_majority_class(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] > 1.0).astype(int)
    df = _xy(spark, [(*r, t) for r, t in zip(x.tolist(), y.tolist())], names=("a", "b", "c", "d"))
    model = models.fit_forest(df, num_trees=10, max_depth=4, seed=5043)
    scored = models.score_classification(model, df)
    acc = metrics.accuracy(scored).first().accuracy
    assert acc > max(y.mean(), 1 - y.mean()) + 0.05
    row = scored.first()
    assert abs(sum(row.raw_scores) - 10.0) < 1e-9 and abs(sum(row.probabilities) - 1.0) < 1e-9


def test_vectors_survive_sparse_input(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(3, [0], [1.0]), 1.0), (Vectors.dense([0.0, 1.0, 0.0]), 0.0)] * 20, ["features", "label"]
    )
    model = models.fit_logistic(df, max_iter=50)
    assert models.score_classification(model, df).count() == 40


def test_coded_regression_report_drops_rows_a_cast_empties(spark):
    from tabula.plans.workflows import coded_regression_report

    rows = [("a", "1.5", float(i), str(2 * i + (1 if i % 2 else 0))) for i in range(40)]
    rows += [("b", "NA", 3.0, "7"), ("zz", "2.0", 4.0, "9"), ("a", "oops", 5.0, "11"), ("a", "1.0", 6.0, "NA")]
    df = spark.createDataFrame(rows, "cat string, w string, x double, y string")
    result = coded_regression_report(
        df, ["cat", "w", "x"], "y", codes={"cat": {"a": 1, "b": 2}}, casts={"w": "double", "y": "double"},
        max_iter=50, reg=0.0, l1_ratio=0.0,
    )
    assert result["metrics"].first().n == 40


def test_constant_feature_gets_zero_weight(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=200)
    rows = [(float(v), 3.0, float(2 * v + rng.normal())) for v in x]
    df = _xy(spark, rows, names=("x", "const"))
    model = models.fit_linear(df, max_iter=100, reg=0.01, l1_ratio=0.01, tol=1e-12)
    coefs = {r.term: r.coefficient for r in inspection.linear_coefficients(spark, model, ["x", "const"]).collect()}
    assert coefs["const"] == 0.0 and abs(coefs["x"] - 2.0) < 0.2


def test_forest_does_not_depend_on_the_inputs_partitions(spark):
    draw = np.random.default_rng(1)
    rows = [(Vectors.dense(draw.random(2)), float(draw.random() < 0.4)) for _ in range(400)]
    forests = [
        models.fit_forest(spark.createDataFrame(data, ["features", "label"]).repartition(n), num_trees=4, max_depth=3)
        for n, data in ((1, rows), (7, rows[::-1]))
    ]
    assert forests[0].toDebugString.split("\n")[1:] == forests[1].toDebugString.split("\n")[1:]
