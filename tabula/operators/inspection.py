"""Fitted models as tables: coefficients, solver history, residuals, tree nodes.

Model-sized facts (a coefficient per feature, one objective value per
iteration, one row per tree node) are small and live on the driver already;
they are returned as DataFrames so they can be joined and stored.  Residuals
are per row and stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import fresh_dir


def linear_coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """One weight per feature on the original scale, then ``intercept``: (term, coefficient)."""
    coefs = model.coefficients.toArray()
    rows = [(str(n), float(w)) for n, w in zip(names, coefs)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_coefficients(
    spark: SparkSession, model, names: Sequence[str], center_weights: bool = False
) -> DataFrame:
    """Weights and intercept per class: (class_idx, term, coefficient).

    A binomial model has one set.  For a softmax model the intercepts are
    shifted to sum to zero over classes; with ``center_weights`` each
    feature's weights are shifted the same way, which leaves an unpenalised
    model's probabilities unchanged and makes its coefficients unique.
    """
    return class_coefficients(
        spark, model.coefficientMatrix.toArray(), model.interceptVector.toArray(), names, center_weights
    )


def class_coefficients(
    spark: SparkSession, matrix, intercepts, names: Sequence[str], center_weights: bool = False
) -> DataFrame:
    """``logistic_coefficients`` of a class-by-feature weight matrix and its intercepts."""
    k = matrix.shape[0]
    if k > 1:
        mean_i = sum(intercepts) / k
        intercepts = [b - mean_i for b in intercepts]
        if center_weights:
            matrix = matrix - matrix.mean(axis=0, keepdims=True)
    rows = []
    for c in range(k):
        for j, n in enumerate(names):
            rows.append((c, str(n), float(matrix[c, j])))
        rows.append((c, "intercept", float(intercepts[c])))
    return spark.createDataFrame(rows, "class_idx int, term string, coefficient double")


def training_history(spark: SparkSession, model) -> DataFrame:
    """Objective per solver step: (iteration, objective, total_iterations).

    There is one more entry than iterations (the starting point is entry 0);
    a fit solved directly reports 0 iterations and one entry.
    """
    summary = model.summary
    history = list(summary.objectiveHistory)
    total = int(summary.totalIterations)
    rows = [(i, float(v), total) for i, v in enumerate(history)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


def residuals(model, df: DataFrame, label: str = "label", out: str = "residual") -> DataFrame:
    """Score ``df`` and add ``out`` = label − prediction, keeping every input column."""
    scored = model.transform(df)
    return scored.withColumn(out, F.col(label).cast("double") - F.col("prediction"))


def tree_nodes(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """The stored node table of a fitted tree, written with the model under the shared folder.

    Columns follow Spark's saved form: id (preorder, root 0), prediction,
    impurity, impurityStats, rawCount, gain, leftChild, rightChild (−1 at
    leaves) and split (featureIndex, leftCategoriesOrThreshold, numCategories).
    """
    path = path or fresh_dir(spark, "tree-model")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data")


def tree_structure(
    spark: SparkSession,
    model,
    names: Sequence[str],
    labels: Sequence[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """The learned splits and node predictions as a node table.

    One row per node: node (0 = root), parent (NULL at the root), depth,
    feature (name; NULL at leaves), threshold (rows with feature ≤ threshold go
    left; NULL at leaves and for category splits), left_categories (the
    category values sent left by a category split), and prediction (the
    majority class of training rows at the node, decoded through ``labels``
    when given).  A tree has at most 2^(depth+1) − 1 nodes, so the node table
    is assembled on the driver.
    """
    nodes = tree_nodes(spark, model, path).collect()
    by_id = {r["id"]: r for r in nodes}
    parent: dict[int, int | None] = {}
    depth: dict[int, int] = {}
    root = 0
    parent[root], depth[root] = None, 0
    stack = [root]
    while stack:
        nid = stack.pop()
        r = by_id[nid]
        for child in (r["leftChild"], r["rightChild"]):
            if child is not None and child >= 0:
                parent[child] = nid
                depth[child] = depth[nid] + 1
                stack.append(child)
    rows = []
    for nid in sorted(depth):
        r = by_id[nid]
        internal = r["leftChild"] is not None and r["leftChild"] >= 0
        feature = threshold = cats = None
        if internal:
            split = r["split"]
            feature = names[split["featureIndex"]]
            values = [float(v) for v in split["leftCategoriesOrThreshold"]]
            if split["numCategories"] < 0:
                threshold = values[0]
            else:
                cats = values
        pred = float(r["prediction"])
        text = labels[int(pred)] if labels is not None else str(pred)
        rows.append((int(nid), parent[nid], depth[nid], feature, threshold, cats, text))
    return spark.createDataFrame(
        rows,
        "node int, parent int, depth int, feature string, threshold double, "
        "left_categories array<double>, prediction string",
    )
