"""Training and scoring with ``pyspark.ml``.

* Linear regression with an elastic-net penalty.  With up to 4,096 features
  Spark's ``auto`` solver aggregates XᵀX and Xᵀy in one pass over the rows and
  solves on the driver (a quasi-Newton solver on those statistics when there
  is an L1 term), so iterations cost no further passes over the data.
* Logistic regression, binomial or multinomial, optionally penalised.  Each
  iteration is one distributed gradient pass.
* A decision tree and a random forest, grown level by level from per-node
  histograms aggregated on the executors.

Logistic fits keep their own compact copy of the training rows.  Tree learners
train on a persisted projection of just the feature vector and the label, dealt
out by content, so that a seed gives the same trees whatever the input's
partitions.

Scoring is a projection (``transform``) that appends prediction columns.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.operators.features import as_array


def spread(df: DataFrame, features: Column, label: str = "label") -> DataFrame:
    """``df`` in one layout that depends on its rows only, not on how they arrived.

    Rows go to ``spark.sql.shuffle.partitions`` partitions by their ``features``
    (an array) and label and are sorted there, so seeded learners, which sample
    by partition and place, grow the same trees on any cluster.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_place", F.xxhash64(features, F.col(label)))
    return dealt.repartition(partitions, "_place").sortWithinPartitions("_place").drop("_place")


def fit_trees(estimator, df: DataFrame, features: str = "features", label: str = "label"):
    """Fit a tree learner on a persisted training set in the layout of ``spread``, released afterwards."""
    data = spread(df.select(features, label), as_array(features), label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit_linear(
    df: DataFrame,
    max_iter: int = 100,
    reg: float = 0.0,
    l1_ratio: float = 0.0,
    tol: float = 1e-6,
    features: str = "features",
    label: str = "label",
    solver: str = "auto",
) -> LinearRegressionModel:
    """Least squares with penalty reg·(l1_ratio·‖w‖₁ + ½(1−l1_ratio)·‖w‖²) on standardised features."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        tol=tol,
        solver=solver,
        standardization=True,
        fitIntercept=True,
    ).fit(df)


def fit_logistic(
    df: DataFrame,
    max_iter: int = 100,
    reg: float = 0.0,
    l1_ratio: float = 0.0,
    tol: float = 1e-6,
    family: str = "auto",
    features: str = "features",
    label: str = "label",
) -> LogisticRegressionModel:
    """Logistic regression; ``family='auto'`` is binomial for two classes, softmax for more."""
    estimator = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        tol=tol,
        family=family,
        standardization=True,
        fitIntercept=True,
    )
    return estimator.fit(df.select(features, label))


def fit_softmax_optimum(
    df: DataFrame,
    max_iter: int = 1000,
    tol: float = 1e-10,
    features: str = "features",
    label: str = "label",
) -> tuple[PipelineModel, np.ndarray, np.ndarray]:
    """Unpenalised softmax regression at its optimum.

    Correlated features make the solver creep, so it works on the standardised
    principal components of the features instead.  Without a penalty the
    optimum is the same.  Directions in which the features do not vary are left
    out.  Returns the model, which takes ``features``, and the weights (class by
    feature) and intercepts on the original scale.
    """
    data = df.select(features, label)
    scaler = StandardScaler(inputCol=features, outputCol="_scaled", withMean=True, withStd=True).fit(data)
    scaled = scaler.transform(data)
    pca = PCA(k=len(scaler.mean), inputCol="_scaled", outputCol="_components").fit(scaled)
    rank = int((pca.explainedVariance.toArray() > 1e-12).sum())
    if 0 < rank < len(scaler.mean):
        pca = PCA(k=rank, inputCol="_scaled", outputCol="_components").fit(scaled)
    softmax = LogisticRegression(
        featuresCol="_components", labelCol=label, maxIter=max_iter, tol=tol, family="multinomial"
    ).fit(pca.transform(scaled))
    std = scaler.std.toArray()
    per_unit = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    weights = softmax.coefficientMatrix.toArray() @ pca.pc.toArray().T * per_unit
    intercepts = softmax.interceptVector.toArray() - weights @ scaler.mean.toArray()
    return PipelineModel(stages=[scaler, pca, softmax]), weights, intercepts


def fit_logistic_elastic(
    df: DataFrame,
    max_iter: int = 15,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    family: str = "auto",
    features: str = "features",
    label: str = "label",
) -> LogisticRegressionModel:
    """Logistic regression with an elastic-net penalty that drives weak weights to exactly zero."""
    return fit_logistic(
        df, max_iter=max_iter, reg=reg, l1_ratio=l1_ratio, family=family, features=features, label=label
    )


def fit_tree(
    df: DataFrame,
    max_depth: int = 3,
    max_bins: int = 32,
    seed: int = 0,
    features: str = "features",
    label: str = "label",
) -> DecisionTreeClassificationModel:
    """One Gini classification tree."""
    estimator = DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    )
    return fit_trees(estimator, df, features, label)


def fit_forest(
    df: DataFrame,
    num_trees: int = 20,
    max_depth: int = 5,
    seed: int = 5043,
    features: str = "features",
    label: str = "label",
    laid_out: bool = False,
) -> RandomForestClassificationModel:
    """A seeded random forest of Gini trees with Spark's default sampling.

    ``laid_out`` says that the rows come from a persisted table in the layout of
    ``spread``, so that several fits can share it; they are then used as they are.
    """
    estimator = RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="gini",
    )
    return estimator.fit(df) if laid_out else fit_trees(estimator, df, features, label)


def score_regression(model, df: DataFrame) -> DataFrame:
    """Append ``prediction`` = x·β + intercept."""
    return model.transform(df)


def score_classification(model, df: DataFrame, arrays: bool = True) -> DataFrame:
    """Append per-class raw scores, per-class probabilities and the winning class.

    With ``arrays`` the vectors are also exposed as ``raw_scores`` and
    ``probabilities`` columns of ``array<double>``.
    """
    scored = model.transform(df)
    if arrays:
        scored = scored.withColumns(
            {
                "raw_scores": as_array("rawPrediction"),
                "probabilities": as_array("probability"),
            }
        )
    return scored

