"""End-to-end training workflows over any DataFrame.

Each workflow takes a prepared table, the feature columns and the label, runs
clean → featurise → split → train → score → evaluate, and returns the model
together with its reports as DataFrames.  Defaults are the settings the
dataset jobs in ``tabula.plans`` use.

Splits are keyed (see ``tabula.operators.split``): give ``key`` a column that
identifies a record, so the same record always lands in the same part and the
split is repeatable under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler, VectorIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.operators import cleaning, features, inspection, metrics, models
from tabula.operators.split import assign_part, split_rows


@dataclass
class Result:
    """A fitted model and the tables a workflow reports."""

    model: object
    tables: dict[str, DataFrame] = field(default_factory=dict)
    labels: list[str] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def regression_report(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    max_iter: int = 50,
    reg: float = 0.01,
    l1_ratio: float = 0.01,
    tol: float = 1e-6,
    drop_incomplete: bool = True,
) -> Result:
    """Regress ``label`` on the features over the whole table and report the training fit.

    Incomplete rows (NULL or NaN in any column) are dropped first.  The label
    is an integer copy of ``label`` truncated toward zero.  Assembly and the
    regression run as one pipeline.  Tables: ``metrics`` (n, rmse, r2) and
    ``coefficients`` (term, coefficient).
    """
    if drop_incomplete:
        df = cleaning.drop_missing(df)
    df = cleaning.derive_label(df, label, out="label", dtype="int")
    df = cleaning.drop_missing(df, ["label"])
    pipeline = features.fit_pipeline(
        df,
        [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LinearRegression(
                maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, tol=tol,
                standardization=True, fitIntercept=True,
            ),
        ],
    )
    scored = pipeline.transform(df)
    lr = pipeline.stages[-1]
    spark = df.sparkSession
    return Result(
        pipeline,
        {
            "metrics": metrics.regression_metrics(scored),
            "coefficients": inspection.linear_coefficients(spark, lr, feature_cols),
            "scored": scored,
        },
    )


def coded_regression_report(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    codes: dict[str, dict[str, int]],
    casts: dict[str, str],
    missing_tokens: Sequence[str] = ("NA",),
    max_iter: int = 5,
    reg: float = 0.01,
    l1_ratio: float = 0.01,
) -> Result:
    """Regress a label on features some of which are category codes used as plain numbers.

    Marker values become NULL, categories are recoded by exact match (others
    NULL), then text columns are cast.  Rows left incomplete, including those
    a cast turned to NULL, are dropped before the fit (see ``regression_report``).
    """
    df = cleaning.nullify_tokens(df, list(casts), missing_tokens)
    df = cleaning.recode_categories(df, codes)
    df = cleaning.cast_columns(df, casts)
    return regression_report(df, feature_cols, label, max_iter=max_iter, reg=reg, l1_ratio=l1_ratio)


def regression_diagnostics(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 2210,
    max_iter: int = 10,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    index_label: bool = True,
) -> Result:
    """Regress the label on a keyed hold-out split and return the diagnostics.

    With ``index_label`` the target is the label's frequency rank (0 for the
    most frequent value), learned over all rows before splitting; otherwise
    the label itself as a double.  Tables: ``coefficients``, ``test_predictions``,
    ``history`` (objective per iteration), ``residuals`` (per training row) and
    ``metrics`` (dataset, n, rmse, r2) for the training and the test rows.
    """
    df = cleaning.drop_missing(df)
    labels = None
    if index_label:
        df, indexer = features.index_labels(df, label, out="label")
        labels = features.dictionary_labels(indexer)
    else:
        df = df.withColumn("label", F.col(label).cast("double"))
    df = features.assemble_features(df, feature_cols)
    train, test = split_rows(df, weights, seed=seed, key=key)
    model = models.fit_linear(train, max_iter=max_iter, reg=reg, l1_ratio=l1_ratio)
    spark = df.sparkSession
    train_scored = model.transform(train)
    test_scored = model.transform(test)
    metric_rows = metrics.regression_metrics(train_scored).select(
        F.lit("train").alias("dataset"), "*"
    ).unionByName(
        metrics.regression_metrics(test_scored).select(F.lit("test").alias("dataset"), "*")
    )
    return Result(
        model,
        {
            "coefficients": inspection.linear_coefficients(spark, model, feature_cols),
            "test_predictions": test_scored,
            "history": inspection.training_history(spark, model),
            "residuals": inspection.residuals(model, train),
            "metrics": metric_rows,
        },
        labels,
    )


def logistic_in_sample(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    max_iter: int = 100,
    reg: float = 0.0,
    l1_ratio: float = 0.0,
    tol: float = 1e-6,
    family: str = "auto",
    drop_incomplete: bool = False,
) -> Result:
    """Fit logistic regression of the label's frequency rank and score the same rows.

    Rows with a NULL or NaN fail unless ``drop_incomplete`` drops them first.
    Tables: ``scored`` (input plus features, label, raw scores, probabilities
    and prediction) and ``coefficients`` (class_idx, term, coefficient).
    """
    if drop_incomplete:
        df = cleaning.drop_missing(df)
    df, indexer = features.index_labels(df, label, out="label")
    df = features.assemble_features(df, feature_cols)
    model = models.fit_logistic(
        df, max_iter=max_iter, reg=reg, l1_ratio=l1_ratio, tol=tol, family=family
    )
    spark = df.sparkSession
    return Result(
        model,
        {
            "scored": models.score_classification(model, df),
            "coefficients": inspection.logistic_coefficients(
                spark, model, feature_cols, center_weights=reg == 0.0
            ),
        },
        features.dictionary_labels(indexer),
    )


def logistic_optimum(
    df: DataFrame, feature_cols: Sequence[str], label: str, max_iter: int = 1000, tol: float = 1e-10
) -> Result:
    """``logistic_in_sample`` without a penalty, fitted to its optimum."""
    df, indexer = features.index_labels(df, label, out="label")
    df = features.assemble_features(df, feature_cols)
    model, weights, intercepts = models.fit_softmax_optimum(df, max_iter=max_iter, tol=tol)
    return Result(
        model,
        {
            "scored": models.score_classification(model, df).drop("_scaled", "_components"),
            "coefficients": inspection.class_coefficients(
                df.sparkSession, weights, intercepts, feature_cols, center_weights=True
            ),
        },
        features.dictionary_labels(indexer),
    )


def penalty_search(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    penalties: Sequence[float] = (0.3, 0.1, 0.03, 0.01, 0.001),
    l1_ratio: float = 0.8,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 2210,
    folds: int = 3,
    parallel_fits: int = 4,
    drop_incomplete: bool = False,
) -> Result:
    """Choose the softmax penalty by cross-validation on the training rows and test the choice once.

    All penalties see the same folds; of equally good ones the largest wins.
    The model is the chosen one, refitted on all training rows.  Table
    ``search``: (reg_param, cv_accuracy, chosen, test_accuracy), the last only
    for the chosen penalty.  Incomplete rows fail unless ``drop_incomplete``.
    """
    if drop_incomplete:
        df = cleaning.drop_missing(df)
    df, indexer = features.index_labels(df, label, out="label")
    df = features.assemble_features(df, feature_cols)
    train, test = split_rows(df, weights, seed=seed, key=key)
    train = assign_part(train, [1.0] * folds, seed + 1, key, out="fold")
    estimator = LogisticRegression(elasticNetParam=l1_ratio, family="multinomial", maxIter=1000, tol=1e-6)
    penalties = sorted(penalties, reverse=True)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    search = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder().addGrid(estimator.regParam, penalties).build(),
        evaluator=accuracy,
        numFolds=folds,
        foldCol="fold",
        parallelism=parallel_fits,
    ).fit(train.select("features", "label", "fold"))
    best = max(range(len(penalties)), key=lambda i: search.avgMetrics[i])
    tested = accuracy.evaluate(search.bestModel.transform(test))
    rows = [
        (penalty, float(score), i == best, float(tested) if i == best else None)
        for i, (penalty, score) in enumerate(zip(penalties, search.avgMetrics))
    ]
    table = df.sparkSession.createDataFrame(
        rows, "reg_param double, cv_accuracy double, chosen boolean, test_accuracy double"
    )
    return Result(search.bestModel, {"search": table}, features.dictionary_labels(indexer))


def logistic_holdout(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 2210,
    max_iter: int = 15,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    family: str = "auto",
    positive: int = 1,
    drop_incomplete: bool = False,
) -> Result:
    """Fit logistic regression on a keyed hold-out split and evaluate the test rows.

    The label dictionary is learned over all rows before splitting, so the
    test rows' classes are all known.  Tables: ``coefficients``, ``test_scored``
    and ``outcomes`` (outcome counts and ratios plus ``auc_roc`` of class
    ``positive`` against the rest, scored by its predicted probability).
    Rows with a NULL or NaN fail unless ``drop_incomplete`` drops them first.
    """
    if drop_incomplete:
        df = cleaning.drop_missing(df)
    df, indexer = features.index_labels(df, label, out="label")
    df = features.assemble_features(df, feature_cols)
    train, test = split_rows(df, weights, seed=seed, key=key)
    model = models.fit_logistic_elastic(train, max_iter=max_iter, reg=reg, l1_ratio=l1_ratio, family=family)
    spark = df.sparkSession
    test_scored = models.score_classification(model, test)
    auc = metrics.roc_area(
        test_scored, score=F.get(F.col("probabilities"), positive), label="label", positive=positive
    )
    outcomes = metrics.prediction_outcomes(test_scored).withColumn(
        "auc_roc", F.lit(auc).cast("double")
    )
    return Result(
        model,
        {
            "coefficients": inspection.logistic_coefficients(spark, model, feature_cols),
            "test_scored": test_scored,
            "outcomes": outcomes,
        },
        features.dictionary_labels(indexer),
    )


def tree_pipeline(
    train: DataFrame,
    feature_cols: Sequence[str],
    labels: Sequence[str],
    seen: DataFrame,
    max_depth: int = 3,
    max_categories: int = 4,
    seed: int = 2210,
) -> PipelineModel:
    """A tree on ``label_index`` that takes raw feature columns and names the class in ``predictedLabel``.

    Stages: assembler, categories as found in ``seen``, tree, decoder.  The saved
    model needs no label, and a category it has not seen still gets a prediction.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="raw_features", handleInvalid="keep")
    slots = VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=max_categories, handleInvalid="keep"
    ).fit(assembler.transform(seen))
    tree = models.fit_tree(
        slots.transform(assembler.transform(train)), max_depth=max_depth, seed=seed, label="label_index"
    )
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=list(labels))
    return PipelineModel(stages=[assembler, slots, tree, decoder])


def tree_holdout(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 2210,
    max_depth: int = 3,
    max_categories: int = 4,
) -> Result:
    """Index label and features, fit a tree on a keyed hold-out split, decode its predictions.

    Rows with NULL or NaN in the label or a feature are dropped.  The label is
    indexed (into ``label_index``) by falling frequency over all kept rows; vector slots with at most
    ``max_categories`` distinct values become categorical.  The model leads from
    the raw columns to the decoded prediction (see ``tree_pipeline``).
    Tables: ``test_predictions`` (input plus ``predictedLabel``), ``metrics``
    (accuracy, test_error) and ``tree`` (the node table).
    """
    df = cleaning.drop_missing(df, [label, *feature_cols])
    df, indexer = features.index_labels(df, label, out="label_index")
    labels = features.dictionary_labels(indexer)
    train, test = split_rows(df, weights, seed=seed, key=key)
    pipeline = tree_pipeline(train, feature_cols, labels, df, max_depth, max_categories, seed)
    tree = pipeline.stages[2]
    test_pred = pipeline.transform(test)
    spark = df.sparkSession
    return Result(
        pipeline,
        {
            "test_predictions": test_pred,
            "metrics": metrics.accuracy(test_pred, label="label_index"),
            "tree": inspection.tree_structure(spark, tree, feature_cols, labels),
        },
        labels,
    )


def forest_prepare(df: DataFrame, feature_cols: Sequence[str], label: str) -> DataFrame:
    """Rows complete in label and features, with ``label`` as 0/1 double."""
    df = cleaning.drop_missing(df, [label, *feature_cols])
    return df.withColumn("label", F.col(label).cast("int").cast("double"))


def forest_holdout(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    key: str,
    weights: Sequence[float] = (0.85, 0.15),
    seed: int = 5043,
    num_trees: int = 20,
    max_depth: int = 5,
) -> Result:
    """Fit a seeded forest on a keyed hold-out split and report test quality.

    The label is cast to 0/1.  Tables: ``metrics`` (n_test, weighted_f1,
    accuracy) and ``test_scored``.
    """
    df = forest_prepare(df, feature_cols, label)
    df = features.assemble_features(df, feature_cols)
    train, test = split_rows(df, weights, seed=seed, key=key)
    model = models.fit_forest(train, num_trees=num_trees, max_depth=max_depth, seed=seed)
    scored = model.transform(test)
    return Result(model, {"metrics": forest_metrics(scored), "test_scored": scored})


def forest_metrics(scored: DataFrame) -> DataFrame:
    """One row: n_test, weighted_f1 and accuracy of scored test rows."""
    return metrics.classification_summary(scored).withColumnRenamed("n", "n_test")


def _test_forests(prepared: DataFrame, fits: Sequence[tuple], seed: int, num_trees: int, parallel: int) -> list:
    """Fit and test forests that share their rows; per fit the first row of ``forest_metrics``.

    ``fits`` holds ``(feature columns, depth, training condition, test condition)``.
    The rows are laid out and persisted once, for all fits, and released after them.
    """
    widest = sorted((cols for cols, *_ in fits), key=len, reverse=True)
    columns = dict.fromkeys(c for cols in widest for c in cols)
    laid = models.spread(prepared, F.array(*(F.col(c).cast("double") for c in columns)))
    laid = laid.persist(StorageLevel.MEMORY_AND_DISK)

    def fit_one(cols: Sequence[str], depth: int, training: Column, testing: Column):
        rows = features.assemble_features(laid, cols)
        model = models.fit_forest(rows.where(training), num_trees=num_trees, max_depth=depth, seed=seed, laid_out=True)
        return forest_metrics(model.transform(rows.where(testing))).first()

    try:
        # The fits are independent; submitting them from several driver threads
        # lets Spark overlap one fit's driver-side split search with another's tasks.
        with ThreadPoolExecutor(max_workers=max(1, min(len(fits), parallel))) as pool:
            return list(pool.map(lambda fit: fit_one(*fit), fits))
    finally:
        laid.unpersist()


def forest_sweep(
    df: DataFrame,
    feature_sets: dict[str, Sequence[str]],
    label: str,
    key: str,
    depths: Sequence[int] = (5,),
    weights: Sequence[float] = (0.85, 0.15),
    seed: int = 5043,
    num_trees: int = 20,
    max_parallel_fits: int = 4,
) -> DataFrame:
    """Fit the seeded forest for every feature set and depth on one shared hold-out.

    Rows missing the label or any candidate feature are dropped once, so every
    fit sees the same rows and the same keyed split.  Returns one row per
    (feature_set, max_depth): n_test, weighted_f1, accuracy.
    """
    candidates = list(dict.fromkeys(c for cols in feature_sets.values() for c in cols))
    prepared = assign_part(
        forest_prepare(df, candidates, label).select(key, "label", *candidates), weights, seed, key, out="_part"
    ).drop(key)
    grid = [(name, int(depth)) for name in feature_sets for depth in depths]
    training, testing = F.col("_part") == 0, F.col("_part") == 1
    fits = [(feature_sets[name], depth, training, testing) for name, depth in grid]
    tested = _test_forests(prepared, fits, seed, num_trees, max_parallel_fits)
    return df.sparkSession.createDataFrame(
        [(*of, int(m["n_test"]), m["weighted_f1"], m["accuracy"]) for of, m in zip(grid, tested, strict=True)],
        "feature_set string, max_depth int, n_test bigint, weighted_f1 double, accuracy double",
    )


def forest_backtest(
    df: DataFrame,
    feature_sets: dict[str, Sequence[str]],
    label: str,
    period: str,
    seed: int = 5043,
    num_trees: int = 20,
    max_depth: int = 5,
    max_parallel_fits: int = 4,
) -> DataFrame:
    """Test the seeded forest on each period (a whole number), trained on all earlier ones.

    Rows missing the label or any candidate feature are dropped once.  The
    earliest period only trains.  Returns one row per (period, inputs), ``inputs``
    naming the feature set: n_train, n_test, accuracy, weighted_f1.  A period's
    row doesn't depend on later ones.
    """
    candidates = list(dict.fromkeys(c for cols in feature_sets.values() for c in cols))
    prepared = forest_prepare(df, candidates, label).select(F.col(period).alias("_period"), "label", *candidates)
    sizes = sorted(tuple(r) for r in prepared.groupBy("_period").count().collect())  # a row per period
    earlier = dict(zip([p for p, _ in sizes], accumulate((n for _, n in sizes), initial=0)))
    grid = [(p, name) for p, _ in sizes[1:] for name in feature_sets]
    fits = [(feature_sets[name], max_depth, F.col("_period") < p, F.col("_period") == p) for p, name in grid]
    tested = _test_forests(prepared, fits, seed, num_trees, max_parallel_fits) if fits else []
    return df.sparkSession.createDataFrame(
        [(*of, earlier[of[0]], int(m["n_test"]), m["accuracy"], m["weighted_f1"]) for of, m in zip(grid, tested, strict=True)],
        f"`{period}` int, inputs string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double",
    )
