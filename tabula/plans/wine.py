"""Jobs over the red-wine lab samples (``wine_samples``).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  Where
SQL can state a job's answer, a DuckDB query over the raw tables sits next to
it (``*_SQL``) and the tests compare the two.

The regression target is ``quality``.  The classifiers learn its frequency
rank (0 for the most common grade), as the label indexer orders it.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import catalog
from tabula.catalog import WINE_MEASUREMENTS
from tabula.operators import cleaning, features, inspection, metrics, models
from tabula.plans import workflows
from tabula.plans.sqltext import is_nan, present
from tabula.session import fresh_dir
from tabula.sources import ingest_numbers, views

log = logging.getLogger(__name__)

TABLE = "wine_samples"
ALL_COLUMNS = ["sample_id", *WINE_MEASUREMENTS, "quality"]


def _all_present(cols) -> str:
    return " AND ".join(present(c, floating=c not in ("sample_id", "quality")) for c in cols)


# Rows with no NULL and no NaN in any column, as DuckDB SQL.
COMPLETE_WINE_SQL = f"SELECT * FROM wine_samples WHERE {_all_present(ALL_COLUMNS)}"


def wine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, TABLE)


def complete_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine samples with no NULL and no NaN in any column; repeats stay."""
    return cleaning.drop_missing(wine(spark, data_dir))


# --- cleaning, sources and summaries ------------------------------------------------


def wine_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop samples with a NULL or NaN anywhere; outliers such as 999999.0 stay."""
    return complete_wine(spark, data_dir)


WINE_DROP_MISSING_SQL = COMPLETE_WINE_SQL


def wine_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measurement and the grade."""
    return metrics.describe_columns(wine(spark, data_dir), [*WINE_MEASUREMENTS, "quality"])


def _describe_sql(cols) -> str:
    parts = []
    for c in cols:
        v = c if c == "quality" else f"CASE WHEN {is_nan(c)} THEN NULL ELSE {c} END"
        parts.append(
            f"SELECT '{c}' AS name, count({v}) AS n, avg({v}) AS mean, "
            f"stddev_samp({v}) AS stddev, min({v})::DOUBLE AS min, max({v})::DOUBLE AS max "
            f"FROM wine_samples"
        )
    return "\nUNION ALL\n".join(parts)


# Per-column summary with NaN counted as missing, as DuckDB SQL.
WINE_DESCRIBE_SQL = _describe_sql([*WINE_MEASUREMENTS, "quality"])


def wine_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 measurements of each complete sample packed, in order, into one list."""
    df = cleaning.drop_missing(wine(spark, data_dir), WINE_MEASUREMENTS)
    packed = features.assemble_features(df, WINE_MEASUREMENTS)
    return packed.select("sample_id", features.as_array("features").alias("features"))


WINE_ASSEMBLE_FEATURES_SQL = (
    "SELECT sample_id, [" + ", ".join(WINE_MEASUREMENTS) + "]::DOUBLE[] AS features "
    f"FROM wine_samples WHERE {_all_present(WINE_MEASUREMENTS)}"
)


def wine_index_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality label dictionary: (idx, value, n), idx by falling count, ties by text."""
    graded = wine(spark, data_dir).select("quality").where(F.col("quality").isNotNull())
    _, indexer = features.index_labels(graded, "quality", out="label")
    dictionary = features.label_dictionary(spark, features.dictionary_labels(indexer))
    counts = graded.groupBy(F.col("quality").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return dictionary.join(counts, "value").select("idx", "value", "n")


WINE_INDEX_QUALITY_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, value ASC) - 1)::DOUBLE AS idx, value, n
FROM (
  SELECT CAST(quality AS VARCHAR) AS value, count(*) AS n
  FROM wine_samples WHERE quality IS NOT NULL GROUP BY 1
)
"""


def wine_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 samples with the smallest sample_id (a distributed top-k, no full sort)."""
    return views.preview(wine(spark, data_dir), n, order_by=["sample_id"])


WINE_PREVIEW_SQL = "SELECT * FROM wine_samples ORDER BY sample_id LIMIT 20"


def wine_publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples as the application-wide view ``wine`` and read them back through it."""
    return views.publish_view(wine(spark, data_dir), "wine")


WINE_PUBLISH_VIEW_SQL = "SELECT * FROM wine_samples"


def wine_cache_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the table once and serve several actions from the cache.

    Counting, previewing and fitting on the cached table give the same answers
    as on the source; the cache is released before returning, and the rows are
    returned from the source plan.
    """
    source = wine(spark, data_dir)
    n = source.count()  # before anything is cached
    with views.cached(source) as kept:
        views.preview(kept, 5, order_by=["sample_id"]).collect()
        complete = cleaning.drop_missing(kept)
        workflows.regression_report(complete, WINE_MEASUREMENTS, "quality", max_iter=5)["metrics"].collect()
        if kept.count() != n:
            raise RuntimeError("cached table disagrees with its source")
    return source


WINE_CACHE_TABLE_SQL = "SELECT * FROM wine_samples"


# --- linear regression --------------------------------------------------------------


def wine_linear_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quality on the 11 measurements over every complete row; report n, rmse, r2.

    Penalty λ 0.01 with L1 share 0.01, at most 50 solver iterations.  The
    fitted pipeline (assembler and model) is saved under the shared folder so
    later jobs can score with it.
    """
    result = workflows.regression_report(
        wine(spark, data_dir), WINE_MEASUREMENTS, "quality", max_iter=50, reg=0.01, l1_ratio=0.01
    )
    save_model(spark, result.model, "wine-linear-model")
    return result["metrics"]


def save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save ``model`` in a new folder under the shared one; logs and returns its path."""
    path = fresh_dir(spark, name)
    model.write().save(path)
    log.info("model saved to %s", path)
    return path


# Header names of the lab's CSV files and the table columns they stand for.
CSV_NAMES = {c.replace("_", " ") if c != "ph" else "pH": c for c in WINE_MEASUREMENTS}


def wine_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """``wine_linear_report`` from a lab CSV file; unusable lines are set aside with a reason.

    Columns are known by the header's names.  The tables of used and rejected
    lines and the model stay under the shared folder; their paths are logged.
    """
    out = fresh_dir(spark, "wine-csv")
    samples, _ = ingest_numbers(spark, path, out)
    log.info("lines written to %s", out)
    samples = samples.select(*[F.col(name).alias(c) for name, c in CSV_NAMES.items()], "quality")
    result = workflows.regression_report(
        samples, WINE_MEASUREMENTS, "quality", max_iter=50, reg=0.01, l1_ratio=0.01
    )
    save_model(spark, result.model, "wine-linear-model")
    return result["metrics"]


def converged_linear(spark: SparkSession, data_dir: str):
    """The final wine regression fitted to its penalised optimum, with its input rows."""
    df = complete_wine(spark, data_dir).withColumn("label", F.col("quality").cast("double"))
    df = features.assemble_features(df, WINE_MEASUREMENTS)
    model = models.fit_linear(df, max_iter=1000, reg=0.01, l1_ratio=0.01, tol=1e-12)
    return model, df


def wine_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per measurement on the original scale, then the intercept, at the optimum."""
    model, _ = converged_linear(spark, data_dir)
    return inspection.linear_coefficients(spark, model, WINE_MEASUREMENTS)


def wine_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete sample scored by the converged model: intercept + Σ βj·xj."""
    model, df = converged_linear(spark, data_dir)
    return models.score_regression(model, df).select("sample_id", "label", "prediction")


def score_saved(df: DataFrame, path: str) -> DataFrame:
    """``prediction`` of every raw sample by the model saved at ``path``; NULL if a measurement is missing."""
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(c) for c in WINE_MEASUREMENTS])
    scored = PipelineModel.load(path).transform(df)
    return scored.select(*df.columns, F.when(complete, F.col("prediction")).alias("prediction"))


def wine_saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the converged regression, read it back and grade every raw sample, graded or not."""
    model, _ = converged_linear(spark, data_dir)
    assembler = VectorAssembler(inputCols=WINE_MEASUREMENTS, outputCol="features", handleInvalid="keep")
    path = save_model(spark, PipelineModel(stages=[assembler, model]), "wine-converged-model")
    return score_saved(wine(spark, data_dir).drop("quality"), path).select("sample_id", "prediction")


def wine_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete sample's residual, label − prediction, under the converged model."""
    model, df = converged_linear(spark, data_dir)
    return inspection.residuals(model, df).select("sample_id", "label", "prediction", "residual")


def regression_diagnostics(spark: SparkSession, data_dir: str) -> workflows.Result:
    """The hold-out regression of the quality rank: 70/30 keyed split, λ 0.3, L1 share 0.8, 10 iterations."""
    return workflows.regression_diagnostics(
        wine(spark, data_dir), WINE_MEASUREMENTS, "quality", key="sample_id",
        weights=(0.7, 0.3), seed=2210, max_iter=10, reg=0.3, l1_ratio=0.8,
    )


def wine_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the hold-out regression of the quality rank."""
    return regression_diagnostics(spark, data_dir)["coefficients"]


def wine_linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of the hold-out regression on its training and its test rows."""
    return regression_diagnostics(spark, data_dir)["metrics"]


def wine_grade_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out regression on the grade itself rather than its frequency rank.

    The rank loses the order of the grades; regressing the grade keeps it.
    Same rows, split and penalty as ``wine_regression_diagnostics``.
    """
    return workflows.regression_diagnostics(
        wine(spark, data_dir), WINE_MEASUREMENTS, "quality", key="sample_id",
        weights=(0.7, 0.3), seed=2210, max_iter=10, reg=0.3, l1_ratio=0.8, index_label=False,
    )["coefficients"]


def wine_regression_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out regression's test rows scored: sample_id, rank label and prediction."""
    scored = regression_diagnostics(spark, data_dir)["test_predictions"]
    return scored.select("sample_id", "label", "prediction")


def wine_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per solver iteration of the penalised rank regression on all complete rows."""
    df = complete_wine(spark, data_dir)
    df, _ = features.index_labels(df, "quality", out="label")
    df = features.assemble_features(df, WINE_MEASUREMENTS)
    model = models.fit_linear(df, max_iter=10, reg=0.3, l1_ratio=0.8)
    return inspection.training_history(spark, model)


# --- logistic regression ------------------------------------------------------------


def wine_logistic_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised softmax regression of the quality rank, scored on its own rows."""
    result = workflows.logistic_in_sample(
        complete_wine(spark, data_dir), WINE_MEASUREMENTS, "quality", max_iter=100, family="multinomial"
    )
    return result["scored"].select(
        "sample_id", features.as_array("features").alias("features"), "label", "prediction"
    )


def converged_logistic(spark: SparkSession, data_dir: str, reg: float = 0.0, l1_ratio: float = 0.0):
    if reg == 0.0:
        return workflows.logistic_optimum(complete_wine(spark, data_dir), WINE_MEASUREMENTS, "quality")
    return workflows.logistic_in_sample(
        complete_wine(spark, data_dir), WINE_MEASUREMENTS, "quality",
        max_iter=1000, reg=reg, l1_ratio=l1_ratio, tol=1e-10, family="multinomial",
    )


def wine_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged unpenalised softmax weights and intercepts per class, centred over classes."""
    return converged_logistic(spark, data_dir)["coefficients"]


def wine_logistic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every complete sample under the converged unpenalised model."""
    scored = converged_logistic(spark, data_dir)["scored"]
    return scored.select(
        "sample_id", "label", F.col("probabilities").alias("probability"), "prediction"
    )


def wine_logistic_elastic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged elastic-net softmax weights (λ 0.3, L1 share 0.8) per class."""
    return converged_logistic(spark, data_dir, reg=0.3, l1_ratio=0.8)["coefficients"]


def logistic_holdout(spark: SparkSession, data_dir: str) -> workflows.Result:
    """Elastic-net softmax regression of the quality rank on a 70/30 keyed hold-out."""
    return workflows.logistic_holdout(
        complete_wine(spark, data_dir), WINE_MEASUREMENTS, "quality", key="sample_id",
        weights=(0.7, 0.3), seed=2210, max_iter=15, reg=0.3, l1_ratio=0.8, family="multinomial",
    )


def wine_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test outcome counts and ratios of the hold-out, with the ROC area of class 1."""
    return logistic_holdout(spark, data_dir)["outcomes"]


def wine_logistic_holdout_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept per class of the elastic-net hold-out model, on the original scale."""
    return logistic_holdout(spark, data_dir)["coefficients"]


def wine_logistic_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) on the hold-out's test rows: the table behind its outcome counts."""
    return metrics.confusion_counts(logistic_holdout(spark, data_dir)["test_scored"])


def wine_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of five penalties, and the test accuracy of the best.

    The strong penalty of ``wine_logistic_holdout`` can zero every weight; this
    finds one that leaves the classifier something to say.  The chosen model is saved.
    """
    result = workflows.penalty_search(
        wine(spark, data_dir), WINE_MEASUREMENTS, "quality", key="sample_id", drop_incomplete=True
    )
    save_model(spark, result.model, "wine-penalty-model")
    return result["search"]


def wine_quality_one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each quality class against the rest on the hold-out's test rows."""
    result = logistic_holdout(spark, data_dir)
    classes = list(enumerate(result.labels))
    return metrics.one_vs_rest_auc(result["test_scored"], classes).select(
        "class_idx", F.col("name").alias("quality"), "n_pos", "auc_roc"
    )


def wine_class_score_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class raw scores of the hold-out's test rows projected on their leading component."""
    scored = logistic_holdout(spark, data_dir)["test_scored"]
    projected, _ = features.project_pca(scored, "rawPrediction", k=1, out="pca_scores")
    return projected.select(
        "sample_id", "label", "prediction", F.get(F.col("pca_scores"), 0).alias("pca")
    )


def wine_project_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's measurements projected on their leading principal component.

    The loadings are also written as a table under the shared folder.
    """
    df = cleaning.drop_missing(wine(spark, data_dir), WINE_MEASUREMENTS)
    df = features.assemble_features(df, WINE_MEASUREMENTS)
    projected, comps = features.project_pca(df, "features", k=1, out="pca")
    features.components_table(spark, comps, WINE_MEASUREMENTS).write.parquet(
        fresh_dir(spark, "wine-pca-loadings")
    )
    return projected.select("sample_id", "pca")
