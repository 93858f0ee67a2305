"""Whole-table aggregates and evaluation metrics.

Counting metrics are single aggregations: every task reduces its rows to a
few counters and only those counters cross the network, so a table of any
size costs one scan.  Class-wise metrics first reduce to a confusion table of
(label, prediction) counts, whose size is bounded by the square of the number
of classes.  ROC and precision-recall areas use Spark's binary evaluator,
which groups rows by distinct score and range-sorts the distinct scores
across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.operators.features import as_array


def count_rows(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: ``total`` and, per named predicate, the rows where it is true."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: (name, n, mean, stddev, min, max), NULL and NaN both missing.

    ``stddev`` is the sample standard deviation (NULL when n < 2).  All columns
    are summarised in one aggregation, then unpivoted.
    """
    dtypes = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(cols):
        v = df[c].cast("double")
        if dtypes[c] in ("double", "float"):
            v = F.when(~F.isnan(df[c]), v)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("s")
    return wide.select(stacked).select("s.*")


def regression_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: n, rmse = √(SSE/n) and r2 = 1 − SSE/SST (NULL when SST is 0 or n is 0)."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n")
    return stats.select(
        F.col("n"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy (share of rows predicted right) and test_error = 1 − accuracy."""
    acc = F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))
    return scored.agg(acc.alias("accuracy")).select(
        "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )


def confusion_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per (label, prediction) pair, combined map-side."""
    return scored.groupBy(
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))


def per_class_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per class c: n_c (rows of true class c), p_c (rows predicted c) and tp (both)."""
    conf = confusion_counts(scored, label, prediction)
    # Each confusion cell counts towards its true class, its predicted class
    # and, on the diagonal, the true positives.
    zero = F.lit(0).cast("long")
    cells = conf.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("c"),
                    F.col("n").alias("n_c"),
                    zero.alias("p_c"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero).alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("c"), zero.alias("n_c"), F.col("n").alias("p_c"), zero.alias("tp")
                ),
            )
        ).alias("s")
    ).select("s.*")
    return cells.groupBy("c").agg(
        F.sum("n_c").alias("n_c"), F.sum("p_c").alias("p_c"), F.sum("tp").alias("tp")
    )


def classification_summary(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: n, weighted_f1 and accuracy, all from one confusion table.

    weighted_f1 = Σ over true classes c of (n_c/n)·2·TP_c/(n_c + p_c); a class
    never predicted contributes 0.  Both metrics are NULL with no rows.
    """
    per_class = per_class_counts(scored, label, prediction)
    n = F.sum("n_c")
    f1_sum = F.sum(
        F.when(F.col("n_c") > 0, F.col("n_c") * 2.0 * F.col("tp") / (F.col("n_c") + F.col("p_c")))
    )
    return per_class.agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.try_divide(f1_sum, n).alias("weighted_f1"),
        F.try_divide(F.sum("tp").cast("double"), n).alias("accuracy"),
    )


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: class-weighted F1 (see ``classification_summary``); NULL with no rows."""
    return classification_summary(scored, label, prediction).select("weighted_f1")


def prediction_outcomes(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row of outcome counts and ratios.

    total; correct; wrong; pred0_correct (predicted 0 and right); pred0_wrong
    (predicted 0 and wrong); pred1_wrong (predicted 1 and wrong); ratio_wrong
    and ratio_correct (NULL when total is 0).
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    right = y == p
    counts = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(right).alias("correct"),
        F.count_if(~right).alias("wrong"),
        F.count_if((p == 0) & right).alias("pred0_correct"),
        F.count_if((p == 0) & ~right).alias("pred0_wrong"),
        F.count_if((p == 1) & ~right).alias("pred1_wrong"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("wrong").cast("double"), F.col("total")).alias("ratio_wrong"),
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("ratio_correct"),
    )


def _binary_input(scored: DataFrame, score: Column | str, label: Column | str, positive) -> DataFrame:
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    prepared = scored.select(
        s.cast("double").alias("score"),
        F.when(y.isNotNull(), (y.cast("double") == F.lit(float(positive))).cast("double")).alias("label"),
    )
    return prepared.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull())


def _binary_area(
    scored: DataFrame, score, label, positive, metric: str, num_bins: int, need_negatives: bool
) -> float | None:
    data = _binary_input(scored, score, label, positive).persist()
    try:
        counts = data.agg(
            F.count_if(F.col("label") == 1.0).alias("pos"),
            F.count_if(F.col("label") == 0.0).alias("neg"),
        ).first()
        if counts["pos"] == 0 or (need_negatives and counts["neg"] == 0):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName=metric, numBins=num_bins
        )
        return float(evaluator.evaluate(data))
    finally:
        data.unpersist()


def roc_area(scored: DataFrame, score="score", label="label", positive=1, num_bins: int = 0) -> float | None:
    """Area under the ROC curve as a number; see ``roc_auc``."""
    return _binary_area(scored, score, label, positive, "areaUnderROC", num_bins, True)


def pr_area(scored: DataFrame, score="score", label="label", positive=1, num_bins: int = 0) -> float | None:
    """Area under the precision-recall curve as a number; see ``pr_auc``."""
    return _binary_area(scored, score, label, positive, "areaUnderPR", num_bins, False)


def roc_auc(
    scored: DataFrame, score="score", label="label", positive=1, num_bins: int = 0
) -> DataFrame:
    """One row: area under the ROC curve of ``score`` for class ``positive``.

    Equal scores form one threshold, so a tie between a positive and a
    negative counts one half.  ``num_bins=0`` is exact; a positive value
    reduces the curve to about that many points.  NULL without positives or
    negatives.  Rows with a NULL or NaN score or label are left out.
    """
    area = roc_area(scored, score, label, positive, num_bins)
    return scored.sparkSession.createDataFrame([(area,)], "auc_roc double")


def pr_auc(scored: DataFrame, score="score", label="label", positive=1, num_bins: int = 0) -> DataFrame:
    """One row: trapezoid area under the precision-recall curve of ``score``.

    Thresholds are the distinct scores, descending; the curve starts at
    recall 0 with the precision of the highest score.  NULL without positives.
    """
    area = pr_area(scored, score, label, positive, num_bins)
    return scored.sparkSession.createDataFrame([(area,)], "auc_pr double")


def one_vs_rest_auc(
    scored: DataFrame,
    classes: Sequence[tuple[int, str]],
    probability: str = "probability",
    label: str = "label",
) -> DataFrame:
    """Per class: ROC area of its predicted probability against all other classes.

    ``classes`` lists (class index, class name).  Returns (class_idx, name,
    n_pos, auc_roc); auc_roc is NULL when the rows lack positives or negatives.
    """
    arr = scored.select(as_array(probability).alias("p"), F.col(label).cast("double").alias("y")).persist()
    try:
        pos = {
            int(r["y"]): r["n"]
            for r in arr.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()
            if r["y"] is not None
        }
        rows = []
        for idx, name in classes:
            area = roc_area(arr, F.get(F.col("p"), idx), F.col("y"), float(idx))
            rows.append((int(idx), str(name), int(pos.get(int(idx), 0)), area))
    finally:
        arr.unpersist()
    return scored.sparkSession.createDataFrame(
        rows, "class_idx int, name string, n_pos bigint, auc_roc double"
    )
