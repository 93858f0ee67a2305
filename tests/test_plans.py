"""The dataset jobs on the small and the deliberately dirty tables.

Jobs whose answer SQL can state are compared with their DuckDB query; the
model jobs are checked against the laws their results must obey.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from tabula import catalog
from tabula.plans import cells, neo, possum, survey, wine

SQL_JOBS = [
    (possum.possum_clean, possum.POSSUM_CLEAN_SQL),
    (possum.possum_derive_label, possum.POSSUM_DERIVE_LABEL_SQL),
    (possum.possum_drop_columns, possum.POSSUM_DROP_COLUMNS_SQL),
    (cells.cell_lines_parse, cells.CELL_LINES_PARSE_SQL),
    (cells.cell_drop_token_rows, cells.CELL_DROP_TOKEN_ROWS_SQL),
    (survey.survey_lines_parse, survey.SURVEY_LINES_PARSE_SQL),
    (survey.survey_encode_missing, survey.SURVEY_ENCODE_MISSING_SQL),
    (survey.survey_drop_sentinel_rows, survey.SURVEY_DROP_SENTINEL_ROWS_SQL),
    (survey.survey_index_categoricals, survey.SURVEY_INDEX_CATEGORICALS_SQL),
    (neo.neo_history_features, neo.NEO_HISTORY_FEATURES_SQL),
    (neo.neo_object_encounters, neo.NEO_OBJECT_ENCOUNTERS_SQL),
    (wine.wine_drop_missing, wine.WINE_DROP_MISSING_SQL),
    (wine.wine_describe, wine.WINE_DESCRIBE_SQL),
    (wine.wine_assemble_features, wine.WINE_ASSEMBLE_FEATURES_SQL),
    (wine.wine_index_quality, wine.WINE_INDEX_QUALITY_SQL),
    (wine.wine_preview, wine.WINE_PREVIEW_SQL),
    (wine.wine_publish_view, wine.WINE_PUBLISH_VIEW_SQL),
    (wine.wine_cache_table, wine.WINE_CACHE_TABLE_SQL),
    (neo.neo_cast_label, neo.NEO_CAST_LABEL_SQL),
    (neo.neo_label_to_text, neo.NEO_LABEL_TO_TEXT_SQL),
    (neo.neo_quarantine_incomplete, neo.NEO_QUARANTINE_INCOMPLETE_SQL),
    (neo.neo_quarantine_passing, neo.NEO_QUARANTINE_PASSING_SQL),
    (neo.neo_current_approaches, neo.NEO_CURRENT_APPROACHES_SQL),
    (neo.neo_filter_rows, neo.NEO_FILTER_ROWS_SQL),
    (neo.neo_select_features, neo.NEO_SELECT_FEATURES_SQL),
    (neo.neo_count_rows, neo.NEO_COUNT_ROWS_SQL),
    (neo.neo_split_rows, neo.NEO_SPLIT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_job_matches_its_sql_on_dirty_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def _complete_wine_arrays(spark, data_dir):
    rows = wine.complete_wine(spark, data_dir).collect()
    x = np.array([[r[c] for c in catalog.WINE_MEASUREMENTS] for r in rows])
    y = np.array([float(r.quality) for r in rows])
    return x, y


def _ols_rmse(x, y):
    a = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    return float(np.sqrt(np.mean((y - a @ beta) ** 2)))


def test_wine_linear_report_laws(spark, odd):
    r = wine.wine_linear_report(spark, odd).first()
    x, y = _complete_wine_arrays(spark, odd)
    assert r.n == len(y)
    assert r.rmse >= _ols_rmse(x, y) - 1e-9
    assert -1e-9 <= r.r2 <= 1 + 1e-9


def test_converged_wine_regression_scores_and_residuals_agree(spark, tiny):
    coefs = {r.term: r.coefficient for r in wine.wine_linear_coefficients(spark, tiny).collect()}
    assert list(coefs)[:11] == catalog.WINE_MEASUREMENTS and "intercept" in coefs
    scored = wine.wine_score_regression(spark, tiny).collect()
    res = {r.sample_id: r for r in wine.wine_residuals(spark, tiny).collect()}
    rows = {r.sample_id: r for r in wine.complete_wine(spark, tiny).collect()}
    for s in scored[:50]:
        raw = rows[s.sample_id]
        expect = coefs["intercept"] + sum(coefs[c] * raw[c] for c in catalog.WINE_MEASUREMENTS)
        assert abs(s.prediction - expect) < 1e-6
        assert abs(res[s.sample_id].residual + res[s.sample_id].prediction - res[s.sample_id].label) < 1e-9
    assert abs(sum(r.residual for r in res.values())) / len(res) < 0.05


def test_wine_training_history_and_holdout_metrics(spark, tiny):
    hist = wine.wine_training_history(spark, tiny).orderBy("iteration").collect()
    assert len(hist) == hist[0].total_iterations + 1 <= 11
    holdout = {r.dataset: r for r in wine.wine_linear_holdout_metrics(spark, tiny).collect()}
    assert holdout["train"].n + holdout["test"].n == wine.complete_wine(spark, tiny).count()
    coefs = wine.wine_regression_diagnostics(spark, tiny).collect()
    assert [r.term for r in coefs] == [*catalog.WINE_MEASUREMENTS, "intercept"]


def test_wine_logistic_jobs_laws(spark, tiny):
    probs = wine.wine_logistic_probabilities(spark, tiny).collect()
    for r in probs:
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert r.prediction == float(np.argmax(r.probability))
    labels = {r.label for r in probs}
    in_sample = wine.wine_logistic_in_sample(spark, tiny).collect()
    assert {r.prediction for r in in_sample} <= labels
    assert all(len(r.features) == 11 for r in in_sample)
    coefs = wine.wine_logistic_coefficients(spark, tiny)
    sums = coefs.groupBy("term").agg(F.sum("coefficient").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)
    out = wine.wine_logistic_holdout(spark, tiny).first()
    assert out.correct + out.wrong == out.total
    assert abs(out.ratio_wrong + out.ratio_correct - 1.0) < 1e-12


def test_elastic_logistic_all_zero_law(spark, tiny):
    coefs = wine.wine_logistic_elastic_coefficients(spark, tiny).collect()
    weights = [r.coefficient for r in coefs if r.term != "intercept"]
    if all(w == 0.0 for w in weights):
        kept = wine.complete_wine(spark, tiny).groupBy("quality").count().collect()
        shares = sorted((r["count"] for r in kept), reverse=True)
        logs = np.log(np.array(shares) / sum(shares))
        intercepts = [r.coefficient for r in sorted(coefs, key=lambda r: r.class_idx) if r.term == "intercept"]
        assert np.allclose(intercepts, logs - logs.mean(), atol=1e-4)


def test_neo_forest_jobs(spark, small):
    hold = neo.neo_forest_holdout(spark, small).first()
    labels = neo.approaches(spark, small).where(F.col("label").isNotNull())
    share = labels.agg(F.avg(F.col("label").cast("double"))).first()[0]
    assert hold.accuracy > max(share, 1 - share)
    ablation = neo.neo_forest_feature_ablation(spark, small).collect()
    assert {r.feature_set for r in ablation} == set(neo.FOREST_FEATURE_SETS)
    assert len({r.n_test for r in ablation}) == 1


def test_current_forest_holdout_has_no_key_in_both_parts(spark, tiny):
    from tabula.operators.split import assign_part

    current = neo.current_approaches(spark, tiny)
    parts = assign_part(current, neo.FOREST_SPLIT, neo.FOREST_SEED, "approach_id")
    assert parts.groupBy("approach_id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert neo.neo_current_forest_holdout(spark, tiny).first().n_test > 0


def test_neo_tree_jobs(spark, tiny):
    pred = neo.neo_tree_holdout(spark, tiny)
    assert {r.predicted_label for r in pred.collect()} <= {"true", "false"}
    nodes = neo.neo_tree_structure(spark, tiny).collect()
    assert all(n.depth <= 3 for n in nodes)
    internal = [n for n in nodes if n.feature is not None]
    for n in internal:
        assert len([c for c in nodes if c.parent == n.node]) == 2


def test_forest_scores_laws(spark, tiny):
    rows = neo.neo_forest_scores(spark, tiny).collect()
    for r in rows[:200]:
        assert abs(sum(r.raw_scores) - 20.0) < 1e-9
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)


def test_possum_regression_laws(spark, odd):
    r = possum.possum_age_report(spark, odd).first()
    df = possum.typed(possum.possum(spark, odd), age_type="double")
    from tabula.operators.cleaning import drop_missing

    rows = drop_missing(df).collect()
    x = np.array([[float(row[c]) for c in possum.AGE_FEATURES] for row in rows])
    y = np.array([float(int(row.age)) for row in rows])
    assert r.n == len(y)
    assert r.rmse >= _ols_rmse(x, y) - 1e-9
    coefs = possum.possum_linear_coefficients(spark, odd).collect()
    assert [c.term for c in coefs] == [*possum.AGE_FEATURES, "intercept"]


def test_cell_and_survey_model_jobs(spark, tiny):
    out = cells.cell_class_logistic(spark, tiny).first()
    assert out.correct + out.wrong == out.total
    fit = survey.survey_fndx_logistic(spark, tiny)
    assert fit.count() == survey.survey_drop_sentinel_rows(spark, tiny).count()
    cats = survey.survey_index_categoricals(spark, tiny).collect()
    assert all(len(r.features) == 14 for r in cats)


def _elastic_net_kkt(x, y, beta, intercept, lam, alpha, tol=1e-5):
    """Check the penalised least-squares optimality conditions on standardised data."""
    sx, sy = x.std(axis=0), y.std()
    keep = sx > 0
    xs = (x[:, keep] - x[:, keep].mean(axis=0)) / sx[keep]
    ys = (y - y.mean()) / sy
    w = beta[keep] * sx[keep] / sy
    grad = xs.T @ (xs @ w - ys) / len(y) + (lam / sy) * (1 - alpha) * w
    l1 = (lam / sy) * alpha
    for j in range(len(w)):
        if abs(w[j]) > 1e-10:
            assert abs(grad[j] + l1 * np.sign(w[j])) < tol
        else:
            assert abs(grad[j]) <= l1 + tol
    assert abs(intercept - (y.mean() - beta @ x.mean(axis=0))) < 1e-6 * max(1.0, abs(intercept))


def test_wine_linear_coefficients_are_the_penalised_optimum(spark, tiny):
    coefs = {r.term: r.coefficient for r in wine.wine_linear_coefficients(spark, tiny).collect()}
    x, y = _complete_wine_arrays(spark, tiny)
    beta = np.array([coefs[c] for c in catalog.WINE_MEASUREMENTS])
    _elastic_net_kkt(x, y, beta, coefs["intercept"], 0.01, 0.01)


def test_possum_coefficients_are_the_penalised_optimum(spark, odd):
    from tabula.operators.cleaning import drop_missing

    coefs = {r.term: r.coefficient for r in possum.possum_linear_coefficients(spark, odd).collect()}
    rows = drop_missing(possum.typed(possum.possum(spark, odd), age_type="double")).collect()
    x = np.array([[float(row[c]) for c in possum.AGE_FEATURES] for row in rows])
    y = np.array([float(int(row.age)) for row in rows])
    beta = np.array([coefs[c] for c in possum.AGE_FEATURES])
    _elastic_net_kkt(x, y, beta, coefs["intercept"], 0.01, 0.01)


def test_wine_softmax_gradient_vanishes_at_the_fit(spark, tiny):
    coefs = wine.wine_logistic_coefficients(spark, tiny).collect()
    k = max(r.class_idx for r in coefs) + 1
    names = catalog.WINE_MEASUREMENTS
    w = np.zeros((k, len(names)))
    b = np.zeros(k)
    for r in coefs:
        if r.term == "intercept":
            b[r.class_idx] = r.coefficient
        else:
            w[r.class_idx, names.index(r.term)] = r.coefficient
    scored = {r.sample_id: r for r in wine.wine_logistic_probabilities(spark, tiny).collect()}
    rows = wine.complete_wine(spark, tiny).collect()
    x = np.array([[r[c] for c in names] for r in rows])
    y = np.array([int(scored[r.sample_id].label) for r in rows])
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    assert np.allclose(p, np.array([scored[r.sample_id].probability for r in rows]), atol=1e-6)
    onehot = np.eye(k)[y]
    sx = x.std(axis=0)
    # Gradient of the mean log-loss with respect to the weights of standardised features.
    grad_std = ((p - onehot).T @ (x / sx)) / len(y)
    assert np.max(np.abs(grad_std)) < 1e-3
    assert np.max(np.abs((p - onehot).mean(axis=0))) < 1e-4


def test_wine_pca_matches_numpy(spark, odd):
    from tabula.operators.cleaning import drop_missing

    # Every row complete in the 11 measurements counts, repeats included.
    rows = drop_missing(wine.wine(spark, odd), catalog.WINE_MEASUREMENTS).collect()
    got = {r.sample_id: r.pca[0] for r in wine.wine_project_pca(spark, odd).collect()}
    x = np.array([[r[c] for c in catalog.WINE_MEASUREMENTS] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    lead = vecs[:, np.argmax(vals)]
    if lead[np.argmax(np.abs(lead))] < 0:
        lead = -lead
    assert len(got) == len({r.sample_id for r in rows})
    assert np.allclose([got[r.sample_id] for r in rows], x @ lead, rtol=1e-6, atol=1e-6)


def test_one_vs_rest_matches_pairwise_counts(spark, tiny):
    import itertools

    result = wine.logistic_holdout(spark, tiny)
    rows = result["test_scored"].select("label", "probabilities").collect()
    out = {r.class_idx: r for r in wine.wine_quality_one_vs_rest_auc(spark, tiny).collect()}
    for c, name in enumerate(result.labels):
        pos = [r.probabilities[c] for r in rows if r.label == c]
        neg = [r.probabilities[c] for r in rows if r.label != c]
        assert out[c].n_pos == len(pos) and out[c].quality == name
        if not pos or not neg:
            assert out[c].auc_roc is None
            continue
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert abs(out[c].auc_roc - wins / (len(pos) * len(neg))) < 1e-9


def _majority_share(values) -> float:
    from collections import Counter

    counts = Counter(values)
    return max(counts.values()) / len(values)


def test_tree_holdout_accuracy_and_test_error(spark, small):
    pred = neo.neo_tree_holdout(spark, small).collect()
    acc = sum(r.label == r.predicted_label for r in pred) / len(pred)
    err = neo.neo_tree_test_error(spark, small).first()
    assert abs(err.accuracy - acc) < 1e-12 and abs(err.test_error - (1 - acc)) < 1e-12
    assert acc > _majority_share([r.label for r in pred])


def test_logistic_jobs_beat_the_majority_class(spark, small):
    out = cells.cell_class_logistic(spark, small).first()
    assert out.ratio_correct > 0.5
    fit = survey.survey_fndx_logistic(spark, small).collect()
    acc = sum(r.label == r.prediction for r in fit) / len(fit)
    assert acc >= _majority_share([r.label for r in fit])


def test_quarantine_splits_every_row_once(spark, odd):
    total = neo.approaches(spark, odd).count()
    assert neo.neo_quarantine_passing(spark, odd).count() + neo.neo_quarantine_incomplete(spark, odd).count() == total


def test_forest_importances_are_a_distribution(spark, tiny):
    rows = neo.neo_forest_feature_importances(spark, tiny).collect()
    assert [r.feature for r in rows] == neo.FOREST_FEATURES
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_grade_regression_keeps_the_grade_scale(spark, tiny):
    coefs = {r.term: r.coefficient for r in wine.wine_grade_regression_coefficients(spark, tiny).collect()}
    x, y = _complete_wine_arrays(spark, tiny)
    assert list(coefs)[:11] == catalog.WINE_MEASUREMENTS
    # With strong penalty the intercept stays near the mean grade of the training rows.
    assert 3.0 <= coefs["intercept"] + sum(coefs[c] * x[:, i].mean() for i, c in enumerate(catalog.WINE_MEASUREMENTS)) <= 8.0


def test_tree_leaves_predict_the_majority_of_their_rows(spark, small):
    from collections import Counter

    from tabula.operators.cleaning import drop_missing

    nodes = {n.node: n for n in neo.neo_tree_structure(spark, small).collect()}
    rows = drop_missing(neo.approaches(spark, small), ["label", *catalog.NEO_FEATURES]).collect()
    # Nodes are numbered in preorder, so a node's left child is the next number.
    for leaf in (n for n in nodes.values() if n.feature is None):
        path, node = [], leaf
        while node.parent is not None:
            parent = nodes[node.parent]
            path.append((parent.feature, parent.threshold, node.node == parent.node + 1))
            node = parent
        reached = [
            r for r in rows
            if all((r[f] <= t) == went_left for f, t, went_left in path)
        ]
        if reached:
            counts = Counter(str(r.label).lower() for r in reached)
            top = max(counts.values())
            assert counts[leaf.prediction] == top


def test_confusion_table_adds_up_to_the_outcomes(spark, tiny):
    conf = wine.wine_logistic_holdout_confusion(spark, tiny).collect()
    out = wine.wine_logistic_holdout(spark, tiny).first()
    assert sum(r.n for r in conf) == out.total
    assert sum(r.n for r in conf if r.label == r.prediction) == out.correct
    assert sum(r.n for r in conf if r.prediction == 0 and r.label != 0) == out.pred0_wrong
