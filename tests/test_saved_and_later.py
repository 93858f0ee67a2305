"""Jobs that save a model for later rows, watch the feed over time or start from a file."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabula import catalog
from tabula.operators.drift import distribution_drift
from tabula.plans import neo, wine, workflows


def _optimum(x, y, classes):
    """Softmax weights on the original scale by damped Newton steps; the last class is the reference."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.hstack([(x - mean) / std, np.ones((len(x), 1))])
    d, k = z.shape[1], classes - 1
    theta, onehot = np.zeros((k, d)), np.eye(classes)[y]

    def loss(t):
        s = np.hstack([z @ t.T, np.zeros((len(z), 1))])
        top = s.max(axis=1, keepdims=True)
        logs = s - top - np.log(np.exp(s - top).sum(axis=1, keepdims=True))
        return -logs[np.arange(len(y)), y].mean(), np.exp(logs)

    value, p = loss(theta)
    for _ in range(200):
        grad = ((p - onehot)[:, :k].T @ z / len(z)).ravel()
        if np.abs(grad).max() < 1e-10:
            break
        hess = np.block([
            [(z * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ z / len(z) for j in range(k)] for i in range(k)
        ])
        step, size = np.linalg.lstsq(hess, grad, rcond=None)[0].reshape(k, d), 1.0
        while size > 1e-8 and loss(theta - size * step)[0] > value:
            size /= 2
        theta = theta - size * step
        value, p = loss(theta)
    full = np.vstack([theta, np.zeros(d)])
    full -= full.mean(axis=0)
    return full[:, :-1] / std


def test_softmax_weights_are_the_optimum(spark, small):
    result = wine.converged_logistic(spark, small)
    names = catalog.WINE_MEASUREMENTS
    rows = wine.complete_wine(spark, small).select(*names, "quality").collect()
    x = np.array([r[:11] for r in rows])
    y = np.array([result.labels.index(str(r.quality)) for r in rows])
    expected = _optimum(x, y, len(result.labels))
    got = np.zeros_like(expected)
    for r in result["coefficients"].where("term <> 'intercept'").collect():
        got[r.class_idx, names.index(r.term)] = r.coefficient
    assert (np.abs(got - expected).max(axis=0) <= 1e-3 * np.abs(expected).max(axis=0)).all()


def test_saved_regression_grades_every_raw_sample(spark, odd):
    raw = wine.wine(spark, odd)
    scored = wine.wine_saved_model_scores(spark, odd)
    assert scored.count() == raw.count()
    unscored = scored.where("prediction IS NULL").count()
    assert unscored == raw.count() - wine.cleaning.drop_missing(raw, catalog.WINE_MEASUREMENTS).count()
    expected = {r.sample_id: r.prediction for r in wine.wine_score_regression(spark, odd).collect()}
    got = {r.sample_id: r.prediction for r in scored.where("prediction IS NOT NULL").collect()}
    assert all(got[i] == pytest.approx(p, abs=1e-9) for i, p in expected.items())


def test_report_from_a_file_equals_the_report_from_the_table(spark, odd, scratch):
    samples = wine.wine(spark, odd)
    # The columns stand in another order than in the table.
    names = [(F.col(c).alias(n)) for n, c in reversed(wine.CSV_NAMES.items())]
    samples.select("quality", *names).write.option("header", True).csv(f"{scratch}/wine")
    got = wine.wine_csv_report(spark, f"{scratch}/wine").first()
    expected = wine.wine_linear_report(spark, odd).first()
    assert got.n == expected.n
    assert (got.rmse, got.r2) == pytest.approx((expected.rmse, expected.r2), rel=1e-6)


def test_number_files_set_odd_lines_aside_whole(spark, scratch):
    from tabula.sources import ingest_numbers

    with open(f"{scratch}/in.csv", "w") as f:
        f.write('a,"b c"\n1,2e3\n1,2,3\n1\n1,\n1,2,\nNaN,1\n"4",.5\n7d,1\n1,2e3\n')
    clean, rejected = ingest_numbers(spark, f"{scratch}/in.csv", f"{scratch}/out")
    assert clean.columns == ["a", "b c"]
    assert sorted(map(tuple, clean.collect())) == [(1.0, 2000.0), (1.0, 2000.0), (4.0, 0.5)]
    assert sorted(map(tuple, rejected.collect())) == [
        ("1", "fields"), ("1,", "number"), ("1,2,", "fields"), ("1,2,3", "fields"), ("7d,1", "number"), ("NaN,1", "number"),
    ]


def test_a_data_line_equal_to_the_header_is_set_aside(spark, scratch):
    from pyspark.sql import types as T

    from tabula.sources import ingest_csv, ingest_numbers

    for _ in range(2):  # every file has a header of its own
        spark.createDataFrame([("a,b",), ("1,2",), ("a,b",)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
    clean, rejected = ingest_numbers(spark, f"{scratch}/in", f"{scratch}/numbers")
    assert [tuple(r) for r in clean.collect()] == [(1.0, 2.0)] * 2
    assert [tuple(r) for r in rejected.collect()] == [("a,b", "number")] * 2
    clean, rejected = ingest_csv(spark, f"{scratch}/in", T.StructType.fromDDL("a int, b double"), f"{scratch}/typed")
    assert [tuple(r) for r in clean.collect()] == [(1, 2.0)] * 2
    assert [tuple(r) for r in rejected.collect()] == [("a,b", "unparsable")] * 2


def test_backtest_learns_from_earlier_years_only(spark, small):
    rows = {(r.test_year, r.inputs): r for r in neo.neo_history_backtest(spark, small).collect()}
    feed = neo.approaches(spark, small).toPandas()
    firsts = feed.sort_values("ingested_at").drop_duplicates("approach_id")
    years = firsts.dropna(subset=["label", *catalog.NEO_FEATURES])["ingested_at"].dt.year.value_counts().sort_index()
    assert sorted(rows) == sorted((y, i) for y in years.index[1:] for i in ("measures", "measures_and_history"))
    for (year, _), r in rows.items():
        assert (r.n_train, r.n_test) == (years[years.index < year].sum(), years[year])
        assert 0 <= r.weighted_f1 <= 1 and 0 <= r.accuracy <= 1


def test_a_later_period_does_not_change_an_earlier_one(spark):
    rows = spark.range(900).select(
        (F.col("id") % 3).cast("int").alias("year"), F.rand(1).alias("a"), F.rand(2).alias("b"), (F.rand(1) > 0.6).alias("flag")
    )
    test = lambda df: workflows.forest_backtest(df, {"a": ["a"], "both": ["a", "b"]}, "flag", "year", num_trees=3).collect()
    whole = test(rows)
    assert [(r.year, r.inputs, r.n_train, r.n_test) for r in whole] == [
        (1, "a", 300, 300), (1, "both", 300, 300), (2, "a", 600, 300), (2, "both", 600, 300)
    ]
    assert test(rows.where("year < 2")) == whole[:2]
    assert test(rows.where("year = 0")) == []


def test_fits_that_share_a_layout_grow_the_same_forest(spark, small):
    alone = neo.neo_forest_holdout(spark, small).first()
    shared = neo.neo_forest_feature_ablation(spark, small).where("feature_set = 'all_with_id'").first()
    assert (alone.n_test, alone.weighted_f1, alone.accuracy) == (shared.n_test, shared.weighted_f1, shared.accuracy)


def test_penalty_search_chooses_a_model_that_learned_something(spark, small):
    rows = wine.wine_penalty_search(spark, small).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 5 and len(chosen) == 1
    assert chosen[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert [r.test_accuracy is None for r in rows] == [not r.chosen for r in rows]
    grades = [r.quality for r in wine.complete_wine(spark, small).select("quality").collect()]
    assert chosen[0].test_accuracy > max(map(grades.count, set(grades))) / len(grades)


def test_incomplete_rows_fail_unless_dropped(spark, odd):
    with pytest.raises(Exception, match="(?i)null|nan"):
        workflows.logistic_in_sample(wine.wine(spark, odd).where("quality IS NOT NULL"), catalog.WINE_MEASUREMENTS, "quality", max_iter=2)
    result = workflows.logistic_in_sample(
        wine.wine(spark, odd), catalog.WINE_MEASUREMENTS, "quality", max_iter=2, drop_incomplete=True
    )
    assert result["scored"].count() == wine.complete_wine(spark, odd).count()


def test_saved_forecast_equals_the_fitted_one_and_beats_the_majority(spark, small, scratch):
    reports = neo.approaches(spark, small)
    model = neo.train_forecast(reports.where(f"ingested_at < {neo.TRAINING_END}"))
    model.write().save(f"{scratch}/model")
    later = reports.where(f"ingested_at >= {neo.TRAINING_END}")
    fitted = sorted((r.approach_id, r.ingested_at, str(r.predicted_label)) for r in neo.forecast(model, later).collect())
    loaded = neo.forecast(PipelineModel.load(f"{scratch}/model"), later.drop("label")).collect()
    assert fitted == sorted((r.approach_id, r.ingested_at, str(r.predicted_label)) for r in loaded)
    rows = neo.forecast(model, later).where("label IS NOT NULL").collect()
    right = sum(str(r.label).lower() == r.predicted_label for r in rows)
    hazards = sum(r.label for r in rows)
    assert right > max(hazards, len(rows) - hazards)


def _distance(a, b):
    at = np.concatenate([a, b])
    share = lambda v: np.searchsorted(np.sort(v), at, side="right") / len(v)
    return np.abs(share(a) - share(b)).max()


@pytest.mark.parametrize("ranges", [1, 3, 256])
def test_drift_is_the_exact_distance(spark, ranges):
    rng = np.random.default_rng(4)
    base = np.round(rng.normal(size=400), 1)
    months = {1: np.round(rng.normal(0.5, 2, size=90), 1), 2: np.array([9.0]), 3: np.array([-9.0, 0.0, 0.0])}
    rows = [(None, float(v)) for v in base] + [(m, float(v)) for m, vs in months.items() for v in vs]
    rows += [(1, None), (1, float("nan")), (4, None)]
    df = spark.createDataFrame(rows, "month int, x double")
    got = {r.period: r for r in distribution_drift(df, ["x"], "month", ranges=ranges).collect()}
    assert {m: (r.n, r.missing) for m, r in got.items()} == {1: (90, 2), 2: (1, 0), 3: (3, 0), 4: (0, 1)}
    assert got[4].ks is None
    for m, values in months.items():
        assert got[m].ks == pytest.approx(_distance(values, base), abs=1e-12)


def test_feature_drift_on_the_feed(spark, odd):
    got = neo.neo_feature_drift(spark, odd).collect()
    feed = neo.approaches(spark, odd).toPandas()
    later = feed.ingested_at >= "2026-01-01"
    month = feed.ingested_at.dt.strftime("%Y-%m-01")
    assert len(got) == 5 * month[later].nunique()
    for r in got:
        values = feed[r.feature].astype(float)
        own = values[later & (month == str(r.month))]
        assert (r.n, r.missing) == (own.notna().sum(), own.isna().sum())
        assert r.ks == pytest.approx(_distance(own.dropna().to_numpy(), values[~later].dropna().to_numpy()), abs=1e-12)
