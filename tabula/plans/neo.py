"""Jobs over the asteroid close-approach feed (``neo_approaches``).

The feed is dirty in the ways real feeds are: exact replays, revised reports
of an approach under the same ``approach_id`` with a later ``ingested_at``,
late arrivals, NULLs and NaNs, dirty spellings, and one object (``id``)
holding a large share of all rows.  The current-version table keeps the
latest report per approach.  The hazard models learn the ``label`` flag.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; where
SQL can state a job's answer, a DuckDB query (``*_SQL``) sits next to it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import catalog
from tabula.catalog import NEO_FEATURES
from tabula.functions.flags import flag_to_int, flag_to_text, replace_exact
from tabula.operators import cleaning, features, inspection, metrics, models
from tabula.operators.drift import distribution_drift
from tabula.operators.history import first_versions, prior_totals
from tabula.operators.quarantine import quarantine
from tabula.operators.split import assign_part
from tabula.operators.versions import latest_versions, write_current
from tabula.plans import workflows
from tabula.plans.sqltext import is_nan
from tabula.session import fresh_dir, write_and_reload
from tabula.streaming import ingest_current, read_current, score_stream

TABLE = "neo_approaches"
# Forest features in the order the models use; the object id is one of them.
FOREST_FEATURES = ["id", *NEO_FEATURES]
# The feature sets compared against each other for the forest.
FOREST_FEATURE_SETS = {
    "diameters": ["est_diameter_min", "est_diameter_max"],
    "diameters_magnitude": ["est_diameter_min", "est_diameter_max", "absolute_magnitude"],
    "all": list(NEO_FEATURES),
    "without_miss_distance": [c for c in NEO_FEATURES if c != "miss_distance"],
    "all_with_id": ["id", *NEO_FEATURES],
}
FOREST_SPLIT = (0.85, 0.15)
FOREST_SEED = 5043
TREE_SPLIT = (0.7, 0.3)
TREE_SEED = 2210


def approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, TABLE)


# --- current versions ---------------------------------------------------------------


def current_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report of every approach (not written)."""
    return latest_versions(approaches(spark, data_dir), "approach_id", "ingested_at")


def neo_current_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current table (one row per approach_id, latest ingested_at) and read it back."""
    return write_current(
        approaches(spark, data_dir),
        fresh_dir(spark, "neo-current"),
        key="approach_id",
        order="ingested_at",
    )


NEO_CURRENT_APPROACHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY approach_id ORDER BY ingested_at DESC) AS rn
  FROM neo_approaches
) WHERE rn = 1
"""


# --- flags, filters, projections and counts ----------------------------------------


def neo_cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hazard flag as 0/1 and as lower-case text, per row."""
    df = approaches(spark, data_dir)
    return df.select(
        "approach_id",
        "ingested_at",
        flag_to_int("label").alias("label_int"),
        flag_to_text("label").alias("label_text"),
    )


NEO_CAST_LABEL_SQL = """
SELECT approach_id, ingested_at, CAST(label AS INTEGER) AS label_int,
       lower(CAST(label AS VARCHAR)) AS label_text
FROM neo_approaches
"""


def neo_label_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The textual flag with exactly ``true`` rewritten to ``1``; other values pass through."""
    df = approaches(spark, data_dir)
    return df.select(
        "approach_id",
        "ingested_at",
        replace_exact(flag_to_text("label"), "true", "1").alias("label_code"),
    )


NEO_LABEL_TO_TEXT_SQL = """
SELECT approach_id, ingested_at,
       CASE WHEN lower(CAST(label AS VARCHAR)) = 'true' THEN '1'
            ELSE lower(CAST(label AS VARCHAR)) END AS label_code
FROM neo_approaches
"""


def neo_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth approaches (exact spelling) neither flagged hazardous nor on the sentry list."""
    df = approaches(spark, data_dir)
    return cleaning.filter_rows(
        df,
        F.col("orbiting_body") == F.lit("Earth"),
        ~F.col("label"),
        ~F.col("sentry_object"),
    )


NEO_FILTER_ROWS_SQL = """
SELECT * FROM neo_approaches
WHERE orbiting_body = 'Earth' AND NOT label AND NOT sentry_object
"""


def neo_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key and the five numeric features, in model order."""
    return cleaning.select_columns(approaches(spark, data_dir), ["approach_id", *NEO_FEATURES])


NEO_SELECT_FEATURES_SQL = f"SELECT approach_id, {', '.join(NEO_FEATURES)} FROM neo_approaches"


def neo_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and the rows matching each flag predicate, in one pass."""
    return metrics.count_rows(
        approaches(spark, data_dir),
        {
            "hazardous": F.col("label"),
            "not_hazardous": ~F.col("label"),
            "sentry": F.col("sentry_object"),
            "earth": F.col("orbiting_body") == F.lit("Earth"),
        },
    )


NEO_COUNT_ROWS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE label) AS hazardous,
       count(*) FILTER (WHERE NOT label) AS not_hazardous,
       count(*) FILTER (WHERE sentry_object) AS sentry,
       count(*) FILTER (WHERE orbiting_body = 'Earth') AS earth
FROM neo_approaches
"""


def incomplete_checks():
    """The reasons a row is unusable for the hazard models, in priority order."""
    return [
        ("label_missing", F.col("label").isNull()),
        ("diameter_missing", F.col("est_diameter_min").isNull() | F.col("est_diameter_max").isNull()),
        ("velocity_missing", F.col("relative_velocity").isNull()),
        ("miss_distance_missing", F.col("miss_distance").isNull()),
        ("magnitude_missing", F.col("absolute_magnitude").isNull() | F.isnan("absolute_magnitude")),
    ]


def neo_quarantine_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable rows, with all their columns and the first failing reason; return the reasons.

    The passing rows are the model input; they are not written here.
    """
    _, failed = quarantine(approaches(spark, data_dir), incomplete_checks())
    path = fresh_dir(spark, "neo-quarantine")
    failed.write.parquet(path)
    return spark.read.parquet(path).select("approach_id", "ingested_at", "reason")


NEO_QUARANTINE_INCOMPLETE_SQL = f"""
SELECT approach_id, ingested_at,
  CASE WHEN label IS NULL THEN 'label_missing'
       WHEN est_diameter_min IS NULL OR est_diameter_max IS NULL THEN 'diameter_missing'
       WHEN relative_velocity IS NULL THEN 'velocity_missing'
       WHEN miss_distance IS NULL THEN 'miss_distance_missing'
       WHEN absolute_magnitude IS NULL OR {is_nan('absolute_magnitude')} THEN 'magnitude_missing'
  END AS reason
FROM neo_approaches
WHERE label IS NULL OR est_diameter_min IS NULL OR est_diameter_max IS NULL
   OR relative_velocity IS NULL OR miss_distance IS NULL
   OR absolute_magnitude IS NULL OR {is_nan('absolute_magnitude')}
"""


def neo_quarantine_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approach rows that pass every completeness check, unchanged: the model input."""
    passed, _ = quarantine(approaches(spark, data_dir), incomplete_checks())
    return passed


NEO_QUARANTINE_PASSING_SQL = f"""
SELECT * FROM neo_approaches
WHERE label IS NOT NULL AND est_diameter_min IS NOT NULL AND est_diameter_max IS NOT NULL
  AND relative_velocity IS NOT NULL AND miss_distance IS NOT NULL
  AND absolute_magnitude IS NOT NULL AND NOT {is_nan('absolute_magnitude')}
"""


def neo_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 70/30 split by approach_id, seed 2210: part 0 trains, part 1 tests."""
    df = approaches(spark, data_dir).select("approach_id", "ingested_at")
    return assign_part(df, (0.7, 0.3), 2210, "approach_id", out="part")


NEO_SPLIT_ROWS_SQL = """
SELECT approach_id, ingested_at,
  CASE WHEN ('0x' || substr(md5('2210:' || CAST(approach_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000
       THEN 0 ELSE 1 END AS part
FROM neo_approaches
"""


# --- forests ------------------------------------------------------------------------


def _forest_holdout(df: DataFrame) -> DataFrame:
    return workflows.forest_holdout(
        df, FOREST_FEATURES, "label", key="approach_id",
        weights=FOREST_SPLIT, seed=FOREST_SEED, num_trees=20, max_depth=5,
    )["metrics"]


def neo_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 20-tree forest on an 85/15 keyed hold-out: n_test, weighted_f1, accuracy."""
    return _forest_holdout(approaches(spark, data_dir))


def neo_current_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest hold-out on the current approaches instead of the raw feed."""
    return _forest_holdout(neo_current_approaches(spark, data_dir))


def neo_forest_depth_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest at maximum depth 4 and 5 on one shared hold-out."""
    sweep = workflows.forest_sweep(
        approaches(spark, data_dir), {"all_with_id": FOREST_FEATURES}, "label", key="approach_id",
        depths=(4, 5), weights=FOREST_SPLIT, seed=FOREST_SEED,
    )
    return sweep.select("max_depth", "n_test", "weighted_f1", "accuracy")


def neo_forest_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest on five feature sets over the same rows and the same hold-out."""
    sweep = workflows.forest_sweep(
        approaches(spark, data_dir), FOREST_FEATURE_SETS, "label", key="approach_id",
        depths=(5,), weights=FOREST_SPLIT, seed=FOREST_SEED,
    )
    return sweep.select("feature_set", "n_test", "weighted_f1", "accuracy")


def fit_scoring_forest(spark: SparkSession, data_dir: str):
    """The seeded forest fitted on every complete row, with those rows."""
    df = workflows.forest_prepare(approaches(spark, data_dir), FOREST_FEATURES, "label")
    df = features.assemble_features(df, FOREST_FEATURES)
    return models.fit_forest(df, num_trees=20, max_depth=5, seed=FOREST_SEED), df


def neo_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row scored by the forest: class scores, probabilities, prediction."""
    model, df = fit_scoring_forest(spark, data_dir)
    scored = models.score_classification(model, df)
    return scored.select(
        "approach_id", "ingested_at", "label", "raw_scores",
        F.col("probabilities").alias("probability"), "prediction",
    )


def neo_forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature contributes to the forest's splits (importances sum to 1)."""
    model, _ = fit_scoring_forest(spark, data_dir)
    weights = model.featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(FOREST_FEATURES, weights)]
    return spark.createDataFrame(rows, "feature string, importance double")


# --- a single tree ------------------------------------------------------------------


def tree_holdout(spark: SparkSession, data_dir: str) -> workflows.Result:
    """The depth-3 tree hold-out; the tree and its label decoder are saved together."""
    result = workflows.tree_holdout(
        approaches(spark, data_dir), NEO_FEATURES, "label", key="approach_id",
        weights=TREE_SPLIT, seed=TREE_SEED, max_depth=3, max_categories=4,
    )
    result.model.write().save(fresh_dir(spark, "neo-tree-model"))
    return result


def neo_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 tree on a 70/30 keyed hold-out; test rows with the flag and its decoded prediction."""
    pred = tree_holdout(spark, data_dir)["test_predictions"]
    return pred.select(
        "approach_id", "ingested_at", flag_to_text("label").alias("label"),
        F.col("predictedLabel").alias("predicted_label"),
    )


def neo_tree_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and test error (1 − accuracy) of the depth-3 tree hold-out."""
    return tree_holdout(spark, data_dir)["metrics"]


def neo_tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 Gini tree on all complete rows as a node table."""
    df = cleaning.drop_missing(approaches(spark, data_dir), ["label", *NEO_FEATURES])
    df, indexer = features.index_labels(df, "label", out="label_index")
    labels = features.dictionary_labels(indexer)
    df = features.assemble_features(df, NEO_FEATURES, out="raw_features")
    df, _ = features.index_categoricals(df, "raw_features", out="features", max_categories=4)
    tree = models.fit_tree(df, max_depth=3, max_bins=32, seed=TREE_SEED, label="label_index")
    nodes = inspection.tree_structure(spark, tree, NEO_FEATURES, labels)
    return nodes.select("node", "parent", "depth", "feature", "threshold", "prediction")


#: Reports that arrived before this moment train the forecast; later ones are forecast.
TRAINING_END = "TIMESTAMP '2026-01-01 00:00:00+00:00'"


def train_forecast(past: DataFrame) -> PipelineModel:
    """The depth-3 hazard tree on all complete past reports, from raw columns to the flag as text."""
    past = cleaning.drop_missing(past, ["label", *NEO_FEATURES])
    past, indexer = features.index_labels(past, "label", out="label_index")
    return workflows.tree_pipeline(past, NEO_FEATURES, features.dictionary_labels(indexer), past)


def forecast(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """``predicted_label`` of every report; NULL if a feature is missing."""
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(c) for c in NEO_FEATURES])
    return model.transform(reports).select(
        *reports.columns, F.when(complete, F.col("predictedLabel")).alias("predicted_label")
    )


def neo_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hazard tree on past reports, save it, and let the saved model flag every later report."""
    reports = approaches(spark, data_dir)
    path = fresh_dir(spark, "neo-forecast-model")
    train_forecast(reports.where(f"ingested_at < {TRAINING_END}")).write().save(path)
    later = reports.where(f"ingested_at >= {TRAINING_END}").select("approach_id", "ingested_at", *NEO_FEATURES)
    return forecast(PipelineModel.load(path), later).select("approach_id", "ingested_at", "predicted_label")


def utc_day(time: str) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def neo_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far each model input has moved from the forecast's training period."""
    month = F.when(F.expr(f"ingested_at >= {TRAINING_END}"), F.trunc(utc_day("ingested_at"), "month"))
    rows = approaches(spark, data_dir).select(month.alias("month"), *NEO_FEATURES)
    return distribution_drift(rows, NEO_FEATURES, "month").withColumnRenamed("period", "month")


# --- objects ------------------------------------------------------------------------

#: What earlier reports say about an approach's object.
HISTORY = ["prior_approaches", "prior_hazardous", "prior_closest", "prior_latest"]


def _with_history(firsts: DataFrame) -> DataFrame:
    """First reports with totals over what had arrived about the same object strictly before them."""
    totals = {
        "prior_approaches": ("sum", F.lit(1)),
        "prior_hazardous": ("sum", F.col("label").cast("int")),
        "prior_closest": ("min", F.nanvl("miss_distance", F.lit(None).cast("double"))),
        "prior_latest": ("max", F.col("approach_time")),
    }
    counts = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("prior_approaches", "prior_hazardous")}
    return prior_totals(firsts, "id", "ingested_at", totals).withColumns(counts)


def neo_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approach with what earlier first reports had said about its object.

    Only what had arrived strictly before the approach's own first report counts,
    so the columns can feed a model without leaking later knowledge.
    """
    reports = approaches(spark, data_dir).select(
        "approach_id", "id", "ingested_at", "label", "miss_distance", "approach_time"
    )
    return _with_history(first_versions(reports, "approach_id", "ingested_at")).select(
        "approach_id", "id", "ingested_at", "label", *HISTORY
    )


def neo_history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year, how well a forest trained on earlier first reports flags hazards, with and without history."""
    reports = approaches(spark, data_dir).select("approach_id", "id", "ingested_at", "label", "approach_time", *NEO_FEATURES)
    known = _with_history(first_versions(reports, "approach_id", "ingested_at"))
    rows = known.select(F.year(utc_day("ingested_at")).alias("test_year"), "label", *NEO_FEATURES, *HISTORY[:2])
    return workflows.forest_backtest(
        write_and_reload(rows, fresh_dir(spark, "neo-backtest")),
        {"measures": NEO_FEATURES, "measures_and_history": [*NEO_FEATURES, *HISTORY[:2]]},
        "label", period="test_year", seed=FOREST_SEED, num_trees=20, max_depth=5,
    )


NEO_HISTORY_FEATURES_SQL = """
WITH firsts AS (
  SELECT DISTINCT approach_id, id, ingested_at, label, approach_time,
         CASE WHEN lower(CAST(miss_distance AS VARCHAR)) <> 'nan' THEN miss_distance END AS distance
  FROM neo_approaches QUALIFY rank() OVER (PARTITION BY approach_id ORDER BY ingested_at) = 1
)
SELECT approach_id, id, ingested_at, label,
       count(*) OVER before AS prior_approaches,
       count(*) FILTER (WHERE label) OVER before AS prior_hazardous,
       min(distance) OVER before AS prior_closest,
       max(approach_time) OVER before AS prior_latest
FROM firsts
WINDOW before AS (PARTITION BY id ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Full-width Latin letters and the plain ones they stand for.
FULL_WIDTH = "".join(chr(0xFF21 + i) for i in range(26)) + "".join(chr(0xFF41 + i) for i in range(26))
PLAIN = ascii_uppercase + ascii_lowercase


def planet() -> Column:
    """The planet's name in plain lower-case letters, without white space around it."""
    return F.lower(F.regexp_replace(F.translate("orbiting_body", FULL_WIDTH, PLAIN), r"(?U)^\s+|\s+$", ""))


def neo_object_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object and planet: how often, when and how near they met, from current reports only."""
    met = F.when(F.col("miss_distance").isNotNull() & ~F.isnan("miss_distance"), F.struct("miss_distance", "approach_id"))
    return (
        current_approaches(spark, data_dir)
        .groupBy("id", planet().alias("body"))
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.count_if("label").alias("hazardous"),
            F.min("approach_time").alias("first_approach"),
            F.max("approach_time").alias("last_approach"),
            F.min(met).alias("closest"),
        )
        .select(
            "id", "body", "approaches", "hazardous", "first_approach", "last_approach",
            F.col("closest.miss_distance").alias("closest_distance"),
            F.col("closest.approach_id").alias("closest_approach_id"),
        )
    )


NEO_OBJECT_ENCOUNTERS_SQL = f"""
WITH met AS (
  SELECT *, lower(trim(translate(orbiting_body, '{FULL_WIDTH}', '{PLAIN}'))) AS body,
         CASE WHEN lower(CAST(miss_distance AS VARCHAR)) <> 'nan' THEN miss_distance END AS distance
  FROM ({NEO_CURRENT_APPROACHES_SQL})
)
SELECT id, body, count(*) AS approaches, count(*) FILTER (WHERE label) AS hazardous,
       min(approach_time) AS first_approach, max(approach_time) AS last_approach,
       min(distance) AS closest_distance,
       first(approach_id ORDER BY distance, approach_id) FILTER (WHERE distance IS NOT NULL) AS closest_approach_id
FROM met GROUP BY id, body
"""


# --- streams ------------------------------------------------------------------------

#: Files in a micro-batch, so that a backlog is worked off, and retried, in parts.
FILES_PER_BATCH = 256


def neo_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the current-approach table and return the table."""
    root = fresh_dir(spark, "neo-stream-ingest")
    ingest_current(
        spark,
        source=catalog.table_path(data_dir, TABLE),
        schema=catalog.NEO_APPROACHES,
        table_path=f"{root}/table",
        checkpoint_path=f"{root}/checkpoint",
        key="approach_id",
        order="ingested_at",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return read_current(
        spark, f"{root}/table", key="approach_id", order="ingested_at", schema=catalog.NEO_APPROACHES
    )


def neo_stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed as a stream with a forest fitted once beforehand; return the scores."""
    model, _ = fit_scoring_forest(spark, data_dir)
    root = fresh_dir(spark, "neo-stream-score")
    model_path = f"{root}/model"
    model.write().save(model_path)
    return score_stream(
        spark,
        source=catalog.table_path(data_dir, TABLE),
        schema=catalog.NEO_APPROACHES,
        model_path=model_path,
        required=["label", *FOREST_FEATURES],
        feature_cols=FOREST_FEATURES,
        keep=["approach_id", "ingested_at"],
        output_path=f"{root}/scores",
        checkpoint_path=f"{root}/checkpoint",
    )
