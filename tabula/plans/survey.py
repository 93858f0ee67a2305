"""Jobs over raw whitespace-aligned survey lines (``survey_lines``).

Each line holds 14 whole-number fields separated by runs of blanks or tabs,
after leading blanks.  ``.`` marks a missing field; some lines are short or
empty.  ``FNDX`` is the 0/1 outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula import catalog
from tabula.catalog import SURVEY_FIELDS, SURVEY_RECORD
from tabula.operators import cleaning, features
from tabula.plans import workflows
from tabula.session import fresh_dir, write_and_reload
from tabula.sources.lines import parse_whitespace

TABLE = "survey_lines"
MISSING = "."
SENTINEL = -1.0
# Predictors of FNDX: every field but the identifiers STR, OBS and the outcome.
FNDX_FEATURES = ["AGMT", "HIGD", "DEG", "CHK", "AGP1", "AGMN", "NLV", "LIV", "WT", "AGLP", "MST"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, TABLE)


def survey_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as the declared record of 14 nullable doubles; markers and non-numbers are NULL."""
    return parse_whitespace(lines(spark, data_dir), SURVEY_RECORD)


def _token(i: int) -> str:
    return f"regexp_extract_all(value, '\\S+')[{i + 1}]"


SURVEY_LINES_PARSE_SQL = (
    "SELECT line_no, "
    + ", ".join(f"TRY_CAST({_token(i)} AS DOUBLE) AS {n}" for i, n in enumerate(SURVEY_FIELDS))
    + " FROM survey_lines"
)


def encoded(df: DataFrame) -> DataFrame:
    return parse_whitespace(df, SURVEY_FIELDS, missing=[MISSING], sentinel=SENTINEL)


def survey_encode_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as 14 doubles with the ``.`` marker as −1; absent tokens stay NULL."""
    return encoded(lines(spark, data_dir))


SURVEY_ENCODE_MISSING_SQL = (
    "SELECT line_no, "
    + ", ".join(
        f"CASE WHEN {_token(i)} = '{MISSING}' THEN {SENTINEL} ELSE TRY_CAST({_token(i)} AS DOUBLE) END AS {n}"
        for i, n in enumerate(SURVEY_FIELDS)
    )
    + " FROM survey_lines"
)


def complete_records(df: DataFrame) -> DataFrame:
    return cleaning.drop_sentinel_rows(encoded(df), SURVEY_FIELDS, SENTINEL)


def written_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The complete records, parsed once and written to the shared folder for jobs that pass over them repeatedly."""
    return write_and_reload(complete_records(lines(spark, data_dir)), fresh_dir(spark, name))


def survey_drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose 14 fields are all present and above the sentinel."""
    return complete_records(lines(spark, data_dir))


SURVEY_DROP_SENTINEL_ROWS_SQL = (
    f"SELECT * FROM ({SURVEY_ENCODE_MISSING_SQL}) WHERE "
    + " AND ".join(f"{n} > {SENTINEL}" for n in SURVEY_FIELDS)
)


def survey_index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots with at most 4 distinct values re-indexed as categories; others pass through.

    The category map of each categorical slot is written as a table under the
    shared folder, next to the model's output.
    """
    df = features.assemble_features(written_records(spark, data_dir, "survey-records"), SURVEY_FIELDS, out="raw")
    indexed, model = features.index_categoricals(df, "raw", out="features", max_categories=4)
    features.category_maps(spark, model, SURVEY_FIELDS).write.parquet(
        fresh_dir(spark, "survey-category-maps")
    )
    return indexed.select("line_no", features.as_array("features").alias("features"))


SURVEY_INDEX_CATEGORICALS_SQL = f"""
WITH r AS ({SURVEY_DROP_SENTINEL_ROWS_SQL}),
long AS (
  SELECT line_no, unnest(range({len(SURVEY_FIELDS)})) AS pos, unnest([{", ".join(SURVEY_FIELDS)}]) AS v FROM r
),
stats AS (SELECT pos, count(DISTINCT v) AS k FROM long GROUP BY pos),
codes AS (
  SELECT pos, v,
         (row_number() OVER (PARTITION BY pos ORDER BY CASE WHEN v = 0 THEN 0 ELSE 1 END, v) - 1)::DOUBLE AS code
  FROM (SELECT DISTINCT pos, v FROM long)
)
SELECT l.line_no, list(CASE WHEN s.k <= 4 THEN c.code ELSE l.v END ORDER BY l.pos) AS features
FROM long l JOIN stats s USING (pos) JOIN codes c USING (pos, v)
GROUP BY l.line_no
"""


def survey_fndx_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression of FNDX's frequency rank, scored on the same records."""
    result = workflows.logistic_in_sample(
        written_records(spark, data_dir, "survey-records"), FNDX_FEATURES, "FNDX", max_iter=100
    )
    return result["scored"].select("line_no", "label", "prediction")
