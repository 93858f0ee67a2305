"""Jobs over raw comma-separated biopsy lines (``cell_lines``).

A line is a sample id, nine integer scores and a class (2 benign, 4
malignant).  ``?`` in the bare-nuclei field (field 6) marks a missing score.
Lines may be headers, cut short, empty, padded with blanks or carriage
returns, or carry trailing junk; parsing turns each into a numeric record
with NULLs where a field is unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import catalog
from tabula.catalog import CELL_FIELDS
from tabula.functions.numbers import parse_number
from tabula.functions.tokens import delimited_fields
from tabula.operators import cleaning
from tabula.plans import workflows
from tabula.session import fresh_dir, write_and_reload
from tabula.sources.lines import parse_delimited, reject_tokens

TABLE = "cell_lines"
# Field 6 (0-based) is the bare-nuclei score; "?" there marks it missing.
MARKER_FIELD = 6
MARKER = "?"
SCORES = CELL_FIELDS[:9]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, TABLE)


def parsed(df: DataFrame) -> DataFrame:
    """Numeric records of the lines whose bare-nuclei field is not the marker."""
    return parse_delimited(df, CELL_FIELDS, sep=",", skip=1, reject={MARKER_FIELD: MARKER})


def cell_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into the nine scores and the class; marked lines are rejected."""
    return parsed(lines(spark, data_dir))


def _field(i: int) -> str:
    return f"TRY_CAST(trim(f[{i + 1}], ' ' || chr(9) || chr(13)) AS DOUBLE)"


CELL_LINES_PARSE_SQL = (
    "SELECT line_no, "
    + ", ".join(f"{_field(i + 1)} AS {n}" for i, n in enumerate(CELL_FIELDS))
    + " FROM (SELECT line_no, string_split(value, ',') AS f FROM cell_lines)"
    + f" WHERE f[{MARKER_FIELD + 1}] IS DISTINCT FROM '{MARKER}'"
)


def cell_drop_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines minus those whose bare-nuclei field is exactly the marker."""
    return reject_tokens(lines(spark, data_dir), MARKER_FIELD, MARKER, sep=",")


CELL_DROP_TOKEN_ROWS_SQL = f"""
SELECT line_no, value FROM cell_lines
WHERE string_split(value, ',')[{MARKER_FIELD + 1}] IS DISTINCT FROM '{MARKER}'
"""


def cell_class_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic regression of the class on a 70/30 keyed hold-out; test outcomes and ROC area.

    The complete records are written once to the shared folder, so the label
    index, the fit and the evaluation read columns instead of re-parsing text.
    """
    records = write_and_reload(
        cleaning.drop_missing(parsed(lines(spark, data_dir)), CELL_FIELDS), fresh_dir(spark, "cell-records")
    )
    result = workflows.logistic_holdout(
        records, SCORES, "class", key="line_no",
        weights=(0.7, 0.3), seed=2210, max_iter=15, reg=0.3, l1_ratio=0.8,
    )
    return result["outcomes"]


def cell_sample_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose lines contradict each other: their lines, different records and different known classes.

    Only lines with a sample id and all ten fields after it count.  Equal records
    of a sample are counted before they are put together.
    """
    fields = F.transform(delimited_fields("value"), lambda field: F.btrim(field, F.lit(" \t\r")))
    split = lines(spark, data_dir).select(fields.alias("fields")).where("size(fields) >= 11 AND fields[0] RLIKE '^[0-9]+$'")
    records = split.select(
        F.get("fields", F.lit(0)).try_cast("bigint").alias("sample_id"), F.transform(F.slice("fields", 2, 10), lambda field: parse_number(field)).alias("record")
    ).where("sample_id IS NOT NULL")
    return (
        records.groupBy("sample_id", "record").agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("sample_id").agg(
            F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("records"), F.count_distinct(F.get("record", F.lit(9))).alias("classes")
        )
        .where("records > 1")
    )


CELL_SAMPLE_CONFLICTS_SQL = """
WITH f AS (SELECT list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS f FROM cell_lines),
r AS (
  SELECT CAST(f[1] AS BIGINT) AS sample_id,
         list_transform(f[2:11], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                                THEN TRY_CAST(x AS DOUBLE) END) AS record
  FROM f WHERE len(f) >= 11 AND regexp_full_match(f[1], '[0-9]+')
)
SELECT sample_id, count(*) AS lines, count(DISTINCT record) AS records, count(DISTINCT record[10]) AS classes
FROM r GROUP BY sample_id HAVING count(DISTINCT record) > 1
"""
