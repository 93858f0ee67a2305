"""Jobs over the possum field sheet (``possum_raw``).

The sheet is typed by hand: ``NA`` marks a missing age or foot length, the
population and sex are words (with occasional dirty spellings), and numbers
may arrive as text.  Cleaning turns it into numeric columns; the regression
learns age from twelve measurements and codes, the codes used as plain
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import catalog
from tabula.operators import cleaning, features, inspection, models
from tabula.plans import workflows
from tabula.session import fresh_dir

TABLE = "possum_raw"
# Population and sex codes, matched exactly (case and blanks matter).
CODES = {"Pop": {"Vic": 1, "other": 2}, "sex": {"m": 1, "f": 2}}
# Regression features in model order; site, Pop and sex are codes used as numbers.
AGE_FEATURES = [
    "site", "Pop", "sex", "hdlngth", "skullw", "totlngth", "taill",
    "footlgth", "earconch", "eye", "chest", "belly",
]


def possum(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, TABLE)


def typed(df: DataFrame, age_type: str = "int") -> DataFrame:
    """NA markers to NULL, codes for population and sex, text numbers to numbers.

    Steps run in this order, so a marker never reaches a cast.  ``age_type``
    is ``int`` (truncated toward zero) or ``double``.
    """
    df = cleaning.nullify_tokens(df, ["age", "footlgth"], ["NA"])
    df = cleaning.recode_categories(df, CODES)
    return cleaning.cast_columns(df, {"age": age_type, "footlgth": "double"})


def possum_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed sheet (every row kept) and read it back."""
    path = fresh_dir(spark, "possum-clean")
    typed(possum(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


POSSUM_CLEAN_SQL = """
SELECT "case", site,
  CASE WHEN Pop = 'Vic' THEN 1 WHEN Pop = 'other' THEN 2 END AS Pop,
  CASE WHEN sex = 'm' THEN 1 WHEN sex = 'f' THEN 2 END AS sex,
  CASE WHEN age = 'NA' THEN NULL ELSE TRY_CAST(trunc(TRY_CAST(age AS DOUBLE)) AS INTEGER) END AS age,
  hdlngth, skullw, totlngth, taill,
  CASE WHEN footlgth = 'NA' THEN NULL ELSE TRY_CAST(footlgth AS DOUBLE) END AS footlgth,
  earconch, eye, chest, belly
FROM possum_raw
"""


def possum_derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age text with an integer label copied from it, truncated toward zero."""
    df = possum(spark, data_dir).select("case", "age")
    return cleaning.derive_label(df, "age", out="label", dtype="int")


POSSUM_DERIVE_LABEL_SQL = """
SELECT "case", age, TRY_CAST(trunc(TRY_CAST(age AS DOUBLE)) AS INTEGER) AS label FROM possum_raw
"""


def possum_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet without the record number and the site."""
    return cleaning.drop_columns(possum(spark, data_dir), ["case", "site"])


POSSUM_DROP_COLUMNS_SQL = """
SELECT Pop, sex, age, hdlngth, skullw, totlngth, taill, footlgth, earconch, eye, chest, belly
FROM possum_raw
"""


def possum_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress age on the twelve features with five solver iterations; report n, rmse, r2.

    Rows a cast turned to NULL are dropped with the other incomplete rows.
    """
    return workflows.coded_regression_report(
        possum(spark, data_dir), AGE_FEATURES, "age", codes=CODES,
        casts={"age": "double", "footlgth": "double"}, missing_tokens=["NA"],
        max_iter=5, reg=0.01, l1_ratio=0.01,
    )["metrics"]


def possum_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age regression at its penalised optimum: one weight per feature, then the intercept."""
    df = cleaning.drop_missing(typed(possum(spark, data_dir), age_type="double"))
    df = cleaning.derive_label(df, "age", out="label", dtype="int").withColumn(
        "label", F.col("label").cast("double")
    )
    df = features.assemble_features(df, AGE_FEATURES)
    model = models.fit_linear(df, max_iter=1000, reg=0.01, l1_ratio=0.01, tol=1e-12)
    return inspection.linear_coefficients(spark, model, AGE_FEATURES)
