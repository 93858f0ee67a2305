"""Declared schemas of the five raw tables and a loader for them.

Reading with a declared schema avoids an inference pass and fails loudly when
a file drifts from the expected layout.  ``load`` also prunes to the requested
columns so the Parquet scan reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEO_FEATURES = [
    "est_diameter_min",
    "est_diameter_max",
    "relative_velocity",
    "miss_distance",
    "absolute_magnitude",
]

WINE_MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

POSSUM_MEASUREMENTS = [
    "hdlngth",
    "skullw",
    "totlngth",
    "taill",
    "footlgth",
    "earconch",
    "eye",
    "chest",
    "belly",
]

# Field names of the comma-separated biopsy lines, after the sample id.
CELL_FIELDS = [
    "clump_thickness",
    "unif_cell_size",
    "unif_cell_shape",
    "marg_adhesion",
    "single_epith_cell_size",
    "bare_nuclei",
    "bland_chrom",
    "norm_nucleoli",
    "mitoses",
    "class",
]

# Field names of the whitespace-aligned survey lines, in file order.
SURVEY_FIELDS = [
    "STR", "OBS", "AGMT", "FNDX", "HIGD", "DEG", "CHK",
    "AGP1", "AGMN", "NLV", "LIV", "WT", "AGLP", "MST",
]

_D = T.DoubleType()

NEO_APPROACHES = T.StructType(
    [
        T.StructField("approach_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        *[T.StructField(c, _D) for c in NEO_FEATURES[:4]],
        T.StructField("orbiting_body", T.StringType()),
        T.StructField("sentry_object", T.BooleanType()),
        T.StructField("absolute_magnitude", _D),
        T.StructField("label", T.BooleanType()),
        T.StructField("approach_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WINE_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(c, _D) for c in WINE_MEASUREMENTS]
    + [T.StructField("quality", T.IntegerType())]
)

POSSUM_RAW = T.StructType(
    [
        T.StructField("case", T.LongType()),
        T.StructField("site", T.IntegerType()),
        T.StructField("Pop", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
        *[T.StructField(c, _D) for c in ["hdlngth", "skullw", "totlngth", "taill"]],
        T.StructField("footlgth", T.StringType()),
        *[T.StructField(c, _D) for c in ["earconch", "eye", "chest", "belly"]],
    ]
)

# The declared record of a survey line: 14 nullable doubles.
SURVEY_RECORD = T.StructType([T.StructField(c, _D, nullable=True) for c in SURVEY_FIELDS])

TEXT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "neo_approaches": NEO_APPROACHES,
    "wine_samples": WINE_SAMPLES,
    "possum_raw": POSSUM_RAW,
    "cell_lines": TEXT_LINES,
    "survey_lines": TEXT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``columns`` prunes the scan to the listed columns, in that order.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*[df[c] for c in columns])
    return df
