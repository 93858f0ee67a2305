"""Feature vectors, label dictionaries, categorical slots, PCA and pipelines.

These wrap stock ``pyspark.ml`` stages.  Their fits gather only model-sized
statistics (value counts of a label, distinct values per slot up to a bound,
a d × d covariance), so they scale with the number of rows without moving rows
to the driver.  Vectors stay inside Spark's vector type between stages and are
turned into arrays only for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble_features(
    df: DataFrame, cols: Sequence[str], out: str = "features", handle_invalid: str = "error"
) -> DataFrame:
    """Pack numeric columns, in order, into one vector column ``out``.

    With the default ``handle_invalid='error'`` a NULL or NaN value raises, so
    clean the rows first.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid)
    return assembler.transform(df)


def as_array(col: str | Column) -> Column:
    """A vector column as ``array<double>``, for output tables."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")


def index_labels(
    df: DataFrame, col: str, out: str = "label", order: str = "frequencyDesc"
) -> tuple[DataFrame, StringIndexerModel]:
    """Map the values of ``col`` to 0.0 … k−1 by falling frequency.

    Values are compared as text, so equal counts order by text ascending
    (``'10'`` before ``'2'``); booleans index as ``'true'``/``'false'``.
    Fitting counts values per task and merges the counts, so only the
    dictionary reaches the driver.  When ``out`` names an existing column
    (even ``col`` itself) it is replaced.  Returns the indexed table and the
    model, whose ``labels`` decode predictions.
    """
    dtype = dict(df.dtypes)[col]
    source = f"__{col}_text"
    value = df[col].cast("string")
    if dtype == "boolean":
        value = F.lower(value)
    df = df.withColumn(source, value)
    if out in df.columns:
        df = df.drop(out)
    indexer = StringIndexer(
        inputCol=source, outputCol=out, stringOrderType=order, handleInvalid="error"
    )
    model = indexer.fit(df)
    return model.transform(df).drop(source), model


def dictionary_labels(model: StringIndexerModel) -> list[str]:
    return list(model.labelsArray[0])


def label_dictionary(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """The label dictionary as a table: (idx, value)."""
    return spark.createDataFrame(
        [(float(i), v) for i, v in enumerate(labels)], "idx double, value string"
    )


def decode_labels(
    df: DataFrame, labels: Sequence[str], col: str = "prediction", out: str = "predictedLabel"
) -> DataFrame:
    """Map indices in ``col`` back to their dictionary text.

    An index outside the dictionary raises; it is never guessed.
    """
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def index_categoricals(
    df: DataFrame, col: str = "features", out: str = "indexed", max_categories: int = 4
) -> tuple[DataFrame, VectorIndexerModel]:
    """Treat vector slots with at most ``max_categories`` distinct values as categories.

    A categorical slot's value 0 maps to 0 and its other values, ascending, to
    the next integers; other slots pass through.  The category map of every
    categorical slot stays with the returned model, and the output vector
    carries the category metadata that tree learners use.
    """
    indexer = VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories)
    model = indexer.fit(df)
    return model.transform(df), model


def category_maps(
    spark: SparkSession, model: VectorIndexerModel, names: Sequence[str] | None = None
) -> DataFrame:
    """The category map of a fitted slot indexer: (slot, name, value, code)."""
    rows = []
    for slot, mapping in sorted(model.categoryMaps.items()):
        name = names[slot] if names is not None else None
        for value, code in sorted(mapping.items(), key=lambda kv: kv[1]):
            rows.append((int(slot), name, float(value), int(code)))
    return spark.createDataFrame(rows, "slot int, name string, value double, code int")


def pca_components(df: DataFrame, col: str, k: int = 1) -> list[list[float]]:
    """Unit eigenvectors of the sample covariance of vector column ``col``, by falling eigenvalue.

    Each is signed so its largest-magnitude loading is positive, which makes
    the result repeatable.  The covariance is aggregated on the executors; only
    the d × d matrix reaches the driver.
    """
    model = PCA(k=k, inputCol=col, outputCol=f"__{col}_pca").fit(df)
    pc = model.pc.toArray()
    comps = []
    for j in range(pc.shape[1]):
        v = [float(x) for x in pc[:, j]]
        lead = max(range(len(v)), key=lambda i: abs(v[i]))
        if v[lead] < 0:
            v = [-x for x in v]
        comps.append(v)
    return comps


def dot_products(vector: Column, comps: Sequence[Sequence[float]]) -> Column:
    """``array`` of the dot products of a vector column with each component (uncentred)."""
    arr = vector_to_array(vector, "float64")
    dots = []
    for comp in comps:
        expr = None
        for i, w in enumerate(comp):
            term = F.get(arr, i) * F.lit(float(w))
            expr = term if expr is None else expr + term
        dots.append(expr)
    return F.array(*dots)


def project_pca(
    df: DataFrame, col: str = "features", k: int = 1, out: str = "pca"
) -> tuple[DataFrame, list[list[float]]]:
    """Project vector column ``col`` on its top ``k`` principal components.

    The projection is the uncentred dot product with each component, written
    to a new column ``out`` as ``array<double>``.  Returns the projected table
    and the components (see ``pca_components``).
    """
    comps = pca_components(df, col, k)
    return df.withColumn(out, dot_products(F.col(col), comps)), comps


def components_table(
    spark: SparkSession, comps: Sequence[Sequence[float]], names: Sequence[str]
) -> DataFrame:
    """Component loadings as a table: (component, term, loading)."""
    rows = [(j, names[i], float(w)) for j, comp in enumerate(comps) for i, w in enumerate(comp)]
    return spark.createDataFrame(rows, "component int, term string, loading double")


def fit_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit estimators and transformers in sequence; the model exposes each fitted stage."""
    return Pipeline(stages=list(stages)).fit(df)
