"""Prepare a corpus for training: from raw documents to vocabulary pieces.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all that
the stage before it kept.  Between stages the documents are written to the
shared folder and read back, so a lost executor costs one stage at most.
Every row is a document of its own, also if its ``doc_id`` is NULL or repeats,
and keeps the ``doc_id`` it came with.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.language import learn_languages, rows_with_language
from tabula.llm.mixing import mix_sources, mixed_texts
from tabula.llm.pieces import encode_texts
from tabula.llm.repeats import remove_repeats
from tabula.llm.simhash import near_duplicate_groups
from tabula.session import fresh_dir, write_and_reload

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Holds the ``doc_id`` a row came with while a stage runs.
GIVEN_ID = "_given_id"


def _told_apart(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``doc_id``, in the order of the given ones, NULL last.

    New ids are written with the rows, so that every later read finds the same.
    """
    docs = docs.withColumn(GIVEN_ID, F.col("doc_id"))
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return write_and_reload(
        ordered.withColumn("doc_id", F.monotonically_increasing_id()), fresh_dir(docs.sparkSession, "pipeline")
    )


def by_row(stage: Stage) -> Stage:
    """Let a stage that goes by ``doc_id`` treat every row as a document of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        done = stage(spark, _told_apart(docs), data_dir)
        return done.select(*(F.col(GIVEN_ID).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in docs.columns))

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among ``rejected(doc_id)``, which is written first to know its size."""
    ids = write_and_reload(rejected.select("doc_id").distinct(), fresh_dir(docs.sparkSession, "pipeline"))
    return docs.join(ids, "doc_id", "left_anti")


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is one, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Keep the documents in the ``wanted`` languages (any known one by default) and name each one's language.

    What counts is the language predicted from the text, which replaces ``lang``.
    A text that is NULL or without a letter is in no language.  The languages are
    learned from the documents' own labels.  If there are none, no language is
    known and every document stays as it is.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs
    known = rows_with_language(docs, languages).filter(F.col("lang_pred").isin(*(languages if wanted is None else wanted)))
    return known.select(*((F.col("lang_pred") if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns))


@by_row
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.filter("doc_id <> component_id"))


def _whole_characters(text: Column) -> Column:
    """A text without its incomplete characters.

    Spark turns those into U+FFFD, so the text's own U+FFFD are written as
    U+FDD0 and ``r`` meanwhile, and its own U+FDD0 as U+FDD0 and ``n``.
    """
    for own, code in (("\ufdd0", "\ufdd0n"), ("\ufffd", "\ufdd0r")):
        text = F.replace(text, F.lit(own), F.lit(code))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for own, code in (("\ufffd", "\ufdd0r"), ("\ufdd0", "\ufdd0n")):
        text = F.replace(text, F.lit(code), F.lit(own))
    return text


@by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document goes only if nothing of it is left.

    Characters that a cut would leave incomplete go with the passage.
    """
    cut = remove_repeats(docs).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes")))
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, _whole_characters(kept)).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return _measured(cut.select(*columns))


@by_row
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target shares: whole copies of documents, and parts at the edges."""
    return _measured(mixed_texts(docs, mix_sources(docs)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into vocabulary pieces with seeded merge-dropout."""
    return encode_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the pieces of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = write_and_reload(stage(spark, docs, data_dir), fresh_dir(spark, "pipeline"))
    return STAGES[-1][1](spark, docs, data_dir)
