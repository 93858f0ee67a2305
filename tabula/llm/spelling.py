"""Group spelling variants: lead each word to the common word it is one letter away from.

Candidates come from partition-and-enumerate signatures.  A word's letters are a
set: the first ``e``, the second ``e`` and so on.  One inserted, deleted or
replaced letter changes at most two members of that set.  The members are dealt
into ``PARTS`` parts, and for every two parts a signature is made of all the
others: two sets that differ in two members agree in at least one signature.

One edit also leaves the first or the last half of the shorter word as it is, so
a signature holds either half too, which tells words of the same letters apart.
Words are joined on equal signatures only, and every pair found is verified.

All joins sort and merge.  A file of words is small next to the signatures made
from it, so Spark would take them for small enough to collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.textbytes import scramble
from tabula.session import fresh_dir, write_and_reload

#: Parts that the members of a word's letter set are dealt into.
PARTS = 4
#: How many times more often than the word itself its form must occur.
TIMES = 10
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``docs(doc_id, text)``, A to Z in lower case: ``doc_id, word``."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word")
    )


def _part_sums(words: list[str]) -> np.ndarray:
    """For each word and part, the sum of the hashes of the letter-set members dealt there."""
    length = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    member = np.repeat(np.arange(len(words), dtype=np.uint64), length) << np.uint64(21) | letters
    member.sort()
    new = np.flatnonzero(np.diff(member, prepend=~member[:1]))
    nth = np.arange(len(member)) - np.repeat(new, np.diff(new, append=len(member)))
    hashed = scramble((member & np.uint64((1 << 21) - 1)) << np.uint64(32) | nth.astype(np.uint64))
    sums = np.zeros((len(words), PARTS), dtype=np.uint64)
    np.add.at(sums, ((member >> np.uint64(21)).astype(np.int64), (hashed % np.uint64(PARTS)).astype(np.int64)), scramble(hashed))
    return sums


def _halves(word: str) -> list[tuple[int, str]]:
    """The halves that a word may share with one of its length, or one letter shorter or longer."""
    sizes = {len(word) // 2, (len(word) - 1) // 2}
    return [(side, part) for n in sizes for side, part in ((0, word[:n]), (1, word[len(word) - n :]))]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        if not words:
            continue
        sums = _part_sums(words)
        left = np.stack([sums.sum(axis=1) - sums[:, i] - sums[:, j] for i, j in combinations(range(PARTS), 2)], axis=1)
        left = scramble(left + np.arange(left.shape[1], dtype=np.uint64)).view(np.int64)
        halves = [_halves(w) for w in words]
        row = np.repeat(np.arange(len(words)), [len(h) for h in halves])
        sides, texts = zip(*(half for found in halves for half in found), strict=True)
        for column in left.T:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column[row]), pa.array(sides, pa.int8()), pa.array(texts, pa.string()), *(c.take(pa.array(row)) for c in batch.columns)],
                names=["signature", "side", "half", "word", "n"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``words(word, n)`` that one inserted, deleted or replaced letter tells apart.

    Returns ``word, n, near, near_n`` with every pair both ways round.
    """
    signed = words.select("word", "n").mapInArrow(_signatures, "signature bigint, side tinyint, half string, word string, n bigint")
    signed = signed.select(F.xxhash64("signature", "side", "half").alias("signature"), "word", "n")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed.join(other.hint("merge"), "signature").where("word < near AND levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def _follow(forms: DataFrame) -> DataFrame:
    """The last word that each of ``forms(word, form)`` leads to: ``word, root``.

    Counts grow at every step, so no chain is a circle.  Each round doubles the
    length of the chains followed.
    """
    roots = write_and_reload(forms.select("word", F.col("form").alias("root")), fresh_dir(forms.sparkSession, "spelling"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead.hint("merge"), "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = write_and_reload(
            further.select("word", F.coalesce("next", "root").alias("root")), fresh_dir(forms.sparkSession, "spelling")
        )


def variant_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Lead every one of ``words(word, n)`` to its usual spelling.

    ``form`` is the most frequent near word (the first in code-point order, if
    several are), provided it occurs ``times`` as often as the word; ``root`` is
    where following the forms ends.  Returns ``word, form, root, n, n_near,
    form_n``.  Words are distinct and not NULL, and an empty table stays empty.
    """
    spark = words.sparkSession
    words = write_and_reload(words.select("word", "n"), fresh_dir(spark, "spelling"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    best = write_and_reload(best.select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")), fresh_dir(spark, "spelling"))
    usual = F.col("near_n") >= times * F.col("n")
    known = words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    )
    roots = _follow(known.where("form IS NOT NULL"))
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual spellings of all words of seven letters or more that the documents hold at least twice.

    One run in 31 loses a letter first, picked by its document and itself, so
    that the texts hold misspellings.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pick = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word"))
    at = (pick % F.length("word")).cast("int")
    misspelt = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
    words = letter_runs(docs).select(F.when(pick % 31 == 0, misspelt).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= 7).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return variant_forms(counted.where("n >= 2"))
