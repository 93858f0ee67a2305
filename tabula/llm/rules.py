"""Keep documents that read like trusted text, after a few plain rules.

A text is cut into runs of letters and digits and runs of other signs.  Each
run, and each pair of neighbouring runs, falls into one of ``BUCKETS`` hash
buckets.  Two multinomial distributions over the buckets, one learned from
trusted texts and one from the whole raw corpus, give every text the average
log-likelihood ratio of its buckets: below 0 it is likelier raw than trusted.
Every document is held against the same threshold; nothing is drawn at random.

All work is column expressions over one row at a time.  Only the count table,
of one row per bucket, is shuffled and reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of runs and pairs of runs.
BUCKETS = 1 << 14
#: Kept texts have at least this average log-likelihood ratio.
THRESHOLD = -0.1
#: Trusted texts learned from at most, those with the smallest hashes of their id.
TRUSTED_TEXTS = 20_000
#: Added to every bucket's count.
SMOOTHING = 1.0
#: Shorter texts fail, and texts with more than this percentage of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

WHITE = r"[\x20\x09-\x0D]"
WORD_SIGN = r"[^\x20\x09-\x0D]"
RUN = r"[\p{L}\p{M}\p{N}_]+|[^\s\p{L}\p{M}\p{N}_]+"
SYMBOL = "[#*$%&|<>]"


def _whole(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _neighbours(hashes: Column, n: int) -> Column:
    """A hash of each window of ``n`` neighbouring items."""
    inside = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
    return F.transform(inside, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, n)]))


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows of three that occur more than once."""

    def places(windows: Column) -> Column:
        same = lambda x, y: x["window"].eqNullSafe(y["window"])
        again = lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1))
        return F.sort_array(F.transform(F.filter(windows, again), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda here, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - here, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))
        none = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(none, F.lit(0).cast("long")).otherwise(_with(_with(F.sort_array(placed), places), covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _with(_with(hashes, lambda h: _neighbours(h, 3)), count)


def word_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the text and counts of its words, signs, lines and repeats.

    ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words`` the
    words inside windows of three words that the text holds more than once.
    Windows are compared by 64-bit hashes.  A NULL text has no words.
    """
    words = F.array_remove(F.split(_whole(), f"{WHITE}+"), "")
    lines = F.filter(F.split(_whole(), "\n"), lambda line: line.rlike(WORD_SIGN))
    return docs.select("doc_id", "text", words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(_whole(), F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _features() -> Column:
    """Hashes of a text's runs and of its pairs of runs."""
    runs = F.transform(F.regexp_extract_all(_whole(), F.lit(RUN), F.lit(0)), lambda run: F.xxhash64(run))
    return _with(runs, lambda hashes: F.concat(hashes, _neighbours(hashes, 2)))


def _bucket(feature: Column) -> Column:
    return F.pmod(feature, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame) -> list[float]:
    """Each bucket's log-probability in the trusted rows of ``docs(text, trusted)`` less that in all rows.

    Rows whose ``trusted`` is false or NULL are raw text only.  Without any
    trusted text nothing is known to be unlike it, and all ratios are 0.
    """
    features = docs.select("trusted", F.explode(_features()).alias("feature"))
    counts = features.groupBy(_bucket(F.col("feature")).alias("bucket")).agg(
        F.count_if("trusted").alias("trusted"), F.count(F.lit(1)).alias("n")
    )
    found = {r.bucket: (r.trusted + SMOOTHING, r.n + SMOOTHING) for r in counts.collect()}
    rows = [found.get(bucket, (SMOOTHING, SMOOTHING)) for bucket in range(BUCKETS)]
    trusted, raw = (sum(column) for column in zip(*rows, strict=True))
    if trusted == SMOOTHING * BUCKETS:
        return [0.0] * BUCKETS
    return [log(t / trusted) - log(n / raw) for t, n in rows]


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Judge every row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, the counts of :func:`word_statistics`, ``base_failed``,
    ``likeness`` (the average log-likelihood ratio, 0 for a text without a sign)
    and ``kept``.  NULL and empty texts fail the plain rules.
    """
    # one literal for the JVM instead of a call for each number
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    average = lambda found: F.aggregate(
        found, F.lit(0.0), lambda total, feature: total + F.get(table, _bucket(feature)), lambda total: total / F.greatest(F.size(found), F.lit(1))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = word_statistics(docs).withColumns({"base_failed": failed, "likeness": _with(_features(), average)}).drop("text")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents; ``TRUSTED_TEXTS`` of those labelled good are the trusted ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1").select("doc_id", F.lit(True).alias("trusted"))
    # so few ids can go to every task, and no text has to be shuffled to meet its label
    good = good.orderBy(F.xxhash64("doc_id")).limit(TRUSTED_TEXTS)
    return judge(docs, log_ratios(docs.join(F.broadcast(good), "doc_id", "left")))
