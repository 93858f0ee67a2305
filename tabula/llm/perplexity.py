"""Log-likelihood of whole texts under a recurrent language model of the corpus.

Words are counted over all training texts.  The most frequent are symbols of
their own in the network, the others are told apart by their counts within
bands, so every word, even one never seen, has a probability.

All training texts teach the network: each task fits a copy to every word of
the texts it reads, and the copies' mean starts the next round.  Scoring reads
whole texts.  Words beyond the frequent ones, which fit in memory, get their
counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm import gru
from tabula.llm.holdout import held_out
from tabula.llm.textbytes import KeyIndex, TextSlice, lists, sums, text_slices, word_keys, words_of
from tabula.session import fresh_dir, write_and_reload

#: Words whose counts every task holds, and those of them that are symbols.
FREQUENT_WORDS = 200_000
SYMBOL_WORDS = 992
#: Bands of the frequent words after the symbols, each twice as wide; one more for all rarer words.
BANDS = 9
#: Added to every count.
SMOOTHING = 0.1
ROUNDS = 2
#: Texts that teach the network together.
BATCH_TEXTS = 64
SCORE_BYTES = 1 << 23
#: The token after a text's last word; no word has this key.
END = np.int64(0)


class Lexicon(NamedTuple):
    """Frequent words by falling count, the corpus totals, and the weight of each band."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    bands: np.ndarray

    @property
    def total(self) -> float:
        """The weight of all words and of one never seen."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @property
    def words(self) -> int:
        """How many words are symbols of their own."""
        return min(len(self.keys), SYMBOL_WORDS)

    def symbols(self, rank: np.ndarray) -> np.ndarray:
        """The symbol of each word, given its rank among the frequent ones or -1."""
        band = np.floor(np.log2(np.maximum(rank, SYMBOL_WORDS) / SYMBOL_WORDS)).astype(np.int64)
        band = np.where(rank < 0, BANDS - 1, np.minimum(band, BANDS - 2))
        return np.where((rank >= 0) & (rank < SYMBOL_WORDS), rank, self.words + band)


def _tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, A-Z lower-cased, with the end of each text; and each text's first one."""
    words = words_of(part, lower=True)
    n = part.stop - part.start
    first = words.first + np.arange(n + 1)
    out = np.full(int(first[-1]), END, dtype=np.int64)
    inside = np.ones(len(out), dtype=bool)
    inside[first[1:] - 1] = False
    keys = word_keys(words).view(np.int64)
    out[inside] = np.where(keys == END, np.int64(1), keys)
    return out, first


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n`` for every distinct token of all ``docs(text)``, written to the shared folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), SCORE_BYTES):
                key, n = np.unique(_tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])

    counted = docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return write_and_reload(counted, fresh_dir(docs.sparkSession, "perplexity"))


def read_lexicon(counts: DataFrame, frequent: int = FREQUENT_WORDS) -> Lexicon:
    """The totals of :func:`count_words` and its most frequent words, ``frequent`` at most."""
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.col("n").desc()).toPandas()
    tokens, distinct = int((levels["n"] * levels["words"]).sum()), int(levels["words"].sum())
    fits = levels["n"][levels["words"].cumsum() <= frequent]
    least = int(fits.min()) if len(fits) else 1 << 62
    rows = counts.filter(F.col("n") >= least).orderBy(F.col("n").desc(), "key").toArrow()
    keys, n = rows.column("key").to_numpy(), rows.column("n").to_numpy()
    empty = Lexicon(keys, n, tokens, distinct, np.zeros(BANDS))
    rank = np.arange(len(keys))
    band = empty.symbols(rank)[empty.words :] - empty.words
    bands = np.bincount(band, n[empty.words :] + SMOOTHING, BANDS)
    bands[-1] = max(empty.total - (n + SMOOTHING).sum(), SMOOTHING)
    return empty._replace(bands=bands)


def train_network(docs: DataFrame, lexicon: Lexicon, rounds: int = ROUNDS, seed: int = 0) -> gru.Parameters:
    """Fit the network to ``docs(text)``: every text as a whole in each round."""
    network = gru.start(lexicon.counts[: lexicon.words] + SMOOTHING, lexicon.bands, seed)
    shapes = {k: v.shape for k, v in network.items()}

    for round_ in range(rounds):

        def fit(batches: Iterator[pa.RecordBatch], network=network, round_=round_) -> Iterator[pa.RecordBatch]:
            index = KeyIndex(lexicon.keys.view(np.uint64))
            end = int(lexicon.symbols(index.find(np.array([END]).view(np.uint64)))[0])
            own = {k: v.copy() for k, v in network.items()}
            memory = {k: np.full_like(v, 1e-2) for k, v in own.items()}
            random = np.random.default_rng([seed, round_])
            taught = 0
            for batch in batches:
                for part in text_slices(batch.column("text"), SCORE_BYTES):
                    token, first = _tokens(part)
                    symbol = lexicon.symbols(index.find(token.view(np.uint64)))
                    length = np.diff(first)
                    alike = np.argsort(length, kind="stable")  # texts of one batch end at about the same step
                    for turn in random.permutation(-(-len(alike) // BATCH_TEXTS)):
                        texts = alike[turn * BATCH_TEXTS : (turn + 1) * BATCH_TEXTS]
                        gru.learn_texts(own, memory, symbol, first[texts], length[texts], lexicon.words, end)
                    taught += len(token)
            if taught:
                flat = np.concatenate([own[k].ravel() for k in shapes]).astype(np.float64) * taught
                slot = np.arange(-1, len(flat), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(np.append(float(taught), flat))], names=["slot", "total"]
                )

        found = docs.select("text").mapInArrow(fit, "slot int, total double").groupBy("slot").agg(F.sum("total").alias("total"))
        mean = found.orderBy("slot").toArrow().column("total").to_numpy()
        if len(mean):
            parts = np.split((mean[1:] / mean[0]).astype(np.float32), np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1])
            network = {k: part.reshape(shape) for (k, shape), part in zip(shapes.items(), parts, strict=True)}
    return network


SCORES = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, model double, keys array<bigint>, times array<int>"


def score_documents(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, network: gru.Parameters) -> DataFrame:
    """Log10-probability of every whole text of ``docs(doc_id, text)``; NULL counts as empty.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``base_score`` (by counts alone) and ``score`` (by the network) per row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(lexicon.keys.view(np.uint64))
        end = int(lexicon.symbols(index.find(np.array([END]).view(np.uint64)))[0])
        weight = np.log10(np.append(lexicon.counts + SMOOTHING, 1.0))  # rarer words get theirs by the join
        with np.errstate(divide="ignore"):
            of_band = np.append(np.zeros(lexicon.words), np.log10(lexicon.bands))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch.column("text"), SCORE_BYTES):
                token, first = _tokens(part)
                rank = index.find(token.view(np.uint64))
                symbol = lexicon.symbols(rank)
                base = weight[rank] - np.log10(lexicon.total)
                inner = np.where(symbol < lexicon.words, 0.0, weight[rank] - of_band[symbol])
                model = gru.score_texts(network, symbol, first, lexicon.words, end) / np.log(10) + sums(inner, first)
                rare = np.flatnonzero(rank < 0)
                text = np.searchsorted(first, rare, side="right") - 1
                order = np.lexsort([token[rare], text])
                key, text = token[rare][order], text[order]
                fresh = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)])
                per_text = np.bincount(text[fresh], minlength=part.stop - part.start)
                n = part.stop - part.start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + n)),
                        batch.column("doc_id").slice(part.start, n),
                        pa.array(np.diff(first)),
                        pa.array(sums((rank >= 0).astype(np.int64), first)),
                        pa.array(sums(base, first)),
                        pa.array(model),
                        lists(pa.array(key[fresh]), per_text),
                        lists(pa.array(np.diff(fresh, append=len(key)).astype(np.int32)), per_text),
                    ],
                    names=[c.split()[0] for c in SCORES.split(", ")],
                )
                row += n

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)
    scored = write_and_reload(scored, fresh_dir(docs.sparkSession, "perplexity"))
    rare = scored.select("row", F.explode(F.arrays_zip("keys", "times")).alias("w")).select(
        "row", F.col("w.keys").alias("key"), F.col("w.times").alias("times")
    )
    found = (
        rare.join(counts, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("weight"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(F.lit(0))).alias("known"),
        )
    )
    weight = F.coalesce("weight", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base") + weight).alias("base_score"),
        (F.col("model") + weight).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = held_out("doc_id", 10, 0)
    training = docs.filter(~out)
    counts = count_words(training)
    lexicon = read_lexicon(counts)
    network = train_network(training, lexicon)
    scored = score_documents(docs, counts, lexicon, network)
    return scored.select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(lexicon.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
