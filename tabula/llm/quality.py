"""Score text quality with supervised subword embeddings.

A text is the average of learned vectors, one per hash bucket of its words and
of the character n-grams inside them; a softmax layer turns the average into
class probabilities.  Vectors and layer are trained together by stochastic
gradient descent in NumPy on a bounded number of labelled texts.

Because the average is linear, each bucket's vector is multiplied by the layer
once, and scoring a text only averages those few numbers per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.holdout import held_out
from tabula.llm.textbytes import (
    MULTIPLIER,
    SPACE,
    TextSlice,
    char_values,
    scramble,
    sums,
    text_slices,
    word_keys,
    words_of,
)

N_GRAMS = (3, 4)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Bucket of the mark for a word said twice in a row.
REPEAT_BUCKET = 0
#: Labelled texts used for training, chosen by a hash of their id.
TRAINING_TEXTS = 3000
EPOCHS = 10
LEARNING_RATE = 0.5


class QualityModel(NamedTuple):
    """``logits``: each bucket's contribution to the log-odds of label 1; ``bias``: those of a text without words."""

    logits: np.ndarray
    bias: float


def _features(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of the n-grams of each length, with each text's first one.

    A word equal to the one before it also counts as one common mark.
    An n-gram stands in one word and may hold the white space on either side as
    one mark.  Letters keep their case.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    words = words_of(part)
    keys = word_keys(words)
    yield (keys >> shift).astype(np.int32), words.first
    again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    again = again[~np.isin(again, words.first)]
    yield np.full(len(again), REPEAT_BUCKET, dtype=np.int32), np.searchsorted(again, words.first)
    chars, begins = char_values(words.padded)
    space = SPACE[words.padded[begins]]
    chars[space] = 1
    text = np.searchsorted(begins, part.offsets + np.arange(len(part.offsets)))
    for n in N_GRAMS:
        if len(chars) < n:
            continue
        key = np.full(len(chars) - n + 1, n, dtype=np.uint64)
        inside = np.ones(len(key), dtype=bool)
        for k in range(n):
            key = key * MULTIPLIER + chars[k : k + len(key)]
            if 0 < k < n - 1:
                inside &= ~space[k : k + len(key)]
        chosen = np.flatnonzero(inside)
        yield (scramble(key[chosen]) >> shift).astype(np.int32), np.searchsorted(chosen, text)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and their shares."""
    for batch in batches:
        buckets, shares = [], []
        for part in text_slices(batch.column("text")):
            kinds = list(_features(part))
            for i in range(part.stop - part.start):
                of_text = np.concatenate([b[first[i] : first[i + 1]] for b, first in kinds])
                bucket, count = np.unique(of_text, return_counts=True)
                buckets.append(bucket)
                shares.append((count / max(count.sum(), 1)).astype(np.float32))
        ends = np.cumsum([0, *map(len, buckets)]).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(x) if x else np.zeros(0, kind), t))
            for x, kind, t in ((buckets, np.int32, pa.int32()), (shares, np.float32, pa.float32()))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("draw"), batch.column("label"), *lists], names=["draw", "label", "buckets", "shares"]
        )


def train_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, epochs: int = EPOCHS, seed: int = 0) -> QualityModel:
    """Fit the classifier on ``docs(doc_id, text)`` with ``labels(doc_id, label)``.

    At most ``texts`` labels are used, those with the smallest hashes of
    ``doc_id``, so they are small enough to broadcast; their texts are read
    whole.  NULL labels teach nothing; without labels every text scores 0.5.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    chosen = labels.filter("label IS NOT NULL").select("doc_id", "label", draw.alias("draw")).orderBy("draw").limit(texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    bags = (
        rows.select("draw", "text", F.col("label").cast("int").alias("label"))
        .mapInArrow(_bags, "draw bigint, label int, buckets array<int>, shares array<float>")
        .toArrow()
    )
    labels = bags.column("label").to_numpy()
    buckets = [x.values.to_numpy() for x in bags.column("buckets")]
    shares = [x.values.to_numpy() for x in bags.column("shares")]
    order = np.argsort(bags.column("draw").to_numpy(), kind="stable")
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps = max(epochs * len(order), 1)
    for step in range(epochs * len(order)):
        if step % len(order) == 0:
            random.shuffle(order)
        i = order[step % len(order)]
        rate = LEARNING_RATE * (1 - step / steps)
        average = shares[i] @ vectors[buckets[i]]
        score = average @ layer + bias
        error = np.exp(score - score.max())
        error /= error.sum()
        error[labels[i]] -= 1
        # frequent buckets hold most of the average; each moves by its share
        vectors[buckets[i]] -= np.outer(shares[i], (rate * layer) @ error) * min(len(buckets[i]), 50)
        layer -= rate * np.outer(average, error)
        bias -= 0.1 * rate * error
    margin = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ margin, float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of label 1 for every row of ``docs(doc_id, text)``: ``doc_id, score``.

    Reads whole texts and nothing else.  A NULL or empty text has no features
    and scores by the bias alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for part in text_slices(batch.column("text")):
                total, count = np.zeros(part.stop - part.start), np.zeros(part.stop - part.start)
                for buckets, first in _features(part):
                    total += sums(model.logits[buckets].astype(np.float64), first)
                    count += np.diff(first)
                out[part.start : part.stop] = total / np.maximum(count, 1)
            probability = 1 / (1 + np.exp(-np.clip(out + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    out = held_out("doc_id", 4, 2)
    model = train_quality(docs, labels.filter(~out))
    return score_quality(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
