"""Exact top-k search by inner product, with distributed histogram selection.

For each query all scores are counted in a histogram of their leading digits;
the digit that holds the kth highest score is refined by the next one, until
the kth value is known exactly.  Only then are rows returned: those at or above
it, the tied ones with the smallest ids.

Scores are integers, so every machine finds the same ones.  The queries are
taken in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload

SCALE = 64
#: Queries sent to all tasks at once, on average.
QUERY_BLOCK = 32_768
#: Bits of a score that one histogram tells apart.
DIGIT_BITS = 7
#: Scores held at once in a task.
SCORE_BLOCK = 1 << 22


class Queries(NamedTuple):
    """A block of queries: ids and whole-number vectors, one a row."""

    ids: np.ndarray
    vectors: np.ndarray


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int = SCALE) -> Queries:
    """``floor(scale * x)`` of every vector; shorter ones are followed by zeros.

    Vectors that are NULL or hold a NULL or non-finite number are left out.
    """
    if isinstance(ids, pa.ChunkedArray):
        ids, vectors = ids.combine_chunks(), vectors.combine_chunks()
    there = np.asarray(pc.and_(pc.is_valid(ids), pc.is_valid(vectors)))
    ids, vectors = ids.filter(pa.array(there)), vectors.filter(pa.array(there))
    length = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(length), int(length.max(initial=0))))
    out[np.arange(out.shape[1]) < length[:, None]] = values
    sound = np.isfinite(out).all(axis=1)
    return Queries(ids.to_numpy()[sound], out[sound])


def _scores(queries: Queries, batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of candidates and their scores, a row per query; -1 << 62 marks the query's own row."""
    ids, vectors = whole_vectors(batch.column("id"), batch.column("vector"), scale)
    width = min(vectors.shape[1], queries.vectors.shape[1])
    left, right = queries.vectors[:, :width], vectors[:, :width]
    bound = width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    left, right = left.astype(kind), right.astype(kind)
    step = max(SCORE_BLOCK // max(len(queries.ids), 1), 1)
    for at in range(0, len(ids), step):
        score = (left @ right[at : at + step].T).astype(np.int64)
        score[queries.ids[:, None] == ids[at : at + step]] = -1 << 62
        yield ids[at : at + step], score


def _select(candidates: DataFrame, queries: Queries, k: int, scale: int) -> np.ndarray:
    """The kth highest score of each query, or the least possible one if there are fewer."""
    longest = candidates.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + (F.floor(x * scale)) ** 2))).first()
    norm = np.sqrt((queries.vectors**2).sum(axis=1).max(initial=0)) * np.sqrt(longest[0] or 0)
    bits = max(int(norm + 2).bit_length() + 1, 1)
    low = np.full(len(queries.ids), -(1 << (bits - 1)), dtype=np.int64)
    left = np.full(len(queries.ids), k, dtype=np.int64)
    while bits > 0:
        bits, digits = max(bits - DIGIT_BITS, 0), 1 << min(bits, DIGIT_BITS)

        def count(batches: Iterator[pa.RecordBatch], bits=bits, digits=digits, low=low) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(low), digits), dtype=np.int64)
            for batch in batches:
                for _, score in _scores(queries, batch, scale):
                    digit = (score - low[:, None]) >> bits
                    inside = (digit >= 0) & (digit < digits)
                    at = (digit + np.arange(len(low))[:, None] * digits)[inside]
                    total += np.bincount(at, minlength=total.size).reshape(total.shape)
            # digits below the task's own kth score cannot hold the kth of all
            above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
            query, digit = np.nonzero((total > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), pa.array(digit.astype(np.int32)), pa.array(total[query, digit])],
                names=["query", "digit", "n"],
            )

        counts = candidates.mapInArrow(count, "query int, digit int, n bigint").groupBy("query", "digit").agg(F.sum("n"))
        found = counts.toArrow()
        total = np.zeros((len(low), digits), dtype=np.int64)
        total[found.column(0).to_numpy(), found.column(1).to_numpy()] = found.column(2).to_numpy()
        reached = np.cumsum(total[:, ::-1], axis=1)[:, ::-1]
        digit = np.maximum((reached >= left[:, None]).sum(axis=1) - 1, 0)
        rows = np.arange(len(low))
        left = np.maximum(left - (reached[rows, digit] - total[rows, digit]), 1)
        low = low + (digit.astype(np.int64) << bits)
    return low


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row.

    Reads ``vectors(id, vector)``; ``is_query`` picks the queries.  Returns
    ``query_id, rank, id, score``, ranks from 1, ties to the smaller id; all
    others if there are fewer than ``k``.  Rows that share a query's id are its
    own and no candidates.  NULL ids and unusable vectors take no part.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "vector", is_query.alias("asks"))
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    candidates = vectors.filter(usable)
    blocks = candidates.filter("asks").count() // query_block + 1
    path = fresh_dir(spark, "topk")
    for block in range(blocks):
        chosen = candidates.filter("asks").filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        rows = chosen.select("id", "vector").dropDuplicates(["id"]).orderBy("id").toArrow()
        queries = whole_vectors(rows.column("id"), rows.column("vector"), scale)
        least = _select(candidates, queries, k, scale)
        hits = candidates.mapInArrow(_above(queries, least, k, scale), "query_id bigint, id bigint, score bigint")
        hits.write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _above(queries: Queries, least: np.ndarray, k: int, scale: int) -> Callable:
    """Rows at or above each query's kth score; of one task's no more than the ``k`` best."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        for batch in batches:
            for ids, score in _scores(queries, batch, scale):
                query, at = np.nonzero(score >= least[:, None])
                found = pd.DataFrame({"query_id": queries.ids[query], "id": ids[at], "score": score[query, at]})
                best = pd.concat([best, found]).sort_values(["score", "id"], ascending=[False, True], kind="stable")
                best = best.groupby("query_id", sort=False).head(k)
        yield pa.RecordBatch.from_pandas(best.astype(np.int64), preserve_index=False)

    return search


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
