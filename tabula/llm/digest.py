"""Fingerprint documents by their improbable features, for comparing parts of them.

Every window of ``WINDOW`` bytes has an entropy, and an entropy is the more
telling the fewer windows of the corpus have it.  The windows that stay the
rarest of their neighbourhood for a while are a text's features.  Their hashes
fill a chain of Bloom filters, and two texts are as alike as the bits of the
shorter chain's filters overlap with their best matches in the other, less the
overlap that chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.textbytes import TextSlice, scramble, text_slices

#: Bytes in a window, and neighbouring windows among which the rarest is sought.
WINDOW = 32
NEIGHBOURS = 32
#: Neighbourhoods in a row that a window must win.
LEAST_WINS = 8
#: Entropies are told apart in this many steps; those below the floor are runs of few bytes.
STEPS = 1000
FLOOR = 200
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
#: Few enough bytes at once for the arrays to stay in the processor's cache.
DIGEST_BYTES = 1 << 18

_TERMS = np.array([0, *(c * np.log2(c) for c in range(1, WINDOW + 1))]) * 2**20
_TERMS = np.round(_TERMS).astype(np.int64)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy, in steps, of the window that begins at each byte.

    Moving on by a byte changes the counts of two byte values only.  How often
    these stand in the window comes from comparing the text with itself shifted.
    """
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int32)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[:-shift] == data[shift:]).view(np.uint8)
        ahead[:-shift] += same
        behind[shift:] += same
    change = np.diff(_TERMS, prepend=0)
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    total = first + np.concatenate([[0], np.cumsum(change[behind[WINDOW:]] - change[ahead[: len(data) - WINDOW]])])
    return (STEPS - total * STEPS // _TERMS[WINDOW]).astype(np.int32)


def _inside(part: TextSlice, size: int) -> np.ndarray:
    """Whether the window at each byte lies within one text."""
    mask = np.ones(len(part.data), dtype=bool)
    for back in range(1, size):
        at = part.offsets[1:] - back
        mask[at[at >= 0]] = False
    return mask[: max(len(part.data) - size + 1, 0)]


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy by how many windows of all ``docs(text)`` have it, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS + 1, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), DIGEST_BYTES):
                total += np.bincount(window_entropies(part.data)[_inside(part, WINDOW)], minlength=STEPS + 1)
        step = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int32)), pa.array(total[step])], names=["step", "n"])

    found = docs.select("text").mapInArrow(count, "step int, n bigint").groupBy("step").agg(F.sum("n")).toArrow()
    total = np.zeros(STEPS + 1, dtype=np.int64)
    total[found.column(0).to_numpy()] = found.column(1).to_numpy()
    total[:FLOOR] = np.iinfo(np.int64).max
    return np.unique(total, return_inverse=True)[1].astype(np.int64)


def digests(part: TextSlice, ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of filters, as rows of 64-bit numbers, of every text of a slice.

    A text too short for a window is one feature; an empty one has no filter.
    """
    sizes = np.diff(part.offsets)
    rank = ranks[window_entropies(part.data)]
    rank[~_inside(part, WINDOW)] = 1 << 20
    # the rarest window of each neighbourhood, the first of equals
    least = (rank << 32) | np.arange(len(rank))
    padded = np.concatenate([least, np.full(NEIGHBOURS, np.iinfo(np.int64).max)])
    reach = 1
    while reach < NEIGHBOURS:
        step = min(reach, NEIGHBOURS - reach)
        padded = np.minimum(padded[:-step], padded[step:])
        reach += step
    whole = _inside(part, WINDOW + NEIGHBOURS - 1)
    winner = np.where(whole, padded[: len(whole)] & 0xFFFFFFFF, -1)
    edges = np.flatnonzero(np.diff(winner, prepend=-2))
    lasting = np.diff(edges, append=len(winner)) >= LEAST_WINS
    chosen = winner[edges[lasting]]
    chosen = chosen[chosen >= 0]
    # every text has the rarest window of all of it, however short it is
    text = np.flatnonzero(sizes >= WINDOW)
    if len(text):
        rarest = np.minimum.reduceat(least, part.offsets[text]) & 0xFFFFFFFF
        chosen = np.union1d(chosen, rarest)

    begin = np.concatenate([chosen, part.offsets[:-1][(sizes > 0) & (sizes < WINDOW)]]).astype(np.int64)
    owner = np.searchsorted(part.offsets, begin, side="right") - 1
    span = np.minimum(part.offsets[owner + 1] - begin, WINDOW)
    place = begin[:, None] + np.arange(WINDOW)
    window = np.where(np.arange(WINDOW) < span[:, None], part.data[np.minimum(place, len(part.data) - 1)], 0)
    key = span.astype(np.uint64)
    for word in np.ascontiguousarray(window.astype(np.uint8)).view(np.uint64).T:
        key = scramble(key ^ word) + np.uint64(1)

    order = np.lexsort([begin, owner])
    owner, key = owner[order], key[order]
    first = np.searchsorted(owner, np.arange(len(sizes) + 1))
    chain = -(-np.diff(first) // FILTER_FEATURES)
    at = np.cumsum(chain) - chain
    row = at[owner] + (np.arange(len(owner)) - first[owner]) // FILTER_FEATURES
    bits = np.zeros((int(chain.sum()), FILTER_BITS), dtype=bool)
    for k in range(HASHES):
        bits[row, (key >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    filters = np.packbits(bits, axis=1).view(np.uint64)
    return [filters[a : a + n] for a, n in zip(at.tolist(), chain.tolist(), strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the shorter chain the other holds: 0 to 1, and 1 for equal ones."""
    if len(a) == len(b) and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    n, m = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    both = np.stack([np.bitwise_count(row & b).sum(axis=1, dtype=np.int64) for row in a])
    chance = n[:, None] * m / FILTER_BITS
    most = np.minimum(n[:, None], m)
    share = (both - chance) / np.maximum(most - chance, 1)
    return float(np.clip(share.max(axis=1), 0, 1) @ n / n.sum())


def fingerprint_texts(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """The chains of filters of some texts."""
    return [d for part in text_slices(pa.array(texts, pa.large_string()), DIGEST_BYTES) for d in digests(part, ranks)]


def written(digest: np.ndarray) -> str:
    """A fingerprint as text: its filters in base 64."""
    return base64.b64encode(digest.tobytes()).decode()


def fingerprint_documents(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs(doc_id, text)``; NULL text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [written(d) for p in text_slices(batch.column("text"), DIGEST_BYTES) for d in digests(p, ranks)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, fingerprint string")


def half_replaced(text: str, other: str) -> str:
    """The text with its last half replaced by as many characters from the other's begin."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def next_to_each_other(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into ranges of ids that each end with the next range's first row.

    The last range ends with the first row of all.  Adds ``range`` and
    ``guest``, true for such a copy; NULL ids come first.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("place"))
    cuts = docs.agg(F.min("place"), F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5])).first()
    least = cuts[0] if cuts[0] is not None else 0
    firsts = np.array(sorted({*(cuts[1] or []), least}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def homes(place: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, place.to_numpy(), side="right") - 1
        first = firsts[own] == place.to_numpy()
        return pd.Series([[o, (o - 1) % len(firsts)] if f else [o] for o, f in zip(own.tolist(), first.tolist(), strict=True)])

    return docs.select("*", F.posexplode(homes("place")).alias("copy", "range")).withColumn("guest", F.col("copy") == 1)


def compare_with_edited(docs: DataFrame, ranks: np.ndarray, ranges: int) -> DataFrame:
    """Fingerprint every document and its text with the last half taken from the next document.

    Documents follow each other by ``doc_id``, the last one by the first.
    """
    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far, whose next one is still to come
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = list(
                zip(
                    *(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id")),
                    texts,
                    fingerprint_texts(texts, ranks),
                    strict=True,
                )
            )
            rows = [waiting, *rows] if waiting else rows
            waiting = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[1]]
            edited = [half_replaced(a[3], b[3]) for a, b in pairs]
            out = [
                (
                    a[2],
                    len(a[3]),
                    hashlib.sha256(text.encode()).hexdigest(),
                    written(a[4]),
                    written(digest),
                    likeness(a[4], digest),
                    likeness(a[4], b[4]),
                )
                for (a, b), text, digest in zip(pairs, edited, fingerprint_texts(edited, ranks), strict=True)
            ]
            columns = list(zip(*out, strict=True)) if out else [()] * 7
            kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=[c.split()[0] for c in schema.split(", ")],
            )

    dealt = next_to_each_other(docs, ranges).repartition(ranges, "range")
    return dealt.sortWithinPartitions("range", "guest", "place").select("range", "guest", "doc_id", "text").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text and with the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edited(docs, entropy_ranks(docs), ranges)
