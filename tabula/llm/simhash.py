"""Group near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint holds the majority vote, bit by bit, of the hashes of its
word shingles.  Equal fingerprints are one node.  Two nodes link if their
fingerprints differ in at most ``radius`` bits, and groups are the connected
components of these links.

The search is exact.  Cut into ``radius + 2`` bands, two linked fingerprints
agree on two bands at least, so the nodes are dealt out by the value of every
pair of bands.  Each such shard holds a BK-tree: a child hangs on the edge
numbered with its distance to the parent, and a search only follows the edges
within the radius of its own distance.  A large shard is split into several
trees, and its nodes are sent to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.components import components
from tabula.session import fresh_dir, write_and_reload

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Nodes in one BK-tree, on average; larger shards get more trees.
TREE_NODES = 2000

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LANES = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, white space of any kind and length alike.

    A text of fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = [0, *(ends[: max(len(words) - shingle_words, 0)]).tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    shingles = [joined[a:b] for a, b in zip(begins, stops, strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    votes = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed number) for every row; NULL text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id bigint, fingerprint bigint")


class BKTree:
    """Fingerprints by Hamming distance: a child's key is its distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Hang a fingerprint below the node whose edge of that distance is free."""
        at = 0
        while self.values:
            distance = (self.values[at] ^ value).bit_count()
            child = self.children[at].get(distance)
            if child is None:
                self.children[at][distance] = len(self.values)
                break
            at = child
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of arrival, of the fingerprints within ``radius`` bits."""
        found, waiting = [], [0] if self.values else []
        while waiting:
            at = waiting.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            for edge, child in self.children[at].items():
                if -radius <= edge - distance <= radius:
                    waiting.append(child)
        return found


class _Shard:
    """One BK-tree and the links found with it, as a forest over its nodes and visitors."""

    def __init__(self, radius: int):
        self.tree, self.radius = BKTree(), radius
        self.nodes: list[int] = []
        self.parent: dict[int, int] = {}

    def top(self, node: int) -> int:
        parent = self.parent
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    def visit(self, node: int, value: int, stays: bool) -> Iterator[tuple[int, int]]:
        """Search the tree for a node; yield the links that join groups not yet joined."""
        for at in self.tree.within(value, self.radius):
            a, b = self.top(node), self.top(self.nodes[at])
            if a != b:
                self.parent[max(a, b)] = min(a, b)
                yield node, self.nodes[at]
        if stays:
            self.tree.add(value)
            self.nodes.append(node)


def near_links(nodes: DataFrame, radius: int = RADIUS, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(node, fingerprint)`` within ``radius`` bits.

    Fingerprints are distinct.  Of the links inside one tree only those that
    join two groups are returned, so a group of n nodes gives at most n - 1.
    """
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(bands), 2)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keyed = nodes.select(
        "node",
        "fingerprint",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                    for i, m in enumerate(signed)
                )
            )
        ).alias("shard"),
    )
    trees = (F.floor((F.col("n") - 1) / tree_nodes) + 1).cast("int")
    shared = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shard", trees.alias("trees"))
    own = F.pmod(F.xxhash64("fingerprint"), "trees").cast("int")
    visits = (
        keyed.join(shared, "shard")
        .withColumn("own", own)
        .withColumn("tree", F.explode(F.sequence("own", F.col("trees") - 1)))
        .select(
            F.xxhash64("shard.pair", "shard.value", "tree").alias("tree"),
            (F.col("tree") == F.col("own")).alias("stays"),
            "node",
            "fingerprint",
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = _Shard(radius), None
        for batch in batches:
            found: list[tuple[int, int]] = []
            values = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            for tree, stays, node, value in zip(
                *(batch.column(c).to_pylist() for c in ("tree", "stays", "node")), values, strict=True
            ):
                if tree != current:
                    shard, current = _Shard(radius), tree
                found += shard.visit(node, value, stays)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    # a tree's own nodes arrive before those that only visit it
    dealt = visits.repartition("tree").sortWithinPartitions("tree", F.col("stays").desc(), "node")
    return dealt.mapInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links; a text
    like no other has its own.  Texts without words share fingerprint 0 and
    link like others.  A row whose ``doc_id`` is NULL joins a group but never
    names one; a group of only such rows has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    marked = write_and_reload(fingerprints(docs, shingle_words), fresh_dir(spark, "simhash"))
    nodes = write_and_reload(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), fresh_dir(spark, "simhash")
    )
    named = components(near_links(nodes.filter("node IS NOT NULL"), radius))
    groups = nodes.join(named, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
