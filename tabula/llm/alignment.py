"""Align the tokens of two tokenizers and count which of them go together.

Texts are read with a blank before them and cut where a blank follows a sign
that is no white space: no token of either vocabulary crosses such a place.  Each
distinct chunk of a batch is tokenized and aligned once, however often it occurs.

Each text is aligned once and written with its groups and its distinct pairs of
linked token ids.  From these it is counted, for every pair, in how many documents
the two overlap.  The distinct pairs are numbered without gaps by a minimal perfect
hash function, and the counts of all tasks are added up as dense vectors in that
numbering.  Then the counts are looked up for the written pairs, where the stored
pair tells whether a pair is a known one.

Pairs are dealt by their first id into shares of about ``SHARE_PAIRS``, and one
share at a time is hashed, summed and sent to the tasks, so neither Spark's
driver nor a task ever holds more, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.textbytes import lists, ragged, scramble, sums
from tabula.llm.vocabulary import BLANK, MODEL_FILE
from tabula.session import fresh_dir, write_and_reload

BYTE_FILE = "byte_bpe_50k.json"
#: Pairs counted, hashed and broadcast at once.
SHARE_PAIRS = 1 << 22
#: Characters of text aligned at once; a longer single text is aligned on its own.
SLICE_CHARS = 1 << 22
#: Chunks encoded at once; a tokenizer keeps much more than the ids of these.
ENCODED_CHUNKS = 1 << 12
#: Chunks whose texts are written at once.
WRITTEN_CHUNKS = 1 << 16
#: Bytes of aligned texts that a task gathers before it writes them, and reads back at once.
ROW_GROUP_BYTES = 1 << 22
#: A pair of ids as one number: the first id times this, plus the second.
SECOND_IDS = 1 << 20
CHUNK_END = re.compile(r"(?<=\S)(?= \S)")


class Tokenizers(NamedTuple):
    """The contents of a byte-level BPE file and of a SentencePiece model."""

    byte_level: str
    piece_model: bytes


class Chunks(NamedTuple):
    """Distinct chunks aligned: tokens, groups and links of each, and the links' pairs one after another."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    whole: np.ndarray
    pairs: np.ndarray
    groups: np.ndarray


def load_tokenizers(folder: str | None = None) -> Tokenizers:
    """Read both tokenizer files on the driver; by default from the folder TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as byte_level, open(os.path.join(folder, MODEL_FILE), "rb") as pieces:
        return Tokenizers(byte_level.read(), pieces.read())


class TokenBytes(NamedTuple):
    """The bytes of all tokens of a vocabulary, one after another, and where each token's begin."""

    data: np.ndarray
    begin: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        length = np.array([len(t) for t in tokens])
        return cls(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(length) - length, length)


def _spells(ids: np.ndarray, n: np.ndarray, table: TokenBytes, text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the tokens of each chunk, ``n`` of them, spell its ``size`` bytes of ``text``."""
    right = sums(table.length[ids], np.concatenate([[0], np.cumsum(n)])) == size
    ids = ids[np.repeat(right, n)]
    spelt = table.data[ragged(table.begin[ids], table.length[ids])]
    wrong = spelt != text[np.repeat(right, size)]
    right[np.repeat(np.flatnonzero(right), size[right])[wrong]] = False
    return right


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible signs of Latin-1 stand for themselves, the other bytes in rising
    order for the letters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _encode(tokenize: Callable[[list[str]], list[list[int]]], chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all chunks, one after another, and how many each has; few are held as lists at a time."""
    ids, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(chunks), ENCODED_CHUNKS):
        some = tokenize(chunks[i : i + ENCODED_CHUNKS])
        ids.append(np.fromiter(chain.from_iterable(some), np.int64))
        n.append(np.fromiter(map(len, some), np.int64))
    return np.concatenate(ids), np.concatenate(n)


class Aligner:
    """Both tokenizers in a task, with the bytes of every token."""

    def __init__(self, files: Tokenizers):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        self.first = Tokenizer.from_str(files.byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
        byte = _letter_bytes()
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
        model = self.second
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(BLANK, " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.first_table, self.second_table = TokenBytes.of(self.first_bytes), TokenBytes.of(self.second_bytes)
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        #: Every id as text, followed by the sign that comes after it: within a side, between sides, groups and chunks.
        self.numbers = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;\n"], dtype=object)

    def align(self, chunks: list[str]) -> Chunks:
        """Align distinct chunks, each beginning with the blank that the second tokenizer adds itself."""
        a, n_a = _encode(lambda some: [e.ids for e in self.first.encode_batch_fast(some, add_special_tokens=False)], chunks)
        b, n_b = _encode(lambda some: self.second.encode([c[1:] for c in some], num_threads=1), chunks)
        encoded = [c.encode() for c in chunks]
        size = np.fromiter(map(len, encoded), np.int64, len(chunks))
        text = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        del encoded
        whole = _spells(a, n_a, self.first_table, text, size) & _spells(b, n_b, self.second_table, text, size)
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        a_ends, b_ends = np.cumsum(self.first_table.length[a]), np.cumsum(self.second_table.length[b])
        # every place where a token of either side ends closes one link: the tokens around it overlap there
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        common = a_ends[in_a] == b_ends[in_b]
        links = np.concatenate([[0], np.searchsorted(ends, np.cumsum(size * whole), side="right")])
        groups = np.full(len(chunks), "", dtype=object)
        groups[whole] = self._written(a, b, np.searchsorted(ends[common], a_ends), np.searchsorted(ends[common], b_ends), np.cumsum(n_b * whole)[whole])
        return Chunks(
            n_a * whole, n_b * whole, sums(common.astype(np.int64), links), np.diff(links), whole, a[in_a] * SECOND_IDS + b[in_b], groups
        )

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, chunk_ends: np.ndarray) -> list[str]:
        """The groups of every chunk as text; ``chunk_ends`` counts the second side's tokens up to each chunk's end."""
        mark_a = np.where(np.diff(a_group, append=-1) != 0, 1, 0)
        mark_b = np.where(np.diff(b_group, append=-1) != 0, 2, 0)
        mark_b[chunk_ends - 1] = 3
        words = np.empty(len(a) + len(b), dtype=object)
        words[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.numbers[mark_a, a]
        words[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = self.numbers[mark_b, b]
        return "".join(words).split("\n")[:-1]

    def slices(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Chunks]]:
        """Runs of texts: the first one's row, each text's first chunk (plus the total), the chunks, and these aligned.

        NULL and empty texts have no chunks.
        """
        sizes = pc.fill_null(pc.utf8_length(column), 0).to_pylist()
        start = 0
        while start < len(sizes):
            size, stop = 0, start
            while stop < len(sizes) and (stop == start or size + sizes[stop] <= SLICE_CHARS):
                size += sizes[stop]
                stop += 1
            number: defaultdict[str, int] = defaultdict()
            number.default_factory = number.__len__  # a new chunk gets the next number
            code, first = array("q"), [0]
            for text in column.slice(start, stop - start):
                if text := text.as_py():
                    code.extend(map(number.__getitem__, CHUNK_END.split(" " + text)))
                first.append(len(code))
            distinct = list(number)
            del number
            aligned = self.align(distinct)
            del distinct
            yield start, np.array(first), np.array(code), aligned
            del code, aligned  # before the next run is read
            start = stop


@lru_cache(maxsize=1)
def _aligner(files: Tokenizers) -> Aligner:
    """One aligner for all the tasks that a Python worker runs."""
    return Aligner(files)


def _texts_with_tokens(first: np.ndarray, code: np.ndarray, chunks: Chunks) -> np.ndarray:
    """Whether all of a text's chunks come back from their tokens, and there are any."""
    return (sums((~chunks.whole[code]).astype(np.int64), first) == 0) & (np.diff(first) > 0)


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, firsts array<int>, seconds array<int>, times array<int>"


def _aligned_texts(first: np.ndarray, code: np.ndarray, chunks: Chunks) -> Iterator[tuple[int, list[pa.Array]]]:
    """The columns ``ALIGNED`` of a slice's texts, some texts at a time, and how many texts were before these."""
    number, known = pd.factorize(chunks.pairs)
    number, begin = number.astype(np.int32), np.cumsum(chunks.n_links) - chunks.n_links
    start = 0
    while start < len(first) - 1:
        stop = max(int(np.searchsorted(first, first[start] + WRITTEN_CHUNKS, side="right")) - 1, start + 1)
        some, at = code[first[start] : first[stop]], first[start : stop + 1] - first[start]
        used = _texts_with_tokens(at, some, chunks)
        numbers = [sums(n[some], at) * used for n in (chunks.n_a, chunks.n_b, chunks.n_groups, chunks.n_links)]
        groups = [";".join(chunks.groups[some[a:b]]) if u else "" for a, b, u in zip(at[:-1], at[1:], used, strict=True)]
        shown = some[np.repeat(used, np.diff(at))]
        text = np.repeat(np.arange(len(used)) * len(known), numbers[3])
        place, distinct = pd.factorize(text + number[ragged(begin[shown], chunks.n_links[shown])])  # text after text
        text, pair = np.divmod(distinct, max(len(known), 1))
        pairs, n = known[pair], np.bincount(text, minlength=len(used))
        links = (pairs // SECOND_IDS, pairs % SECOND_IDS, np.bincount(place, minlength=len(distinct)))
        yield start, [*map(pa.array, numbers), pa.array(groups, pa.string()), *(lists(pa.array(c.astype(np.int32)), n) for c in links)]
        start = stop


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned(firsts, seconds)`` each pair stands, summed within each task: ``pair, docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def summed() -> pd.Series:
            return pd.concat(found).groupby(level=0).sum()

        for batch in batches:
            number, known = pd.factorize(_pairs(batch.column(0), batch.column(1)))
            found.append(pd.Series(np.bincount(number, minlength=len(known)), index=known))
            size += len(known)
            if size > SHARE_PAIRS:
                found = [summed()]
                size = len(found[0])
                if size > SHARE_PAIRS // 2:
                    yield _pair_batch(found.pop())
                    size = 0
        if found:
            yield _pair_batch(summed())

    return aligned.select("firsts", "seconds").mapInArrow(count, "pair bigint, docs bigint")


def _pairs(firsts: pa.ListArray, seconds: pa.ListArray) -> np.ndarray:
    """The pairs of all rows, one after another."""
    return firsts.flatten().to_numpy().astype(np.int64) * SECOND_IDS + seconds.flatten().to_numpy()


def _pair_batch(counts: pd.Series) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.index.to_numpy(np.int64)), pa.array(counts.to_numpy(np.int64))], names=["pair", "docs"])


class PerfectHash:
    """Numbers a fixed set of keys from 0 without gaps, at a few bits a key.

    A level is a table of bits.  A key that alone hashes to its bit sets it and
    stays there; all others go on to the next level.  A key's number is how many
    bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = 2 * len(keys)
            slots = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(alone)
            set_bits = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, placed + np.cumsum(set_bits) - set_bits))
            keys = keys[~alone[slots]]
            placed += int(set_bits.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(keys.astype(np.uint64) + np.uint64((level + 1) << 48)) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key outside the set."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, size)
            upto = bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)  # the slot's own bit comes last
            here = upto & 1 == 1
            out[left[here]] = (before[slots >> 3] + np.bitwise_count(upto) - 1)[here]
            left = left[~here]
        return out


class PairCounts(NamedTuple):
    """A share of all pairs by hash number: the pair itself, its documents, and if its first id has no higher count."""

    hashed: PerfectHash
    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and ``best`` of each pair; 0 and False for pairs of other shares."""
        at = self.hashed.number(pairs)
        known = at >= 0
        known[known] = self.pairs[at[known]] == pairs[known]
        docs, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        docs[known], best[known] = self.docs[at[known]], self.best[at[known]]
        return docs, best


def sum_counts(partial: DataFrame) -> PairCounts:
    """Add up ``partial(pair, docs)`` over all tasks, as dense vectors in the order of a perfect hash."""
    pairs = partial.select("pair").distinct().toArrow().column("pair").to_numpy()
    hashed = PerfectHash(pairs)
    size = len(pairs)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            np.add.at(total, hashed.number(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["docs"])

    vectors = partial.mapInArrow(dense, "docs binary").rdd.map(lambda row: np.frombuffer(row.docs, dtype=np.int64))
    docs = vectors.treeReduce(np.add) if size else np.zeros(0, dtype=np.int64)
    ordered = np.empty(size, dtype=np.int64)
    ordered[hashed.number(pairs)] = pairs
    highest = np.zeros(int(ordered.max(initial=-1)) // SECOND_IDS + 1, dtype=np.int64)
    np.maximum.at(highest, ordered // SECOND_IDS, docs)
    return PairCounts(hashed, ordered, docs, docs == highest[ordered // SECOND_IDS])


def align_texts(docs: DataFrame, files: Tokenizers | None = None, share_pairs: int = SHARE_PAIRS) -> DataFrame:
    """Align every row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of aligned
    groups and of links, ``n_best`` (links whose pair is in no fewer documents than
    any other of its first token), ``count_sum`` (documents holding each link's
    pair, added up) and ``groups``, such as ``5,6|9;7|3,4``.  A text that is NULL
    or empty, or whose tokens don't spell it out, has no tokens.  Repeated rows
    count as documents of their own.
    """
    spark = docs.sparkSession
    files = files or load_tokenizers()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        for batch in batches:
            for start, first, code, chunks in aligner.slices(batch.column("text")):
                for more, columns in _aligned_texts(first, code, chunks):
                    ids = batch.column("doc_id").slice(start + more, len(columns[0]))
                    yield pa.RecordBatch.from_arrays([ids, *columns], names=names)
                del first, code, chunks

    rows = _write_texts(docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {ALIGNED}"))
    partial = write_and_reload(count_pairs(rows), fresh_dir(spark, "alignment"))
    shares = max(1, -(-partial.select("pair").distinct().count() // share_pairs))
    zero = F.lit(0).cast("long")
    rows = rows.withColumns({"n_best": zero, "count_sum": zero})
    for share in range(shares):
        of_share = F.pmod(F.xxhash64(F.floor(F.col("pair") / SECOND_IDS)), F.lit(shares)) == share
        counts = spark.sparkContext.broadcast(sum_counts(partial.where(of_share)))
        found = _look_up(counts)("firsts", "seconds", "times")
        rows = rows.withColumn("found", found).withColumns({c: F.col(c) + F.col("found").getField(c) for c in ("n_best", "count_sum")}).drop("found")
        if share < shares - 1:
            rows = _write_texts(rows)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def _write_texts(rows: DataFrame) -> DataFrame:
    """Write aligned texts in small row groups, since their groups and pairs take several times the text's bytes."""
    path = fresh_dir(rows.sparkSession, "alignment")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.parquet(path)


def _look_up(counts: Broadcast[PairCounts]) -> Callable[..., Column]:
    """What one share of the pairs adds to ``n_best`` and ``count_sum`` of each text."""

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def look_up(firsts: pa.Array, seconds: pa.Array, times: pa.Array) -> pa.Array:
        number, known = pd.factorize(_pairs(firsts, seconds))
        docs, best = counts.value.look_up(known)
        links = times.flatten().to_numpy().astype(np.int64)
        of_text = np.concatenate([[0], np.cumsum(times.value_lengths().to_numpy())])
        added = (sums(links * best[number], of_text), sums(links * docs[number], of_text))
        return pa.StructArray.from_arrays([pa.array(a) for a in added], names=["n_best", "count_sum"])

    return look_up


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document, its groups as their SHA-256 (empty text without tokens)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_texts(docs).withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
