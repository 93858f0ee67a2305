"""Encode texts with a SentencePiece merge vocabulary and seeded merge-dropout, and decode them.

Encoding merges neighbouring symbols, best score first and leftmost first, as
the vocabulary was built.  With dropout every candidate merge is skipped if a
hash of the seed, the text, the chunk's place in it and the candidate's place
says so, which gives varied segmentations that all decode to the same text.

No merge joins a character to a blank after it, so a text falls into chunks
that are merged apart.  Each distinct chunk of a batch is merged once without
dropout, all of them together in array operations; an occurrence that skips
none of the candidates met there shares the result, every other one is merged
on its own.  A long chunk has an agenda of its own.

Characters outside the vocabulary, and the sign that stands for a blank, are
written as bytes, so every text survives the round trip.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.textbytes import KeyIndex, TextSlice, lists, pad, powers, ragged, scramble, text_slices
from tabula.llm.vocabulary import BLANK, Vocabulary, load_vocabulary

DROPOUT = 0.1
#: Symbols a chunk may have to be merged together with others.
SHORT_CHUNK = 32
#: Bytes of text encoded at once: more text repeats more of its chunks.
ENCODE_BYTES = 1 << 21
#: Occurrences of chunks tested for skipped merges at once.
SKIP_CHUNKS = 1 << 16
#: Pieces decoded at once.
DECODE_PIECES = 1 << 18
NO_MERGE = np.iinfo(np.int32).max


def _place(begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of where in its chunk a candidate merge begins, joins and ends."""
    place = (begin.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21))
    return scramble(place ^ end.astype(np.uint64))


class Encoder:
    """Merge tables of a vocabulary and the encoding of text slices."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0, seed: int = 0):
        ids = {p: i for i, (p, o) in enumerate(zip(vocabulary.pieces, vocabulary.ordinary, strict=True)) if o}
        order = np.unique([-vocabulary.scores[i] for i in ids.values()], return_inverse=True)[1]
        rank = dict(zip(ids.values(), order.tolist(), strict=True))
        pairs = [
            (ids[p[:cut]] << 32 | ids[p[cut:]], i, rank[i])
            for p, i in ids.items()
            for cut in range(1, len(p))
            if p[:cut] in ids and p[cut:] in ids
        ]
        keys, self.merged, self.rank = (np.array(x) for x in zip(*pairs, strict=True))
        self.merged, self.rank = self.merged.astype(np.int32), self.rank.astype(np.int32)
        self.pairs = KeyIndex(scramble(keys.astype(np.uint64)))
        self.bytes = np.array(vocabulary.byte_ids)
        self.chars = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != BLANK:
                self.chars[ord(piece)] = i
        self.blank = self.chars[32] = ids[BLANK]
        self.threshold = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.seed = np.uint64(seed)

    def _skipped(self, draw: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether chunks with these draws skip the candidates at these places."""
        return scramble(draw ^ place) < self.threshold

    def _candidates(self, left, right, draw, place) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_MERGE`` for none or skipped) and result of merging pairs of symbols; no draw skips none."""
        found = self.pairs.find(scramble(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)))
        known = found >= 0
        if draw is not None:
            known &= ~self._skipped(draw, place)
        return np.where(known, self.rank[found], NO_MERGE), self.merged[found]

    def _merge_short(
        self, symbols: np.ndarray, length: np.ndarray, draw: np.ndarray | None, met: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of symbols (one chunk a row) until no candidate is left; rows and their lengths.

        ``met`` receives the rows and places of all candidates.
        """
        n, width = symbols.shape
        columns = np.arange(width)
        begin = np.minimum(np.arange(width + 1), length[:, None]).astype(np.int32)
        rank = np.full((n, width), NO_MERGE, dtype=np.int32)
        into = np.zeros((n, width), dtype=np.int32)

        def look(rows: np.ndarray, at: np.ndarray) -> None:
            place = _place(begin[rows, at], begin[rows, at + 1], begin[rows, at + 2])
            found, into[rows, at] = self._candidates(
                symbols[rows, at], symbols[rows, at + 1], None if draw is None else draw[rows], place
            )
            rank[rows, at] = found
            if met is not None:
                met.append((rows[found < NO_MERGE], place[found < NO_MERGE]))

        look(*np.nonzero(columns < length[:, None] - 1))
        rows = np.arange(n)
        while len(rows):
            at = rank[rows].argmin(axis=1)
            open_ = rank[rows, at] < NO_MERGE
            rows, at = rows[open_], at[open_]
            if not len(rows):
                break
            symbols[rows, at] = into[rows, at]
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            for table in (symbols, rank, into):
                table[rows] = np.take_along_axis(table[rows], after, axis=1)
            begin[rows, :-1] = np.take_along_axis(begin[rows], columns + (columns > at[:, None]), axis=1)
            length[rows] -= 1
            rank[rows, length[rows] - 1] = NO_MERGE
            left, right = at > 0, at < length[rows] - 1
            look(rows[left], at[left] - 1)
            look(rows[right], at[right])
        return symbols, length

    def _merge_long(self, symbols: np.ndarray, draw: np.uint64 | None) -> np.ndarray:
        """Merge one chunk of any length with an agenda of candidates."""
        symbols = symbols.copy()
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        agenda: list[tuple[int, int, int, int]] = []

        def look(left: np.ndarray) -> None:
            right = after[left]
            rank, into = self._candidates(symbols[left], symbols[right], draw, _place(left, right, after[right]))
            for r, i, j, m in zip(rank.tolist(), left.tolist(), after[right].tolist(), into.tolist(), strict=True):
                if r < NO_MERGE:
                    heapq.heappush(agenda, (r, i, j, m))

        look(np.arange(n - 1))
        while agenda:
            _, i, end, into = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] < 0 or j >= n or after[j] != end or symbols[j] < 0:
                continue
            symbols[i], symbols[j], after[i] = into, -1, end
            if end < n:
                before[end] = i
            look(np.array([x for x in (before[i], i) if x >= 0 and after[x] < n], dtype=np.int64))
        return symbols[symbols >= 0]

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, size: np.ndarray, draw: np.ndarray | None, met: list | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of the chunks that begin at ``starts``; where each one's begin, and how many it has.

        With ``met``, which receives chunks and places of all candidates, long chunks are left out.
        """
        result, count = [np.zeros(0, dtype=np.int32)], np.zeros(len(starts), dtype=np.int64)
        where = np.zeros(len(starts), dtype=np.int64)
        total, low = 0, 0
        for high in (4, 8, 12, 16, SHORT_CHUNK):
            rows = np.flatnonzero((size > low) & (size <= high))
            low = high
            if len(rows):
                inside = np.arange(high) < size[rows][:, None]
                table = np.where(inside, symbols[np.minimum(starts[rows][:, None] + np.arange(high), len(symbols) - 1)], 0)
                here = None if met is None else []
                table, count[rows] = self._merge_short(table, size[rows].copy(), None if draw is None else draw[rows], here)
                if met is not None:
                    met.extend((rows[r], place) for r, place in here)
                result.append(table[np.arange(high) < count[rows][:, None]])
                where[rows] = total + np.cumsum(count[rows]) - count[rows]
                total += len(result[-1])
        for row in np.flatnonzero(size > SHORT_CHUNK) if met is None else ():
            chunk = symbols[starts[row] : starts[row] + size[row]]
            result.append(self._merge_long(chunk, None if draw is None else draw[row]))
            where[row], count[row] = total, len(result[-1])
            total += len(result[-1])
        return np.concatenate(result), where, count

    def _symbols(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of a slice's texts, where their chunks begin, and each text's first chunk (plus the total)."""
        padded, begins = pad(part)
        lead = (padded & 0xC0) != 0x80
        points = np.frombuffer(padded.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        char = self.chars[points][np.cumsum(lead) - 1]
        keep = lead | (char < 0)
        sizes = np.diff(part.offsets)
        keep[begins[:-1][sizes == 0] - 1] = False  # an empty text has no blank before it
        keep[-1] = False
        kept = np.flatnonzero(keep)
        symbols = np.where(char < 0, self.bytes[padded], char)[kept].astype(np.int32)
        first = np.searchsorted(kept, begins - 1)
        if not len(symbols):
            return symbols, np.zeros(0, dtype=np.int64), np.zeros(len(sizes) + 1, dtype=np.int64)

        blank, raw = symbols == self.blank, char[kept] < 0
        cut = np.ones(len(symbols), dtype=bool)
        cut[1:] = (blank[1:] & ~blank[:-1]) | raw[1:] | raw[:-1]
        cut[first[:-1][sizes > 0]] = True
        starts = np.flatnonzero(cut)
        return symbols, starts, np.searchsorted(starts, first)

    def _keys(self, symbols: np.ndarray, starts: np.ndarray, length: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A key for each chunk, the same wherever it stands, and what its dropout is drawn from."""
        place = np.arange(len(symbols)) - np.repeat(starts, length)
        key = scramble(
            np.add.reduceat(scramble(symbols.astype(np.uint64) + np.uint64(1)) * powers(int(length.max()))[place], starts)
        )
        index = np.arange(len(starts)) - np.repeat(of_text[:-1], np.diff(of_text))
        mixed = np.concatenate([[np.uint64(0)], np.cumsum(scramble(key + index.astype(np.uint64)), dtype=np.uint64)])
        text = np.repeat(mixed[of_text[1:]] - mixed[of_text[:-1]], np.diff(of_text))
        return key, scramble(key ^ scramble(scramble(text + self.seed) + index.astype(np.uint64)))

    def _skipping(self, draw: np.ndarray, code: np.ndarray, met: list[tuple[np.ndarray, np.ndarray]], distinct: int) -> np.ndarray:
        """Whether each occurrence of the chunks ``code`` skips a candidate that its chunk ``met``."""
        chunk, place = (np.concatenate(x) for x in zip(*met, strict=True))
        place = place[np.argsort(chunk, kind="stable")]
        n = np.bincount(chunk, minlength=distinct)
        begin = np.cumsum(n) - n
        out = np.zeros(len(code), dtype=bool)
        for i in range(0, len(code), SKIP_CHUNKS):
            some = code[i : i + SKIP_CHUNKS]
            of = i + np.repeat(np.arange(len(some)), n[some])
            out[of[self._skipped(draw[of], place[ragged(begin[some], n[some])])]] = True
        return out

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a slice's texts, text after text, and how many each has."""
        symbols, starts, of_text = self._symbols(part)
        if not len(symbols):
            return symbols, np.diff(of_text)
        length = np.diff(starts, append=len(symbols))
        key, draw = self._keys(symbols, starts, length, of_text)
        code, distinct = pd.factorize(key)
        del key
        at = np.zeros(len(distinct), dtype=np.int64)
        at[code[::-1]] = np.arange(len(code))[::-1]
        met = [] if self.threshold else None
        pieces, where, count = self._merge(symbols, starts[at], length[at], None, met)
        where, count = where[code], count[code]
        if self.threshold:
            own = length > SHORT_CHUNK
            if met:
                own |= self._skipping(draw, code, met, len(at))
                met.clear()
            own = np.flatnonzero(own)
            more, begin, count[own] = self._merge(symbols, starts[own], length[own], draw[own])
            where[own] = len(pieces) + begin
            pieces = np.concatenate([pieces, more])
        ids = pieces[ragged(where, count)]
        ends = np.concatenate([[0], np.cumsum(count)])
        return ids, ends[of_text[1:]] - ends[of_text[:-1]]


def encode_texts(
    docs: DataFrame, dropout: float = DROPOUT, seed: int = 0, model_path: str | None = None
) -> DataFrame:
    """``doc_id, piece_ids`` for every row of ``docs(doc_id, text)``.

    NULL text gives NULL, an empty one an empty list.  The same text and seed
    give the same pieces; ``dropout=0`` gives the library's own segmentation.
    """
    vocabulary = load_vocabulary(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, dropout, seed)
        for batch in batches:
            for part in text_slices(batch.column("text"), ENCODE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, count = encoder.encode(part)
                column = lists(pa.array(ids), count)
                empty = rows.column("text").is_null()
                if rows.column("text").null_count:
                    column = pa.ListArray.from_arrays(column.offsets, column.values, mask=empty)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), column], names=["doc_id", "piece_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text`` to rows with ``piece_ids``; NULL gives NULL.

    Ids that stand for no text, and bytes that form no character, decode as
    nothing and as the replacement character.
    """
    vocabulary = load_vocabulary(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = [p.replace(BLANK, " ").encode() if o else b"" for p, o in zip(vocabulary.pieces, vocabulary.ordinary, strict=True)]
        for byte, i in enumerate(vocabulary.byte_ids):
            raw[i] = bytes([byte])
        size = np.array([len(r) for r in raw])
        first, data = np.cumsum(size) - size, np.frombuffer(b"".join(raw), dtype=np.uint8)
        for batch in batches:
            column = batch.column("piece_ids")
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(column):
                done = ends[start - 1] if start else 0
                stop = max(int(np.searchsorted(ends, done + DECODE_PIECES, side="right")), start + 1)
                rows = batch.slice(start, stop - start)
                ids = rows.column("piece_ids").flatten().to_numpy()
                text = data[ragged(first[ids], size[ids])].tobytes()
                place = np.append(0, np.cumsum(size[ids]))[np.append(0, ends[start:stop] - done)]
                there = rows.column("piece_ids").is_valid().to_pylist()
                texts = [
                    text[a + 1 : b].decode("utf-8", "replace") if valid else None  # without the blank before it
                    for a, b, valid in zip(place[:-1].tolist(), place[1:].tolist(), there, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"]
                )
                start = stop

    from pyspark.sql.types import StringType, StructType

    plain = encoded.drop("text")
    return plain.mapInArrow(decode, StructType([*plain.schema.fields]).add("text", StringType()))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces under merge-dropout, and whether they decode to its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_texts(encode_texts(docs).withColumn("n_pieces", F.size("piece_ids")))
    return decoded.select("doc_id", "n_pieces", "piece_ids", F.sha2("text", 256).alias("decoded_sha256"))
