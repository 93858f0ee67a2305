"""Remove passages that also stand in an earlier document, found with suffix arrays.

A passage is ``LENGTH`` bytes.  Every window of that size has a key taken from
its own bytes only, so equal windows share it, and neighbouring windows mostly
do too.  The work goes in three steps, each spread by hash:

1. Keys that stand in two documents are found.  The few that stand in a good
   part of all documents are found first and sent to all tasks; their number is
   bounded by that share.  Text under these has keys of longer runs of bytes
   instead, as long as they are as frequent, so no key gathers a part of the corpus.
2. The stretches of text under such keys are dealt to shards by key.  Equal
   stretches are reduced to the earliest document on the way, so a line that a
   third of all documents hold arrives a few times only.
3. Each shard sorts the suffixes of the stretches that differ by induction.  Suffixes whose common prefixes
   reach the length hold the same passage, and all but the earliest document's
   go.

Texts are grouped in buckets of bounded size and NumPy works on whole buckets.  There
are more buckets and shards the more text there is, and a shard sorts a bounded
number of bytes at a time: whole keys together, and the stretches of a key too
frequent for that by keys of longer runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.suffixes import permuted_common_prefixes, suffix_array
from tabula.llm.textbytes import BYTE_VALUES, INVERSE, MULTIPLIER, TextSlice, powers, ragged, scramble, text_slices

LENGTH = 50
#: Bytes hashed together; a window's key is the least hash of all such runs in it.
GRAM = 24
#: A key in more than this share of the documents is sent to all tasks.
COMMON_SHARE = 1 / 200
#: Bytes of text that a bucket, and a shard, is made for.
BUCKET_BYTES = 1 << 23
#: Bytes of stretches whose suffixes are sorted together.
SORTED_BYTES = 1 << 21
LAST_ID = np.iinfo(np.int64).max


def _runs(part: TextSlice, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: first byte, number of windows, key (48 bits)."""
    data = part.data
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = min(gram, length)
    hashed, size, factor = BYTE_VALUES[data], 1, int(MULTIPLIER)
    while size < gram:  # double the run, or overlap two to reach the size
        step = min(size, gram - size)
        hashed = hashed[:-step] * np.uint64(factor) + hashed[step:]
        size, factor = size + step, factor * factor % 2**64 | 1
    hashed = scramble(hashed)
    reach = 1
    while reach < length - gram + 1:
        step = min(reach, length - gram + 1 - reach)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        reach += step
    change = np.append(True, hashed[1:] != hashed[:-1])
    change = np.append(change, np.ones(length, dtype=bool))
    change[part.offsets[:-1]] = True
    stops = np.maximum(part.offsets[1:] - length + 1, part.offsets[:-1])
    change[stops] = True
    starts = np.flatnonzero(change)
    count = np.diff(starts, append=len(change))
    text = np.searchsorted(part.offsets, starts, side="right") - 1
    inside = (starts < len(hashed)) & (starts < stops[np.minimum(text, len(stops) - 1)])
    starts, count = starts[inside], count[inside]
    return starts, count, (scramble(hashed[starts]) >> np.uint64(16)).astype(np.int64)


def _longer(gram: int, length: int) -> int:
    """Bytes hashed together where keys of ``gram`` bytes are too frequent."""
    return (gram + length + 1) // 2


def _cut_finer(
    part: TextSlice, starts: np.ndarray, counts: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some runs of windows, in the order of the text, cut anew by keys of ``gram`` bytes."""
    if not len(starts):
        return starts, counts, starts
    first = np.flatnonzero(np.append(True, starts[1:] != starts[:-1] + counts[:-1]))  # neighbours are read as one
    starts, sizes = starts[first], np.add.reduceat(counts, first) + length - 1
    offsets = np.append(0, np.cumsum(sizes))
    begin, count, key = _runs(TextSlice(0, len(sizes), part.data[ragged(starts, sizes)], offsets), length, gram)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    return starts[owner] + begin - offsets[owner], count, key


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids; NULL counts as later than any other."""
    return pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, LAST_ID).to_numpy()


def _keys_of_texts(part: TextSlice, starts: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of key and text, sorted by key."""
    text = np.searchsorted(part.offsets, starts, side="right") - 1
    order = np.lexsort([text, key])
    key, text = key[order], text[order]
    fresh = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)]
    return key[fresh], text[fresh]


def _common_keys(docs: DataFrame, length: int, total: int) -> np.ndarray:
    """Keys in more than ``COMMON_SHARE`` of all ``total`` documents, sorted.

    Keys of longer runs are among them, counted where those of shorter ones are frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 1 << 22):
                (starts, counts, keys), gram = _runs(part, length), GRAM
                while len(keys):
                    key, times = np.unique(_keys_of_texts(part, starts, keys)[0], return_counts=True)
                    often = times >= max(2, COMMON_SHARE * (part.stop - part.start))
                    yield pa.RecordBatch.from_arrays([pa.array(key[often]), pa.array(times[often])], names=["key", "times"])
                    if gram >= length:
                        break
                    frequent, gram = np.isin(keys, key[often]), _longer(gram, length)
                    starts, counts, keys = _cut_finer(part, starts[frequent], counts[frequent], length, gram)

    found = docs.select("text").mapInArrow(count, "key bigint, times bigint")
    summed = found.groupBy("key").agg(F.sum("times").alias("times"))
    common = summed.filter(F.col("times") > max(2, total * COMMON_SHARE)).select("key").toArrow()
    return np.sort(common.column(0).to_numpy())


def _blob(values: np.ndarray) -> bytes:
    """An array as compressed bytes after its size, to move between tasks."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays in a column of blobs."""
    return [
        np.frombuffer(pa.decompress(b[8:], int.from_bytes(b[:8], "little"), "zstd", asbytes=True), dtype=kind)
        for b in column.to_pylist()
    ]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_arrays(column, kind)])


def _shared_keys(docs: DataFrame, common: np.ndarray, length: int, parts: int) -> DataFrame:
    """``(bucket, keys)``: keys in two documents or more, sent to the buckets of these."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            for piece in text_slices(batch.column("text"), 1 << 22):
                starts, _, key = _runs(piece, length)
                key, text = _keys_of_texts(piece, starts, key)
                rare = ~np.isin(key, common)
                key, home = key[rare], bucket[piece.start : piece.stop][text[rare]].astype(np.int32)
                order = np.lexsort([home, key % parts])  # equal buckets in a row take little room
                edges = np.searchsorted((key % parts)[order], np.arange(parts + 1))
                filled = np.flatnonzero(np.diff(edges))
                rows = [order[edges[p] : edges[p + 1]] for p in filled]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(filled.astype(np.int32)),
                        pa.array([_blob(key[r].view(np.uint8).reshape(-1, 8)[:, :6]) for r in rows], pa.binary()),
                        pa.array([_blob(home[r]) for r in rows], pa.binary()),
                    ],
                    names=["part", "keys", "homes"],
                )

    def match(table: pa.Table) -> pa.Table:
        short = _joined(table.column("keys"), np.uint8).reshape(-1, 6)
        key = np.zeros((len(short), 8), dtype=np.uint8)
        key[:, :6] = short
        key, home = key.view(np.int64).ravel(), _joined(table.column("homes"), np.int32)
        order = np.argsort(key, kind="stable")
        key, home = key[order], home[order]
        again = key[1:] == key[:-1]
        shared = np.append(again, False) | np.append(False, again) if len(key) else np.zeros(0, bool)
        key, home = key[shared], home[shared]
        order = np.argsort(home, kind="stable")
        buckets, first = np.unique(home[order], return_index=True)
        found = [_blob(np.unique(k)) for k in np.split(key[order], first[1:])] if len(key) else []
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "keys": pa.array(found, pa.binary())})

    dealt = docs.select("bucket", "text").mapInArrow(deal, "part int, keys binary, homes binary")
    return dealt.groupBy("part").applyInArrow(match, "bucket int, keys binary")


STRETCHES = "part int, home int, bytes binary, docs binary, rows binary, starts binary, counts binary, keys binary"
SPANS = "bucket int, rows binary, starts binary, counts binary"


def _row_keys(ids: np.ndarray, texts: pa.ChunkedArray) -> np.ndarray:
    """A key for each row, from its id and text; rows alike in both are alike in what goes."""
    return np.array(
        [xxhash.xxh3_64_intdigest(t or "", i & LAST_ID) for i, t in zip(ids.tolist(), texts.to_pylist(), strict=True)],
        dtype=np.uint64,
    )


def _later(content: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which stretches also stand, byte for byte, in a smaller document among these."""
    order = np.lexsort([docs, content])
    fresh = np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
    leader = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = docs[order] > docs[leader]
    return later


def _dealt(
    part: TextSlice, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, keys: np.ndarray, common: np.ndarray, length: int
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that a smaller one of these ``docs`` holds, and the other runs with the keys to deal them by.

    Runs whose key is ``common`` are cut by keys of longer runs of bytes.
    """
    gone, left, gram, total = [], [], GRAM, _running(part.data)
    while True:
        text = np.searchsorted(part.offsets, starts, side="right") - 1
        later = _later(_contents(total, starts, counts + length - 1), docs[text])
        gone.append((starts[later], counts[later]))
        starts, counts, keys = starts[~later], counts[~later], keys[~later]
        crowded = np.isin(keys, common) & (gram < length)
        left.append((starts[~crowded], counts[~crowded], keys[~crowded]))
        if not crowded.any():
            return tuple(map(np.concatenate, zip(*gone, strict=True))), tuple(map(np.concatenate, zip(*left, strict=True)))
        gram = _longer(gram, length)
        starts, counts, keys = _cut_finer(part, starts[crowded], counts[crowded], length, gram)


def _varied(key: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which stretches have a different one under the same key, with which they may share a part."""
    order = np.lexsort([content, key])
    new_key = np.append(True, key[order][1:] != key[order][:-1])
    last = np.append(new_key[1:], True)
    first = order[np.flatnonzero(new_key)][np.cumsum(new_key) - 1]
    final = order[np.flatnonzero(last)][np.cumsum(new_key) - 1]
    out = np.zeros(len(key), dtype=bool)
    out[order] = content[first] != content[final]
    return out


def _running(data: np.ndarray) -> np.ndarray:
    """Sums over the bytes up to each place, from which ``_contents`` takes those of a stretch."""
    return np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(len(data))[: len(data)]))


def _contents(total: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key for each stretch of the bytes with these running sums."""
    return scramble((total[starts + sizes] - total[starts]) * powers(len(total), INVERSE)[starts]) + sizes.astype(np.uint64)


def _slices(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut a row of items into runs of about ``most`` bytes: first item and stop."""
    begins = np.cumsum(sizes) - sizes
    edges = np.flatnonzero(np.diff(begins // most, prepend=-1)).tolist()
    return list(zip(edges, [*edges[1:], len(sizes)], strict=False))


def _covered(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of some stretches that also begin in a smaller document: stretch and place."""
    ends = np.cumsum(sizes + 1)
    text = np.ones(int(ends[-1]) + 1, dtype=np.int64)  # a 1 after every stretch, the only 0 at the end
    stretch = np.append(np.repeat(np.arange(len(sizes)), sizes + 1), len(sizes))
    room = np.append(ends, len(text))[stretch] - 1 - np.arange(len(text))
    room[-1] = 0
    text[room > 0] = data.astype(np.int64) + 2
    text[-1] = 0
    order = suffix_array(text)
    same = permuted_common_prefixes(text, order, room)[order] >= length
    owner = np.append(docs, LAST_ID)[stretch][order]
    group = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(owner, group), np.diff(group, append=len(order)))
    found = np.sort(order[(least < owner) & (room[order] >= length)])
    return stretch[found], found - (ends - sizes - 1)[stretch[found]]


def _repeated(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, keys: np.ndarray, length: int, gram: int = GRAM
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of stretches of ``data`` that also begin in a smaller document: stretch, place, number of windows.

    ``keys`` are those of runs of ``gram`` bytes; equal windows have the same one.
    """
    none = np.zeros(0, np.int64)
    content = np.concatenate(
        [none.view(np.uint64)]
        + [_contents(_running(data[starts[a] : starts[b - 1] + sizes[b - 1]]), starts[a:b] - starts[a], sizes[a:b]) for a, b in _slices(sizes, SORTED_BYTES)]
    )
    later = _later(content, docs)
    found = [(np.flatnonzero(later), np.zeros(int(later.sum()), np.int64), (sizes - length + 1)[later])]
    left = np.flatnonzero(~later & _varied(keys, content))
    left = left[np.argsort(keys[left], kind="stable")]
    first = np.flatnonzero(np.diff(keys[left], prepend=-1))
    room = np.add.reduceat(sizes[left], first) if len(left) else none
    crowded = (room > SORTED_BYTES) & (gram < length)
    few = ~np.repeat(crowded, np.diff(first, append=len(left)))
    together, begins = left[few], np.append(0, np.cumsum(np.diff(first, append=len(left))[~crowded]))
    for a, b in _slices(room[~crowded], SORTED_BYTES):
        r = together[begins[a] : begins[b]]
        stretch, place = _covered(data[ragged(starts[r], sizes[r])], sizes[r], docs[r], length)
        found.append((r[stretch], place, np.ones(len(place), np.int64)))
    finer = _longer(gram, length)
    for r in np.split(left, first[1:]) if crowded.any() else ():
        if sizes[r].sum() <= SORTED_BYTES:
            continue
        raw, cut = data[ragged(starts[r], sizes[r])], []
        offsets = np.append(0, np.cumsum(sizes[r]))
        for a, b in _slices(sizes[r], SORTED_BYTES):
            part = TextSlice(a, b, raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            begin, count, key = _runs(part, length, finer)
            cut.append((begin + offsets[a], count, key))
        begin, count, key = map(np.concatenate, zip(*cut, strict=True))
        owner = np.searchsorted(offsets, begin, side="right") - 1
        stretch, place, windows = _repeated(raw, begin, count + length - 1, docs[r][owner], key, length, finer)
        found.append((r[owner[stretch]], (begin - offsets[owner])[stretch] + place, windows))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def repeated_passages(docs: DataFrame, length: int, parts: int, total: int) -> DataFrame:
    """Runs of windows to remove, by bucket and row key, from all ``total`` rows of ``docs(bucket, doc_id, text)``."""
    common = _common_keys(docs, length, total)
    shared = _shared_keys(docs, common, length, parts)

    def cut(keys: pa.Table, texts: pa.Table) -> pa.Table:
        wanted = np.union1d(common, _joined(keys.column("keys"), np.int64))
        ids = _ids(texts.column("doc_id"))
        rows = _row_keys(ids, texts.column("text"))
        out = []
        for piece in text_slices(texts.column("text").combine_chunks(), 1 << 22) if len(ids) else ():
            home = texts.column("bucket")[0].as_py()
            starts, counts, key = _runs(piece, length)
            kept = np.isin(key, wanted)
            of_piece = ids[piece.start : piece.stop]
            (starts, counts), found = _dealt(piece, of_piece, starts[kept], counts[kept], key[kept], common, length)
            text = np.searchsorted(piece.offsets, starts, side="right") - 1
            settled = rows[piece.start + text], starts - piece.offsets[text], counts
            out.append((home % parts, home, None, None, *map(_blob, settled), None))
            starts, counts, key = found
            sizes = counts + length - 1
            text = np.searchsorted(piece.offsets, starts, side="right") - 1
            row, doc, begin = rows[piece.start + text], ids[piece.start + text], starts - piece.offsets[text]
            part = key % parts
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(np.sort(part), np.arange(parts + 1))
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    r = order[a:b]
                    raw = piece.data[ragged(starts[r], sizes[r])]
                    out.append((p, home, *map(_blob, (raw, doc[r], row[r], begin[r], counts[r], key[r]))))
        names = [c.split()[0] for c in STRETCHES.split(", ")]
        kinds = [pa.int32()] * 2 + [pa.binary()] * 6
        columns = zip(*out, strict=True) if out else [()] * 8
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def search(table: pa.Table) -> pa.Table:
        settled = pc.is_null(table.column("bytes"))
        ready, table = table.filter(settled), table.filter(pc.invert(settled))
        out = list(zip(*(ready.column(c).to_pylist() for c in ("home", "rows", "starts", "counts")), strict=True))
        if table.num_rows:
            data = _joined(table.column("bytes"), np.uint8)
            docs_, begin, counts = (_joined(table.column(c), np.int64) for c in ("docs", "starts", "counts"))
            rows = _arrays(table.column("rows"), np.uint64)
            row, homes = np.concatenate(rows), np.repeat(table.column("home").to_numpy(), [len(r) for r in rows])
            sizes = counts + length - 1
            keys = _joined(table.column("keys"), np.int64)
            at, place, windows = _repeated(data, np.cumsum(sizes) - sizes, sizes, docs_, keys, length)
            begins = begin[at] + place
            order = np.argsort(homes[at], kind="stable")
            buckets, edges = np.unique(homes[at][order], return_index=True)
            for bucket, r in zip(buckets.tolist(), np.split(order, edges[1:]), strict=False):
                out.append((bucket, *map(_blob, (row[at[r]], begins[r], windows[r]))))
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = [pa.int32()] + [pa.binary()] * 3
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in SPANS.split(", ")])

    stretches = shared.groupBy("bucket").cogroup(docs.groupBy("bucket")).applyInArrow(cut, STRETCHES)
    return stretches.groupBy("part").applyInArrow(search, SPANS)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also begins in a smaller document.

    Reads ``docs(doc_id, text)``, texts as UTF-8 bytes, NULL as empty.  Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``,
    the remaining bytes joined, for every row.  Strings are judged on the input
    and do not cross documents.  Rows with one ``doc_id`` do not remove from
    each other; a NULL id counts as the largest.  All columns of the row follow
    as the struct ``row``, but for ``text``.
    """
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts, buckets = (max(n, -(-size // BUCKET_BYTES)) for n in (partitions, 4 * partitions))
    docs = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), F.col("doc_id").cast("long"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    )
    kind = docs.schema["row"].dataType.simpleString()

    def cut(spans: pa.Table, texts: pa.Table) -> pa.Table:
        ids = _ids(texts.column("doc_id"))
        rows = _row_keys(ids, texts.column("text"))
        row = _joined(spans.column("rows"), np.uint64)
        order = np.argsort(row, kind="stable")
        row = row[order]
        begin, count = (_joined(spans.column(c), np.int64)[order] for c in ("starts", "counts"))
        low, high = np.searchsorted(row, rows), np.searchsorted(row, rows, side="right")
        out = []
        for text, a, b in zip(texts.column("text").to_pylist(), low.tolist(), high.tolist(), strict=True):
            raw = (text or "").encode()
            if a == b:
                out.append((len(raw), 0, 0, raw))
                continue
            level = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(level, begin[a:b], 1)
            np.add.at(level, begin[a:b] + count[a:b] + length - 1, -1)
            gone = np.cumsum(level)[:-1] > 0
            spans_ = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), spans_, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        columns = list(zip(*out, strict=True)) if out else [()] * 4
        return pa.table(
            [texts.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()), texts.column("row")],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"],
        )

    # the texts as they are here, so that both steps read them from one shuffle
    spans = repeated_passages(docs, length, parts, total)
    return (
        spans.groupBy("bucket")
        .cogroup(docs.groupBy("bucket"))
        .applyInArrow(cut, f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, row {kind}")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes that an earlier one holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
