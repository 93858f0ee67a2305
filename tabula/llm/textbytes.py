"""Text columns as flat byte arrays, for NumPy kernels inside Spark tasks.

Arrow keeps a string column as one run of UTF-8 bytes plus offsets.  The
helpers here cut that run into slices of bounded size and find and hash its
words with a handful of array passes, so no Python string is made per word.
A word is a maximal run of bytes other than the blank and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled on its own.
SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class TextSlice(NamedTuple):
    """Rows ``start`` to ``stop`` of a column: their bytes and ``stop - start + 1`` offsets."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: begin and end in ``padded``, and each text's first word (plus the total)."""

    padded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of rows of about ``max_bytes``; NULL counts as empty."""
    if len(column) == 0:
        return
    flat = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = flat.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(flat):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(flat))
        yield TextSlice(start, stop, raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def pad(part: TextSlice, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The slice's bytes with a blank before, between and after the texts, and the texts' begins."""
    begins = part.offsets + np.arange(1, len(part.offsets) + 1)
    out = np.empty(len(part.data) + len(begins), dtype=np.uint8)
    text = np.ones(len(out), dtype=bool)
    text[begins - 1] = False
    out[text] = _LOWER[part.data] if lower else part.data
    out[begins - 1] = 32
    return out, begins


def words_of(part: TextSlice, lower: bool = False) -> Words:
    """Find the words of every text of the slice; ``lower`` maps A-Z to a-z first."""
    padded, begins = pad(part, lower)
    space = SPACE[padded]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    return Words(padded, starts, ends, np.searchsorted(starts, begins))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random odd-multiplier polynomial over random byte values: equal spans get equal keys,
#: and two different ones meet with a chance of about 2**-64.
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
#: Times the multiplier it is 1 modulo 2**64.
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def powers(n: int, base: np.uint64 = MULTIPLIER) -> np.ndarray:
    """The first ``n`` powers of the multiplier, or another base, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key for each word, the same wherever the word stands."""
    if len(words.starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    begin = int(words.starts[0])
    values = BYTE_VALUES[words.padded[begin:]]
    values[SPACE[words.padded[begin:]]] = 0
    spans = np.diff(words.starts, append=len(words.padded))
    place = np.arange(begin, len(words.padded)) - np.repeat(words.starts, spans)
    values *= powers(int(spans.max()))[place]
    return scramble(np.add.reduceat(values, words.starts - begin))


def char_values(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value per character and the byte position where each begins."""
    begins = np.flatnonzero((padded & 0xC0) != 0x80)
    values = BYTE_VALUES[padded]
    place = np.arange(len(padded)) - np.repeat(begins, np.diff(begins, append=len(padded)))
    for k in (1, 2, 3):
        values[place == k] *= MULTIPLIER ** np.uint64(k)
    return scramble(np.add.reduceat(values, begins)), begins


class KeyIndex:
    """Positions of 64-bit keys in a fixed list, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray, bits: int | None = None):
        self.keys = keys
        bits = bits or max(8, int(np.ceil(np.log2(max(len(keys), 1)))) + 3)
        left = np.arange(len(keys), dtype=np.int32)
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        salt = 1
        while len(left) or not self.tables:
            factor, shift = np.uint64(0x9E3779B97F4A7C15 * salt % 2**64 | 1), np.uint64(64 - bits)
            table = np.full(1 << bits, -1, dtype=np.int32)
            slots = (keys[left] * factor) >> shift
            table[slots[::-1]] = left[::-1]
            self.tables.append((factor, shift, table))
            left = left[table[slots] != left]
            salt += 2
            bits = max(8, min(bits, int(np.ceil(np.log2(max(len(left), 1)))) + 6))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        if len(self.keys) == 0:
            return np.full(len(keys), -1, dtype=np.int32)
        out = np.full(len(keys), -1, dtype=np.int32)
        for factor, shift, table in self.tables:
            at = table[(keys * factor) >> shift]
            np.copyto(out, at, where=(at >= 0) & (self.keys[at] == keys))
        return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; ``first`` holds each run's begin plus the total."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[first[1:]] - total[first[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of runs given by begin and length, run after run."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its items and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)
