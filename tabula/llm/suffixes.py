"""Suffix arrays by induced sorting, in array operations, and permuted common prefixes.

Suffixes are classified as smaller (S) or larger (L) than the next one.  The
leftmost S suffix of each run is sorted first: the substrings between them are
sorted by induction and named, and the shortened string of names is sorted in
turn, each level naming twice as many substrings.  From these few suffixes all
others follow: scanning the buckets of first letters upwards places the L
suffixes, scanning downwards the S suffixes, each bucket in one step.
"""

from __future__ import annotations

import numpy as np

from tabula.llm.textbytes import powers, scramble


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one counts as smaller."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    decides = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    rises = np.append(text[1:] > text[:-1], True)
    return rises[decides]


def _scan(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], letters: range) -> list[np.ndarray]:
    """Place every ``wanted`` suffix by scanning the buckets of ``letters`` in turn.

    A bucket holds the suffixes placed so far, then ``seeds``.  A scanned suffix
    places the one before it, behind all that its own bucket holds.
    """
    placed: list[list[np.ndarray]] = [[] for _ in seeds]

    def place(scanned: np.ndarray, here: int) -> np.ndarray:
        before = scanned[scanned > 0] - 1
        before = before[wanted[before]]
        letter = text[before]
        order = np.argsort(letter, kind="stable")
        found, first = np.unique(letter[order], return_index=True)
        same = before[:0]
        for c, part in zip(found.tolist(), np.split(before[order], first[1:]), strict=False):
            if c == here:
                same = part
            else:
                placed[c].append(part)
        return same

    for c in letters:
        waiting = np.concatenate(placed[c]) if placed[c] else np.zeros(0, np.int64)
        placed[c] = []
        while len(waiting):
            placed[c].append(waiting)
            waiting = place(waiting, c)
        if len(seeds[c]):
            place(seeds[c], -1)
    return [np.concatenate(p) if p else np.zeros(0, np.int64) for p in placed]


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs."""
    first = np.searchsorted(text[lms], np.arange(letters + 1))
    seeds = [lms[first[c] : first[c + 1]] for c in range(letters)]
    large = _scan(text, ~smaller, seeds, range(letters))
    small = _scan(text, smaller, [p[::-1] for p in large], range(letters - 1, -1, -1))
    small[0] = np.append(small[0], len(text) - 1)  # the end of the text comes before all
    return np.concatenate([x for c in range(letters) for x in (large[c], small[c][::-1])])


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names; each round names twice as many of them."""
    reach = 1
    order = np.argsort(names, kind="stable")
    while names.max(initial=0) + 1 < len(names):
        pair = names * (len(names) + 1) + np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
        order = np.argsort(pair, kind="stable")
        fresh = np.diff(pair[order], prepend=-1) != 0
        names = np.empty_like(names)
        names[order] = np.cumsum(fresh) - 1
        reach *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of the suffixes of ``text`` in order.

    ``text`` holds small whole numbers and ends with its only 0.
    """
    letters = int(text.max()) + 1
    smaller = _smaller_than_next(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) < 2:
        return _induce(text, smaller, lms, letters)
    # sort the substrings from each leftmost smaller suffix to the next one
    sorted_ = _induce(text, smaller, lms[np.argsort(text[lms], kind="stable")], letters)
    is_lms = np.zeros(len(text), dtype=bool)
    is_lms[lms] = True
    sorted_ = sorted_[is_lms[sorted_]]
    stops = np.append(lms[1:] + 1, len(text))
    place = np.arange(int(lms[0]), len(text)) - np.repeat(lms, np.diff(lms, append=len(text)))
    value = scramble(text[lms[0] :].astype(np.uint64) + np.uint64(1)) * powers(int(place.max()) + 1)[place]
    content = scramble(np.add.reduceat(value, lms - lms[0])) + scramble((stops - lms).astype(np.uint64))
    content += scramble(text[stops - 1].astype(np.uint64) + np.uint64(7))
    at = np.searchsorted(lms, sorted_)
    name = np.empty(len(lms), dtype=np.int64)
    name[at] = np.cumsum(np.append(True, content[at][1:] != content[at][:-1])) - 1
    return _induce(text, smaller, lms[_rank_names(name)], letters)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position the letters its suffix shares with the one before it in order.

    Counts end at ``room``, the letters left in the position's own part.  Where
    the letters before both suffixes agree, the count is one less than at the
    position before; only the others are compared, several letters at a time.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n - 1
    start = np.append(True, room[1:] != room[:-1] - 1)
    compared = np.flatnonzero(start | (before == 0) | (text[np.arange(n) - 1] != text[before - 1]))
    padded = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    four = padded[:n] | padded[1 : n + 1] << np.uint64(16) | padded[2 : n + 2] << np.uint64(32) | padded[3 : n + 3] << np.uint64(48)
    shared = np.zeros(len(compared), dtype=np.int64)
    active = np.flatnonzero(compared != n - 1)
    while len(active):
        a, b = compared[active] + shared[active], before[compared[active]] + shared[active]
        inside = (a < n) & (b < n)
        active, a, b = active[inside], a[inside], b[inside]
        apart = four[a] ^ four[b]
        equal = np.zeros(len(a), dtype=np.int64)
        for k in (1, 2, 3):
            equal += (apart & np.uint64((1 << 16 * k) - 1)) == 0
        equal += apart == 0
        shared[active] += equal
        active = active[(equal == 4) & (shared[active] < room[compared[active]])]
    last = np.cumsum(np.bincount(compared, minlength=n)) - 1
    return np.clip(shared[last] - (np.arange(n) - compared[last]), 0, room)
