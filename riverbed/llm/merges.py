"""Byte-pair merging of many words at once, best-ranked adjacent pair first.

A merge-type vocabulary lists pairs of symbols, the symbol each pair becomes
and the pair's rank. A word is encoded by an agenda of its adjacent pairs: the
best-ranked pair merges (the leftmost of equals), its neighbours form new
pairs, and so on until no pair is left. Words of similar length are held as
the rows of one matrix, with one agenda row each, so a step merges one pair in
every word. Very long words use a heap as their agenda.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import numpy as np

NO_PAIR = np.int32(2**31 - 1)
# Words beyond this many symbols use the heap, whose cost grows as n log n.
LONG_WORD = 192
# What remembered words may take in one process, and what one takes beside its letters and ids.
CACHE_BYTES, ENTRY_BYTES = 112 << 20, 200
# Letters of new words encoded at once.
BLOCK_LETTERS = 1 << 19


class MergeTable:
    """Pairs of symbols with their rank (smaller merges earlier) and result."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.rank = np.append(rank[order].astype(np.int32), NO_PAIR)
        self.merged = np.append(merged[order].astype(np.int32), np.int32(-1))
        self.keys = keys[order]
        # Open addressing: a key's slot is its hash, or the first free slot after it.
        bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.shift = np.uint64(64 - bits)
        self.slots = np.full((1 << bits) + 64, len(keys), dtype=np.int32)
        pending, place = np.arange(len(keys), dtype=np.int32), self._slot(self.keys)
        self.probes = 0
        while len(pending):
            self.probes += 1
            free = self.slots[place] == len(keys)
            self.slots[place[free]] = pending[free]
            lost = self.slots[place] != pending
            pending, place = pending[lost], place[lost] + 1
        self.slot_keys = np.append(self.keys, np.int64(-1))[self.slots]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in ``rank`` and ``merged``; the last position means no such pair."""
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        place = self._slot(keys)
        found = np.full(len(keys), len(self.keys), dtype=np.int32)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            at = place[open_]
            there = self.slot_keys[at]
            hit = there == keys[open_]
            found[open_[hit]] = self.slots[at[hit]]
            open_ = open_[~hit & (there != -1)]
            if not len(open_):
                break
            place[open_] += 1
        return found


def _merge_rows(table: MergeTable, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge every row (padded with -1) to the end: row numbers, lengths and the symbols in row order."""
    rows = np.arange(len(symbols))
    done_rows, done_lengths, done_symbols = [], [], []
    at = table.find(symbols[:, :-1].ravel(), symbols[:, 1:].ravel())
    agenda = table.rank[at].reshape(len(symbols), -1)
    while len(rows):
        best = agenda.argmin(axis=1) if agenda.shape[1] else np.zeros(len(rows), dtype=np.int64)
        every = np.arange(len(rows))
        live = agenda[every, best] != NO_PAIR if agenda.shape[1] else np.zeros(len(rows), dtype=bool)
        if not live.all():
            ended = symbols[~live]
            real = ended >= 0
            done_rows.append(rows[~live])
            done_lengths.append(real.sum(axis=1))
            done_symbols.append(ended[real])
            rows, symbols, agenda, best = rows[live], symbols[live], agenda[live], best[live]
            every = np.arange(len(rows))
            if not len(rows):
                break
        width = symbols.shape[1]
        symbols[every, best] = table.merged[table.find(symbols[every, best], symbols[every, best + 1])]
        symbols = symbols[np.arange(width) != (best + 1)[:, None]].reshape(len(rows), width - 1)
        agenda = agenda[np.arange(width - 1) != best[:, None]].reshape(len(rows), width - 2)
        before = best > 0
        r, c = every[before], best[before]
        agenda[r, c - 1] = table.rank[table.find(symbols[r, c - 1], symbols[r, c])]
        after = best < width - 2
        r, c = every[after], best[after]
        agenda[r, c] = table.rank[table.find(symbols[r, c], symbols[r, c + 1])]
    return np.concatenate(done_rows), np.concatenate(done_lengths), np.concatenate(done_symbols)


def _merge_long(table: MergeTable, symbols: np.ndarray) -> np.ndarray:
    """One word, with a heap of (rank, position) as its agenda."""
    symbols = symbols.tolist()
    n = len(symbols)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    first = table.find(np.array(symbols[:-1]), np.array(symbols[1:]))
    heap = [(int(table.rank[p]), i, symbols[i], symbols[i + 1], int(table.merged[p]))
            for i, p in enumerate(first) if p < len(table.keys)]
    heapq.heapify(heap)

    def push(i: int, j: int) -> None:
        p = table.find(np.array([symbols[i]]), np.array([symbols[j]]))[0]
        if p < len(table.keys):
            heapq.heappush(heap, (int(table.rank[p]), i, symbols[i], symbols[j], int(table.merged[p])))

    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = following[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has merged elsewhere meanwhile
        symbols[i], symbols[j] = merged, -1
        following[i] = following[j]
        if following[j] < n:
            previous[following[j]] = i
            push(i, following[i])
        if previous[i] >= 0:
            push(previous[i], i)
    return np.array([s for s in symbols if s >= 0], dtype=np.int32)


def ramps(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def merge_words(table: MergeTable, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final symbols of all words end to end, and how many each has; the arguments hold the first symbols likewise."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    sizes = lengths[order]
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # words, their lengths, their symbols
    lo = int(np.searchsorted(sizes, 1))
    while lo < len(order):
        if sizes[lo] > LONG_WORD:
            for k in order[lo:]:
                merged = _merge_long(table, symbols[starts[k]: starts[k] + lengths[k]])
                parts.append((np.array([k]), np.array([len(merged)]), merged))
            break
        width = max(4, min(LONG_WORD, int(sizes[lo] * 1.3) + 1))
        hi = min(int(np.searchsorted(sizes, width, side="right")), lo + 20_000)
        take = order[lo:hi]
        column = np.arange(max(2, int(lengths[take].max())))
        real = column < lengths[take][:, None]
        block = np.full(real.shape, -1, dtype=np.int32)
        block[real] = symbols[ramps(starts[take], lengths[take])]
        rows, counts, flat = _merge_rows(table, block)
        parts.append((take[rows], counts, flat))
        lo = hi
    counts = np.zeros(len(lengths), dtype=np.int64)
    for words, n, _ in parts:
        counts[words] = n
    places = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.int32)
    for words, n, flat in parts:
        out[ramps(places[words], n)] = flat
    return out, counts


class WordCache:
    """Encoded words of one Python process. When they fill ``limit`` bytes, those that came only once are forgotten.

    ``encode`` turns new words into their ids, end to end, and the number of
    ids of each. A word's ids are kept as the bytes of 32-bit integers, so
    that a text's ids are one ``join``. Long words are not remembered: they
    hardly ever come again.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = CACHE_BYTES):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()  # words that were needed when they were known already
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        """Encode words in blocks, so that few or many new ones take the same memory."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        start = 0
        while start < len(words):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_LETTERS, side="right")))
            block = words[start:stop]
            flat, counts = self.encode(block)
            data, places = flat.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
            self.known.update(zip(block, map(data.__getitem__, map(slice, [0, *places[:-1]], places)), strict=True))
            self.size += len(data) + sum(map(len, block)) + ENTRY_BYTES * len(block)
            start = stop

    def _keep(self, words: set[str]) -> None:
        self.known = {w: ids for w, ids in self.known.items() if w in words}
        self.size = sum(map(len, self.known)) + sum(map(len, self.known.values())) + ENTRY_BYTES * len(self.known)

    def ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its list of words."""
        needed = set().union(*texts)
        if self.size > self.limit:
            self._keep(self.again | needed)
            if self.size > self.limit * 3 // 4:
                self._keep(needed)
            self.again = set()
        new = list(needed.difference(self.known))
        self.again |= needed.difference(new)
        self._learn(new)
        get = self.known.__getitem__
        found = [np.frombuffer(b"".join(map(get, words)), dtype=np.int32) for words in texts]
        for word in new:
            if len(word) > LONG_WORD:
                self.size -= len(self.known.pop(word)) + len(word) + ENTRY_BYTES
        return found
