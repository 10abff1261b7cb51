"""Numbers of byte-level BPE tokens for whole columns of text.

Only the counts are wanted, so no ids are built. The new pre-tokens of a block
of texts lie end to end in one array of symbols. Each round merges the
lowest-ranked pair of every pre-token at the same time, wherever it stands in
it, until no pair is left; the symbols that survive are counted.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm.columns import text_slices, tokenizer_file
from riverbed.llm.merges import NO_PAIR, MergeTable
from riverbed.llm.sentencepieces import read_file
from riverbed.llm.wordpieces import byte_letters
from riverbed.session import job
from riverbed.sources.tables import read_table

# How byte-level vocabularies split a text. White space is Unicode's, without the ASCII separators 1C to 1F.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Characters whose class is the same in every version of Unicode: Latin, Greek, Cyrillic, punctuation, kana, Han, Hangul.
SETTLED = regex.compile(r"[\x00-ɏΑ-ΡΣ-ωА-я‐-‧ぁ-ゔァ-ヺ一-龥가-힣]*")
# Pre-tokens of more bytes are merged on their own and not remembered.
LONG = 128
# Remembered pre-tokens: some 30 MB at most.
REMEMBERED = 1 << 18
OVER = 1024


def surviving(table: MergeTable, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many symbols of each sequence are left when no pair can merge; the sequences lie end to end, none empty."""
    counts, names = np.ones(len(lengths), dtype=np.int64), np.arange(len(lengths))
    symbols = symbols.copy()

    def ranked(at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = table.rank[table.find(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])]
        return np.where(ends[at], NO_PAIR, found)

    ends = np.zeros(len(symbols), dtype=bool)
    ends[np.cumsum(lengths) - 1] = True
    rank = ranked(np.arange(len(symbols)), ends)  # of the pair that begins at each symbol
    while len(names):
        lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
        open_ = lowest != NO_PAIR
        counts[names[~open_]] = lengths[~open_]
        stay = np.repeat(open_, lengths)
        symbols, rank, ends = symbols[stay], rank[stay], ends[stay]
        names, lengths, lowest = names[open_], lengths[open_], lowest[open_]
        if not len(names):
            break
        merge = every_other(rank == np.repeat(lowest, lengths))
        at = np.flatnonzero(merge)
        symbols[at] = table.merged[table.find(symbols[at], symbols[at + 1])]
        ends[at] = ends[at + 1]
        gone = np.append(False, merge[:-1])
        lengths = lengths - np.add.reduceat(merge, np.cumsum(lengths) - lengths, dtype=np.int64)
        symbols, rank, ends = symbols[~gone], rank[~gone], ends[~gone]
        at = at - np.arange(len(at))
        rank[at] = ranked(at, ends)
        before = at[at > 0] - 1
        rank[before] = ranked(before, ends)
    return counts


def every_other(hit: np.ndarray) -> np.ndarray:
    """Of each run of hits the first, third and so on: overlapping pairs merge from the left."""
    place = np.arange(len(hit))
    return hit & ((place - np.maximum.accumulate(np.where(hit, 0, place + 1))) % 2 == 0)


def surviving_long(table: MergeTable, symbols: np.ndarray) -> int:
    """The same for one long sequence: pairs wait by rank, so a round touches only the places where it merges."""
    n = len(symbols)
    symbols = np.append(symbols, -1)
    after, before, alive = np.arange(1, n + 2), np.arange(-1, n), np.ones(n + 1, dtype=bool)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def wait(at: np.ndarray) -> None:
        found = table.rank[table.find(symbols[at], symbols[after[at]])]
        order = np.argsort(found, kind="stable")
        order = order[: int(np.searchsorted(found[order], NO_PAIR))]
        if len(order):
            for places in np.split(at[order], np.flatnonzero(np.diff(found[order])) + 1):
                rank = int(table.rank[table.find(symbols[places[:1]], symbols[after[places[:1]]])][0])
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(ranks, rank)
                waiting[rank].append(places)

    wait(np.arange(n - 1))
    while ranks:
        rank = heapq.heappop(ranks)
        at = np.unique(np.concatenate(waiting.pop(rank)))
        at = at[alive[at] & (after[at] < n)]
        pair = table.find(symbols[at], symbols[after[at]])
        at, pair = at[table.rank[pair] == rank], pair[table.rank[pair] == rank]
        if not len(at):
            continue
        linked = np.append(False, after[at[:-1]] == at[1:])  # this pair overlaps the one before it
        place = np.arange(len(at))
        first = (place - np.maximum.accumulate(np.where(linked, 0, place))) % 2 == 0
        at, pair = at[first], pair[first]
        second = after[at]
        symbols[at], alive[second] = table.merged[pair], False
        after[at] = after[second]
        before[after[at]] = at
        wait(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
    return int(alive[:n].sum())


class TokenCounter:
    """Counts for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, split = parsed["model"], parsed["pre_tokenizer"]
        added = parsed["added_tokens"]
        if (parsed["normalizer"] or model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        vocabulary, letters = model["vocab"], byte_letters()
        self.letter_bytes = {c: b for b, c in enumerate(letters)}
        self.symbols = np.array([vocabulary[c] for c in letters], dtype=np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocabulary[p[side]] for p in pairs]) for side in (0, 1))
        merged, rank = np.array([vocabulary[a + b] for a, b in pairs]), np.arange(len(pairs))
        made = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(made, merged, rank)
        if (rank <= np.maximum(made[left], made[right])).any():
            raise ValueError("a pair of this vocabulary ranks before its parts, so equal pairs cannot merge together")
        self.table = MergeTable(left, right, rank, merged)
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.markers = regex.compile("|".join(map(regex.escape, contents))) if contents else None
        self.known: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text without markers."""
        if SETTLED.fullmatch(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token."""
        coded = [w.encode() for w in words]
        counts = np.zeros(len(words), dtype=np.int64)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        for k in np.flatnonzero(sizes > LONG):
            counts[k] = surviving_long(self.table, self.symbols[np.frombuffer(coded[k], np.uint8)])
        short = np.flatnonzero(sizes <= LONG)
        if len(short):
            data = np.frombuffer(b"".join(coded[k] for k in short), np.uint8)
            counts[short] = surviving(self.table, self.symbols[data], sizes[short])
        return counts.tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a marker of the vocabulary is one token wherever it stands."""
        parts, fixed = [], []
        for text in texts:
            found = self.markers.findall(text) if self.markers else []
            fixed.append(len(found))
            parts.append([w for part in self.markers.split(text) for w in self.split(part)] if found else self.split(text))
        needed = set().union(*parts)
        new = list(needed.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {w: self.known[w] for w in needed if w in self.known}
        self.known.update(zip(new, self.count_words(new), strict=True))
        get = self.known.__getitem__
        counts = [sum(map(get, words), n) for words, n in zip(parts, fixed, strict=True)]
        for word in new:
            if len(word) > LONG:
                del self.known[word]
        return counts


@cache
def counter(definition: str) -> TokenCounter:
    """One counter for each vocabulary and Python process, so that its remembered words serve all its tasks."""
    return TokenCounter(definition)


def token_count(text: Column | str, definition: str) -> Column:
    """The number of tokens of each text under a byte-level BPE vocabulary (the text of its JSON file).

    As the tokenizers library counts them, without begin or end tokens,
    truncation or padding. NULL and the empty text have none.
    """

    @F.arrow_udf("long")
    def counted(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            slices = text_slices([pa.RecordBatch.from_arrays([array], names=["text"])], "text")
            yield pa.array([n for s in slices for n in counter(definition).count([t or "" for t in s.column(0).to_pylist()])], pa.int64())

    return counted(text)


def document_token_counts(documents: DataFrame, definition: str, limit: int = OVER) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens; one row per row of ``documents``."""
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count("text", definition).alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)


@job
def document_token_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, for budgets and for finding texts longer than a training window."""
    definition = read_file(spark, tokenizer_file("byte_bpe_50k.json")).decode()
    return document_token_counts(read_table(spark, root, "documents", ["doc_id", "text"]), definition)
