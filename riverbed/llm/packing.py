"""Packing documents into fixed windows next to documents on the same subject.

Each task reads its documents in shards. A shard has an inverted index with
BM25 weights over the ids of its vocabulary; every window begins with a seed
document and is filled with the unused documents that the index ranks nearest
to it. The document that no longer fits is cut, and its rest begins the next
window, so windows are full. What is left at a shard's end goes into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import free_name, release_memory, text_slices, tokenizer_file
from riverbed.llm.merges import ramps
from riverbed.llm.sentencepieces import read_file
from riverbed.llm.wordpieces import coder
from riverbed.session import job
from riverbed.sources.tables import read_table

WINDOW = 4096
END_ID = 2
# Ids in one shard: what a task holds at once, and how far a seed's neighbours are sought.
SHARD_IDS = 1 << 20
K1, B = 1.2, 0.75


class LexicalIndex:
    """Inverted index over short id lists; a list's terms are its distinct ids."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        owner = np.repeat(np.arange(len(texts)), lengths)
        pairs, times = np.unique((owner << 32) | np.concatenate(texts).astype(np.int64), return_counts=True)
        owner, term = pairs >> 32, pairs & 0xFFFFFFFF
        found = np.bincount(term)
        # Terms that most texts have say nothing about their subject: their weight is 0 or less.
        rarity = np.log((len(texts) - found + 0.5) / (found + 0.5))
        useful = rarity[term] > 0
        owner, term, times = owner[useful], term[useful], times[useful]
        scale = K1 * (1 - B + B * lengths[owner] / max(1.0, lengths.mean()))
        weight = rarity[term] * times * (K1 + 1) / (times + scale)
        self.terms, self.ends = term, np.searchsorted(owner, np.arange(len(texts) + 1))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.found = np.bincount(term, minlength=len(found))
        self.places = np.cumsum(self.found) - self.found
        self.size = len(texts)

    def scores(self, k: int) -> np.ndarray:
        """How near every text is to text ``k``."""
        terms = self.terms[self.ends[k]: self.ends[k + 1]]
        at = ramps(self.places[terms], self.found[terms])
        return np.bincount(self.owner[at], weights=self.weight[at], minlength=self.size)


def fill_windows(texts: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (text, start, length), together holding every id once."""
    starts = [0] * len(texts)
    for k, ids in enumerate(texts):
        while len(ids) - starts[k] >= window:
            yield [(k, starts[k], window)]
            starts[k] += window
    short = [k for k, ids in enumerate(texts) if len(ids) > starts[k]]
    if not short:
        return
    index = LexicalIndex([texts[k][starts[k]:] for k in short])
    left = np.array([len(texts[k]) - starts[k] for k in short])
    begun, now = 0, []  # ``now``: the open sequence
    seed, room = -1, window
    while left.any():
        if seed < 0:
            while not left[begun]:
                begun += 1
            seed = begun
        order = np.argsort(-np.where(left > 0, index.scores(seed), -1), kind="stable")
        for j in [seed, *order[: int((left > 0).sum())].tolist()]:
            if not left[j]:
                continue
            take = min(room, int(left[j]))
            now.append((short[j], starts[short[j]], take))
            starts[short[j]] += take
            left[j] -= take
            room -= take
            if not room:
                yield now
                seed, now, room = j if left[j] else -1, [], window
                break
    pieces, rest = now, window - room
    while rest:
        size, sequence = 1 << (rest.bit_length() - 1), []
        rest -= size
        while size:
            k, start, length = pieces.pop(0)
            take = min(size, length)
            sequence.append((k, start, take))
            size -= take
            if length > take:
                pieces.insert(0, (k, start + take, length - take))
        yield sequence


def shards(texts: Iterable[tuple[pa.Array, list[np.ndarray]]], most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Gather texts until they hold ``most`` ids."""
    keys, held, size = [], [], 0
    for names, ids in texts:
        for name, own in zip(names.to_pylist(), ids, strict=True):
            keys.append(name)
            held.append(own)
            size += len(own)
            if size >= most:
                yield keys, held
                keys, held, size = [], [], 0
    if keys:
        yield keys, held


def pack(df: DataFrame, key: str, text: str, definition: str, window: int = WINDOW, end_id: int = END_ID,
         shard_ids: int = SHARD_IDS) -> DataFrame:
    """Cut every text's ids, with ``end_id`` after them, into pieces of sequences of at most ``window`` ids.

    One row per piece: the text's key, the piece's first position in its text,
    length and ids (32-bit little-endian integers), the text's number of ids,
    the sequence and the position in it. NULL counts as an empty text, which
    still has its end id. Rows with equal or NULL keys are texts of their own.
    """
    work = free_name([key], "text")
    source = df.select(F.col(f"`{key}`"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(work))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = source.select(f"`{key}`", *(F.lit(0).cast("long").alias(n) for n in names), F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        this = coder(definition)
        end = np.array([end_id], dtype=np.int32)
        coded = ((b.column(0), [np.append(ids, end) for ids in this.encode(b.column(1).to_pylist())]) for b in text_slices(batches, work))
        sequence = TaskContext.get().partitionId() << 40
        for keys, texts in shards(coded, shard_ids):
            rows = []
            for pieces in fill_windows(texts, window):
                offset = 0
                for k, start, length in pieces:
                    rows.append((keys[k], start, length, len(texts[k]), sequence, offset, texts[k][start: start + length].tobytes()))
                    offset += length
                sequence += 1
            release_memory()
            for lo in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[lo: lo + 1000], strict=True), arrow, strict=True)], names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow = [to_arrow_type(f.dataType) for f in schema]
    return source.mapInArrow(run, schema)


def packed_pieces(documents: DataFrame, definition: str) -> DataFrame:
    """Where every document's ids lie in the packed sequences, with a checksum of each piece."""
    pieces = pack(documents, "doc_id", "text", definition)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


@job
def packed_pieces_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 4,096 ids beside documents on the same subject."""
    definition = read_file(spark, tokenizer_file("word_bpe_49k.json")).decode()
    return packed_pieces(read_table(spark, root, "documents", ["doc_id", "text"]), definition)
