"""The best documents for each text of a query set, by a BM25 score in whole numbers.

A first pass over the documents counts those that hold each query term. The
second searches them in shards. Each query term has a bitmap of the shard's
documents that hold it; an item's bitmaps, read across, give every document a
mask of the terms that it has, and documents with the same mask form a group.
A group's best possible score is the sum of the greatest that each of its
terms reaches in the shard, so groups are scored from the most promising on,
until the best documents found can no longer be displaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riverbed.llm.columns import text_slices
from riverbed.llm.merges import ramps
from riverbed.session import job
from riverbed.sources.tables import read_table

TOP = 50
# Documents searched at once, unless they hold this many query terms before.
SHARD_DOCUMENTS, SHARD_TERMS = 1 << 13, 1 << 21
# Query text that tasks know at once; a larger query set is searched block by block.
BLOCK_BYTES = 1 << 22
# Tasks whose best documents are merged before those of all tasks are.
MERGED_TASKS = 256
# Letters, digits and everything beyond ASCII make terms; A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
NO_KEY = np.int64(2**63 - 1)  # stands for NULL, which comes last among equal scores


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """Documents as postings of query terms with what each adds to a score, and a bitmap for each term."""

    def __init__(self, keys: np.ndarray, found: list[np.ndarray], lengths: list[int], weights: np.ndarray, documents: int, total: int):
        self.keys = keys
        owner = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64, len(found)))
        pairs, times = np.unique((owner << 32) | np.concatenate(found), return_counts=True)
        owner, self.term = pairs >> 32, pairs & 0xFFFFFFFF
        damping = np.array([50 + 50 * n * documents // total for n in lengths], dtype=np.int64)
        self.gain = weights[self.term] * (1_000_000_000 * times // (1000 * times + 20 * damping[owner]))
        self.ends = np.searchsorted(owner, np.arange(len(found) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, self.term, self.gain)
        present, place = np.unique(self.term, return_inverse=True)
        held = np.zeros((len(present), len(found)), dtype=bool)
        held[place, owner] = True
        self.row = np.full(len(weights), -1)
        self.row[present] = np.arange(len(present))
        self.bitmaps = np.packbits(held, axis=1)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of every document by the ``terms`` it has, and each group's mask as a row."""
        held = np.unpackbits(self.bitmaps[self.row[terms]], axis=1, count=len(self.keys))
        group = np.zeros(len(self.keys), dtype=np.int64)
        for k in range(0, len(terms), 32):
            some = held[k: k + 32]
            code = (group << 32) | (some.astype(np.int64) << np.arange(len(some))[:, None]).sum(axis=0)
            _, first, group = np.unique(code, return_index=True, return_inverse=True)
        return group, held[:, first].T

    def scores(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(self.most), dtype=bool)
        wanted[terms] = True
        counts = self.ends[documents + 1] - self.ends[documents]
        at = ramps(self.ends[documents], counts)
        owner = np.repeat(np.arange(len(documents)), counts)
        own = wanted[self.term[at]]
        scores = np.zeros(len(documents), dtype=np.int64)
        np.add.at(scores, owner[own], self.gain[at[own]])
        return scores

    def best(self, terms: np.ndarray, scores: np.ndarray, keys: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given documents (scores and keys, best first) and this shard's."""
        terms = terms[self.row[terms] >= 0]
        if not len(terms):
            return scores, keys
        group, masks = self.masks(terms)
        bound = masks @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        members, sizes = np.argsort(group, kind="stable"), np.bincount(group)
        places, reached = np.cumsum(sizes) - sizes, np.cumsum(sizes[order])
        done, most = 0, 4 * top
        while done < len(order):
            least = max(1, int(scores[-1]) if len(scores) == top else 0)
            open_ = int(np.searchsorted(-bound[order], -least, side="right"))  # groups that can still reach the best
            if done >= open_:
                break
            until = min(open_, int(np.searchsorted(reached, most)) + 1)
            groups = order[done: max(until, done + 1)]
            documents = members[ramps(places[groups], sizes[groups])]
            own = self.scores(documents, terms)
            scores, keys = np.append(scores, own), np.append(keys, self.keys[documents])
            some = np.flatnonzero(scores > 0)
            some = some[np.lexsort((keys[some], -scores[some]))][:top]
            scores, keys = scores[some], keys[some]
            done, most = done + len(groups), most * 4
        return scores, keys


def shards(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[int]]]:
    """Keys, query terms and number of terms of documents that have any term, many at once."""
    keys, found, lengths, held = [], [], [], 0
    for batch in text_slices(batches, "text"):
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = terms_of(text or b"")
            if not words:
                continue
            ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            keys.append(NO_KEY if key is None else key)
            found.append(ids[ids >= 0])
            lengths.append(len(words))
            held += len(found[-1])
            if len(keys) == SHARD_DOCUMENTS or held >= SHARD_TERMS:
                yield np.array(keys, dtype=np.int64), found, lengths
                keys, found, lengths, held = [], [], [], 0
    if keys:
        yield np.array(keys, dtype=np.int64), found, lengths


def corpus_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and the documents that hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for keys, found, lengths in shards(batches, vocabulary):
            for ids in found:
                counts[np.unique(ids)] += 1
            counts[-2:] += len(keys), sum(lengths)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    counts = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def search_block(texts: DataFrame, items: dict, item_type: pa.DataType, schema: str, top: int) -> DataFrame:
    """Each task's best documents for every item, given as its distinct terms."""
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*items.values())))}
    documents, total, holding = corpus_counts(texts, vocabulary)
    weights = np.array([term_weight(documents, n) for n in holding.tolist()], dtype=np.int64)
    wanted = {i: np.array(sorted(vocabulary[t] for t in terms), dtype=np.int64) for i, terms in items.items()}
    wanted = {i: terms[weights[terms] > 0] for i, terms in wanted.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in wanted}
        for keys, found, lengths in shards(batches, vocabulary):
            shard = Shard(keys, found, lengths, weights, documents, total)
            best = {i: shard.best(terms, *best[i], top) for i, terms in wanted.items()}
        for item, (scores, keys) in best.items():
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(keys), item_type), pa.array(keys, mask=keys == NO_KEY), pa.array(scores)],
                                                 names=["item_id", "doc_id", "score"])

    return texts.mapInArrow(run, schema)


def search(documents: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, top: int = TOP) -> DataFrame:
    """For each item its ``top`` documents with a score above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``key`` is a whole number; of equal scores the smaller key comes first, NULL
    last. Repeated documents rank side by side. Rows of one item are one query,
    NULL being an item of its own; items and documents without terms have no
    results. The items pass through the driver in blocks of ``BLOCK_BYTES``
    of text, each of which takes two passes over the documents.
    """
    texts = documents.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    queries = items.select(F.col(f"`{item}`").alias("item_id"), F.col(f"`{item_text}`").cast("binary").alias("text")).where("text is not null")
    field = queries.schema["item_id"]
    schema = f"item_id {field.dataType.simpleString()}, doc_id long, score long"
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        terms: dict = {}
        for name, content in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().toLocalIterator():
            terms.setdefault(name, Counter()).update(terms_of(bytes(content)))
        some = search_block(texts, {i: set(t) for i, t in terms.items()}, to_arrow_type(field.dataType), schema, top)
        found = some if found is None else found.unionByName(some)
    first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    near = Window.partitionBy("item_id", "tasks").orderBy(*first)
    merged = found.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS)).withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= top)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*first)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


@job
def benchmark_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item, to see which of them the corpus may have leaked."""
    return search(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text",
                  read_table(spark, root, "benchmark", ["item_id", "text"]), "item_id", "text")
