"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two texts link if their sets of shingles share at least ``percent`` of their
union. Equal sets are one node from the start. The rest follows the prefix
rule: with the shingles of all sets in one fixed order, rare ones first, two
linked sets share one of their first few shingles, and k of a prefix longer by
k - 1.

1. Count shingles, to know which are rare.
2. Index every set by the rare shingles of its prefix, one by one, and by pairs
   of the others in a longer prefix. All pairs would be too many for a large
   set, so shingles are dealt to boxes by their hash: a prefix that shares more
   shingles than there are boxes shares two of one box, and only pairs within
   a box are keys. Sets under one key may link.
3. Verify: sets that such keys connect meet in a task, which compares whole
   sets. Large groups are dealt to tasks as pairs of blocks. Tasks return a
   few links that connect what is connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.columns import checkpointed, free_name, release_memory, small_side, text_bytes, text_slices
from riverbed.llm.components import connected
from riverbed.llm.grams import BASE, MIX, mixed, word_hashes
from riverbed.llm.merges import ramps
from riverbed.session import job
from riverbed.sources.tables import read_table

WORDS, PERCENT = 5, 80
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# A shingle in more texts than this is frequent and comes last in the order.
FREQUENT = 2
# Shingles are counted if their hash is in the lowest part of this many; the others count as frequent. Prefixes rarely reach them.
COUNTED_PART = 4
# Tasks know the frequent shingles by a bitmap with at least this many bits for each, up to this many bytes in all. Where it
# runs full, more shingles pass for frequent: sets have other keys then, and the links stay the same.
BITS_PER_SHINGLE, BITMAP_BYTES = 16, 1 << 26
# Text handled at once; its hashes then stay in the processor's cache.
SLICE = 1 << 18
# What one verifying task compares at once: sets, and shingles in all.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as rising hashes; a text of fewer words has one, a text without words none."""
    data, offsets = text_bytes(texts)
    hashes, before = word_hashes(LOWER[data], offsets)
    counts = np.diff(before)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled = rolled * BASE + hashes[k: k + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for start, count in zip(before.tolist(), counts.tolist(), strict=False):
        if count >= words:
            own = np.sort(rolled[start: start + count - words + 1])
            new = np.empty(len(own), dtype=bool)
            new[0] = True
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own if new.all() else own[new])
        elif count:
            whole = np.array([count], dtype=np.uint64)
            for k in range(start, start + count):
                whole = whole * MIX + hashes[k]
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_numbers(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit number for each whole set, from the sum of its hashes."""
    sums = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return mixed(sums + np.fromiter(map(len, sets), np.uint64, len(sets)) * BASE).view(np.int64)


class FrequentShingles:
    """A bitmap over the counted hashes; a shingle with its bit set, or not counted, is frequent."""

    def __init__(self, bits: int, words: np.ndarray):
        self.words, self.shift = words, np.uint64(64 - (COUNTED_PART.bit_length() - 1) - bits)
        self.limit = np.uint64((1 << 64) // COUNTED_PART - 1)

    def among(self, shingles: np.ndarray) -> np.ndarray:
        place = np.minimum(shingles, self.limit) >> self.shift
        return (shingles > self.limit) | ((self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0)


def boxes(size: int, percent: int) -> int:
    """Boxes for the frequent shingles of a set: a power of two about its prefix's length, 0 where linked sets may share only one shingle."""
    shared = (percent * size + 99) // 100
    most = min(size - shared + 1, shared - 1)
    return 1 << (most.bit_length() - 1) if most > 0 else 0


def prefix_keys(shingles: np.ndarray, last: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, one of which any linked set has too; ``last`` marks its frequent shingles."""
    n = len(shingles)
    prefix = n - (percent * n + 99) // 100 + 1
    rare, common = shingles[~last], shingles[last]
    keys = [rare[:prefix]]
    if len(rare) >= prefix:
        return keys[0]
    # A linked set may be smaller and have fewer boxes; keys for its number of boxes are needed too.
    count, most = boxes((percent * n + 99) // 100, percent), boxes(n, percent)
    while count <= most:
        left = common[: prefix + count - len(rare)]
        if count:
            box = left & np.uint64(count - 1)
            order = np.argsort(box, kind="stable")
            left, box = left[order], box[order]
            salt = np.uint64(int(BASE) * count % (1 << 64))
            for step in range(1, len(left)):
                together = box[step:] == box[:-step]
                if not together.any():
                    break
                keys.append(mixed(left[:-step][together] * MIX + left[step:][together] + salt))
        else:
            keys.append(left)
        count = count * 2 or 1
    return np.concatenate(keys)


def link_tree(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, by position, that connect all that are connected."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[token] > 1
    owner, token = owner[shared], token[shared]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    holders = owner[np.argsort(token, kind="stable")]
    times = np.where(times > 1, times, 0)
    places = np.cumsum(times) - times
    group, links = np.arange(len(sets)), []
    for k in range(1, len(sets)):
        own = token[ends[k]: ends[k + 1]]
        both = np.bincount(holders[ramps(places[own], times[own])], minlength=len(sets))[:k]
        near = np.flatnonzero((100 * both >= percent * (sizes[:k] + sizes[k] - both)) & (both > 0))
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            links += [(k, int(near[f])) for f in first]
            group[np.isin(group, groups) | (np.arange(len(sets)) == k)] = groups[0]
    return links


def _signed(df: DataFrame, text: str, words: int, node: str = "node", size: str = "n") -> DataFrame:
    """``df`` with the set number and size of every text in place of the column ``text``."""
    kept = df.drop(text)
    schema = kept.select("*", F.lit(0).cast("long").alias(node), F.lit(0).cast("long").alias(size)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE):
            sets = shingle_sets(batch.column(text), words)
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(set_numbers(sets)), pa.array(list(map(len, sets)), pa.int64())], names=schema.names)
        release_memory()

    return df.mapInArrow(run, schema)


def _frequent(texts: DataFrame, words: int) -> FrequentShingles:
    """The counted shingles that more than a few texts have."""
    limit = np.uint64((1 << 64) // COUNTED_PART - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            low = [s[: int(np.searchsorted(s, limit, side="right"))] for s in shingle_sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low).view(np.int64))], names=["shingle"])
        release_memory()

    counts = texts.select("text").mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("times"))
    known = checkpointed(counts.where(F.col("times") > FREQUENT).select("shingle"))
    bits = min(max(6, (known.count() * BITS_PER_SHINGLE).bit_length()), (BITMAP_BYTES * 8).bit_length() - 1)
    place = F.shiftright("shingle", 64 - (COUNTED_PART.bit_length() - 1) - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    table = known.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words_ = np.zeros(1 << (bits - 6), dtype=np.uint64)
    words_[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return FrequentShingles(bits, words_)


def _may_link(texts: DataFrame, words: int, percent: int, frequent: FrequentShingles) -> DataFrame:
    """Edges (a, b) that connect all sets with a key in common and sizes that allow a link.

    In the order of size, each set under a key need only be compared in size
    with the one before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, sizes, held = [], [], [], 0

        def send() -> pa.RecordBatch:
            # Chains of sets under one key here become edges at once; one row with its range of sizes stands for each chain.
            key, node, size = np.concatenate(keys), np.concatenate(nodes), np.concatenate(sizes)
            order = np.lexsort((node, size, key))
            key, node, size = key[order], node[order], size[order]
            first = np.append(True, (key[1:] != key[:-1]) | (size[:-1] * 100 < size[1:] * percent))
            last = np.append(first[1:], True)
            edges = np.unique(np.column_stack([node[:-1], node[1:]])[~first[1:]], axis=0)
            alone, none = mixed(edges.view(np.uint64) @ np.array([MIX, BASE])), np.zeros(len(edges), np.int64)  # an edge has a key of its own
            columns = [np.append(key[first], alone).view(np.int64), np.append(node[first], edges[:, 0]), np.append(node[first], edges[:, 1]),
                       np.append(size[first], none), np.append(size[last], none)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "a", "b", "low", "high"])

        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets(batch.column(1), words)
            for shingles, node in zip(sets, set_numbers(sets), strict=True):
                if len(shingles):
                    keys.append(prefix_keys(shingles, frequent.among(shingles), percent))
                    nodes.append(np.full(len(keys[-1]), node))
                    sizes.append(np.full(len(keys[-1]), len(shingles)))
                    held += len(keys[-1])
            if held > 1 << 20:
                yield send()
                keys, nodes, sizes, held = [], [], [], 0
        if held:
            yield send()
        release_memory()

    found = texts.mapInArrow(run, "key long, a long, b long, low long, high long")
    rising = Window.partitionBy("key").orderBy("low", "a")
    reach = F.max("high").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    found = found.select("a", "b", F.when(reach * 100 >= F.col("low") * percent, F.lag("a").over(rising)).alias("before"))
    edges = found.where("a <> b or a <> before").select("a", F.explode(F.array("b", "before")).alias("b"))
    return edges.where("a <> b").distinct()


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among sets that meet: rows of group, node and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, {}

        def compare() -> Iterator[pa.RecordBatch]:
            names = list(held)
            links = link_tree(list(held.values()), percent) if len(held) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([names[i] for i, _ in links]), pa.array([names[j] for _, j in links])], names=["a", "b"])

        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets(batch.column(2), words)
            for group, node, own, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), set_numbers(sets).tolist(), sets, strict=True):
                if group != current:
                    yield from compare()
                    current, held = group, {}
                if own == node:  # other rows only share the text's key
                    held[node] = shingles
        yield from compare()
        release_memory()

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def _groups(df: DataFrame, key: str, text: str, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Key, set number (node) and size of every row; and for each set with copies or links its component and that one's smallest key."""
    texts = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    signed = checkpointed(_signed(texts, "text", words))
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.count("*").alias("copies"))

    together = connected(_may_link(texts, words, percent, _frequent(texts, words)))
    members = together.join(nodes, "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # With several blocks, a set goes to every pair of blocks that its own is in.
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", F.col("key").alias("member"))
    placed = small_side(dealt).join(texts, F.col("member").eqNullSafe(F.col("key"))).select("group", "node", "text")
    links = connected(_links(placed, words, percent))

    joined = nodes.join(links, "node", "left").where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("key").alias("component_id"))
    return signed, joined.select("node", "component").join(smallest, "component")


def near_copies(df: DataFrame, key: str, text: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Words are what white space (space, tab to carriage return) separates, A to
    Z lower-cased. Texts with fewer words than a shingle are one shingle;
    texts without words, and NULL, have none and link with nothing. NULL keys
    count only where a component has no other.
    """
    signed, groups = _groups(df, key, text, words, percent)
    found = signed.join(groups, "node", "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def without_near_copies(df: DataFrame, key: str, text: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of linked texts, the one with the smallest key (NULL last), with all its columns.

    Rows without links stay, whatever others share their key; texts without
    words all stay.
    """
    signed, groups = _groups(df, key, text, words, percent)
    first = F.struct(F.col("key").isNull().alias("unnamed"), "key", "node")
    stays = signed.join(groups, "node").groupBy("component").agg(F.min(first).alias("stay"))
    rows = signed.join(groups.join(stays, "component").select("node", "stay"), "node", "left")
    pairs = rows.groupBy("key", "node").agg(F.first("stay").alias("stay"), F.count("*").alias("times"))
    alone, stay = F.col("stay").isNull(), F.col("stay").eqNullSafe(first)
    judged = checkpointed(pairs.select("key", "node", alone.alias("alone"), (alone | stay).alias("kept"), (alone | (stay & (F.col("times") == 1))).alias("whole")))

    same = F.col(f"`{key}`").eqNullSafe(F.col("gone"))
    gone = small_side(judged.where("not whole").select(F.col("key").alias("gone")).distinct())
    rest = df.join(gone, same, "left_anti")
    staying = judged.where("kept").join(gone, F.col("key").eqNullSafe(F.col("gone")), "left_semi")
    if staying.isEmpty():
        return rest
    # Rows that share their key with one that goes: told apart by their set of shingles.
    node, size, work, only = (free_name(df.columns, n) for n in ("node", "size", "content", "only"))
    shared = df.join(small_side(staying.select(F.col("key").alias("gone")).distinct()), same, "left_semi")
    shared = _signed(shared.withColumn(work, F.coalesce(F.col(f"`{text}`"), F.lit(""))), work, words, node, size)
    marks = staying.select(F.col("key").alias("gone"), F.col("node").alias("own"), (~F.col("alone")).alias(only))
    shared = shared.join(marks, same & (F.col(f"`{node}`") == F.col("own"))).select(*(F.col(f"`{c}`") for c in shared.columns), only)
    single = shared.where(F.col(only)).dropDuplicates([key, node])
    return rest.unionByName(shared.where(~F.col(only)).unionByName(single).select(*(F.col(f"`{c}`") for c in df.columns)))


@job
def near_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent."""
    return near_copies(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text", words=4, percent=85)
