"""Exact duplicate texts, found by exchanging compressed fingerprints.

1. Every text is hashed once; the hashes are stored in the checkpoint folder.
2. Blocks of rows send their sorted 48-bit fingerprints, Golomb-coded, to the
   owner of each range of values, and get back a bitmap of those that other
   blocks have too. A text that fills a third of the table is one fingerprint
   per block.
3. Only suspects are read again: grouping them by their bytes decides which
   texts are equal. Spark combines equal texts before the shuffle.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import checkpointed, free_name, small_side
from riverbed.session import job
from riverbed.sources.tables import read_table

FINGERPRINT_BITS = 48  # chance equals only make a suspect, which the bytes clear
BLOCK_ROWS = 1 << 19
OWNER_ROWS = 1 << 21
# Groups of copies with at least one in so many of all rows are large; there are no more of them than this.
LARGE_GROUPS = 10_000


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, everything else as it is; NULL becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rising integers as their gaps: remainder width, quotients in unary, remainders in that width."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << width
    bits = np.unpackbits(np.frombuffer(rest, dtype=np.uint8))[: count * width].reshape(count, width)
    return np.cumsum(gaps + (bits.astype(np.int64) << np.arange(width)).sum(axis=1))


def _hashed(df: DataFrame, key: str, text: str) -> DataFrame:
    """Key, a number for the row, digest and fingerprint of every row."""
    named = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = named.select("key", F.lit(0).cast("long").alias("row"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            # bytes.lower() changes A to Z only.
            digests = [hashlib.sha256(t.encode().lower()).hexdigest() for t in batch.column(1).to_pylist()]
            prints = np.array([int(d[: FINGERPRINT_BITS // 4], 16) for d in digests], dtype=np.int64)
            rows = np.arange(row, row + len(digests))
            row += len(digests)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows), pa.array(digests, pa.string()), pa.array(prints)], names=schema.names)

    return named.mapInArrow(run, schema)


def _blocks(prints: DataFrame, owners: int) -> DataFrame:
    """One row per block and owner: the block's distinct fingerprints in the owner's range, coded, and which it has twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 20, [], 0

        def send() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            owner = (values >> 16) * owners >> (FINGERPRINT_BITS - 16)
            rows = []
            for o in np.unique(owner).tolist():
                mine = owner == o
                width, unary, rest = golomb_encode(values[mine])
                rows.append((block, o, int(mine.sum()), width, unary, rest, np.packbits(times[mine] > 1).tobytes()))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              names=["block", "owner", "n", "width", "unary", "rest", "twice"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy())
                size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield send()
                block, held, size = block + 1, [], 0
        if size:
            yield send()

    return prints.mapInArrow(run, "block long, owner int, n int, width int, unary binary, rest binary, twice binary")


def _decoded(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [golomb_decode(*row) for row in zip(*(table.column(c).to_pylist() for c in ("n", "width", "unary", "rest")), strict=True)]


def _shared_bitmaps(table: pa.Table) -> pa.Table:
    """For each block of one owner, which of its fingerprints another block has as well."""
    lists = _decoded(table)
    values, times = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[times > 1]
    marks = [np.packbits(np.isin(v, shared, assume_unique=True)).tobytes() for v in lists]
    return pa.table({"block": table.column("block"), "owner": table.column("owner"), "shared": pa.array(marks, pa.binary())})


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints that their block has twice or shares with another."""
    for batch in batches:
        for values, twice, shared in zip(_decoded(batch), batch.column("twice").to_pylist(), batch.column("shared").to_pylist(), strict=True):
            both = np.frombuffer(twice, np.uint8) | np.frombuffer(shared, np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array(values[np.unpackbits(both)[: len(values)] > 0])], names=["fingerprint"])


def exact_copies(df: DataFrame, key: str, text: str) -> DataFrame:
    """For every row: ``key``, the key of the copy that stays, the number of equal texts, whether this row stays, and the digest.

    Texts are equal if they are the same after lower-casing A to Z; NULL counts
    as empty. The row with the largest key stays; of rows that share that key,
    one. A NULL key is smaller than any other.
    """
    hashed = checkpointed(_hashed(df, key, text))
    n_rows = hashed.count()
    owners = 1 + n_rows // OWNER_ROWS
    blocks = _blocks(hashed.select("fingerprint"), owners)
    bitmaps = blocks.select("block", "owner", "n", "width", "unary", "rest").groupBy("owner").applyInArrow(_shared_bitmaps, "block long, owner int, shared binary")
    marked = blocks.join(bitmaps, ["block", "owner"]).mapInArrow(_marked, "fingerprint long").distinct()
    suspects = hashed.join(marked, "fingerprint", "left_semi")

    ids = small_side(suspects.select("key").distinct())
    named = df.select(F.col(f"`{key}`").alias("doc_key"), lower_ascii(F.col(f"`{text}`")).alias("text"))
    texts = named.join(ids, F.col("doc_key").eqNullSafe(F.col("key")), "left_semi")
    equal = texts.groupBy("text").agg(F.count("*").alias("copies")).where("copies > 1").select(F.sha2("text", 256).alias("digest"), "copies")
    stays = suspects.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("stay"))
    groups = checkpointed(equal.join(stays, "digest").select(F.col("digest").alias("equal"), "copies", "stay"))

    # Rows of large groups meet their group where they are, and are then dealt by row: no task gets a whole large group.
    is_large = F.col("copies") >= max(2, -(-n_rows // LARGE_GROUPS))
    large = F.broadcast(groups.where(is_large).select(F.col("equal").alias("large"), F.struct("copies", "stay").alias("of_large")))
    dealt = hashed.join(large, F.col("digest") == F.col("large"), "left").withColumn("dealt_by", F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.col("row").cast("string")))
    found = dealt.join(groups.where(~is_large), F.col("dealt_by") == F.col("equal"), "left").select(
        "key", "row", "digest", F.coalesce("of_large.copies", "copies").alias("copies"), F.coalesce("of_large.stay", "stay").alias("stay"))

    alone = F.col("copies").isNull()
    return found.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("stay.key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("stay.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(df: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``df`` that stay, with all their columns."""
    found = exact_copies(df, key, text)
    dropped = found.groupBy(F.col(f"`{key}`").alias("gone")).agg(F.max(F.col("kept")).alias("some_stay"), F.min(F.col("kept")).alias("all_stay")).where("not all_stay")
    dropped = small_side(dropped)
    same = F.col(f"`{key}`").eqNullSafe(F.col("gone"))
    rest = df.join(dropped.select("gone"), same, "left_anti")
    # Rows that share a key, some of which stay: told apart by their text.
    digest, own = free_name(df.columns, "digest"), free_name(df.columns, "kept_key")
    staying = found.where("kept").select(F.col(f"`{key}`").alias(own), F.col("text_sha256").alias("kept_digest"))
    shared = df.join(dropped.where("some_stay").select("gone"), same, "left_semi").withColumn(digest, F.sha2(lower_ascii(F.col(f"`{text}`")), 256))
    shared = shared.join(staying, F.col(f"`{key}`").eqNullSafe(F.col(own)) & (F.col(digest) == F.col("kept_digest")), "left_semi")
    return rest.unionByName(shared.dropDuplicates([key, digest]).drop(digest))


@job
def exact_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    return exact_copies(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text")
