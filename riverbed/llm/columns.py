"""Helpers for the Arrow batches and column names that the operators share."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import BROADCAST_BYTES, checkpoint_root

# Text handled at once inside a task; numpy needs some tens of bytes for each.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512


def release_memory() -> None:
    """Give memory that is free in this process back to the system: Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores put before it while a column has that name (in any case)."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted = "_" + wanted
    return wanted


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called ``names`` (in any case) under free names, and what turns these back."""
    lower = {n.lower() for n in names}
    held: dict[str, str] = {}
    for column in df.columns:
        if column.lower() in lower:
            held[free_name([*df.columns, *held], f"own_{column}")] = column
    return df.withColumnsRenamed({own: name for name, own in held.items()}), held


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES,
                most_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text; a single longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, base + most_bytes, side="right"))
            end = min(max(end, start + 1), start + most_rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and the last ends; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared checkpoint folder, so that lost executors cost no recomputation of its input."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def hash_fold(key: Column, folds: int) -> Column:
    """A fold from 0 up for each key, by the CRC-32 of its decimal text; NULL is taken as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def label_sample(labelled: DataFrame, key: str, text: str, label: str, per_label: int, texts: DataFrame | None = None) -> dict[str, list[str]]:
    """About ``per_label`` texts of every label, the same ones on every run, for fitting a model on the driver.

    ``texts`` holds the texts by key where ``labelled`` has none. Keys are
    chosen by their hash; the texts of others are not read to the driver.
    """
    rows = labelled.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(1 << 30)))
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col(label) == name) & (F.col("_place") < int(min(1.0, per_label / size) * (1 << 30))))
    rows = rows.where(chosen)
    if texts is not None:
        rows = texts.join(F.broadcast(rows.select(key, label)), key)
    found: dict[str, list[str]] = {name: [] for name in sizes}
    for name, content in sorted(((r[0], r[1] or "") for r in rows.select(label, text).collect())):
        found[name].append(content)
    return {name: held for name, held in found.items() if held}


def small_side(df: DataFrame) -> DataFrame:
    """``df``, stored, for a join with a much larger table: marked for broadcast only if its measured size is small.

    Beyond the bound, both sides are shuffled by the key of the join. For
    columns of numbers and short texts.
    """
    stored = checkpointed(df)
    return F.broadcast(stored) if stored.count() * 24 * len(stored.columns) <= BROADCAST_BYTES // 2 else stored
