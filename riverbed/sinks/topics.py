"""A partitioned message topic kept in files, written through Spark's data source interface.

A topic is a folder on the shared store. Every task of a micro-batch writes
its messages to new files; they become part of the topic only when the
micro-batch commits, by one small manifest that names them and gives each its
first offset. A micro-batch that failed between writing and committing left
files that no manifest names, and one that is replayed after committing finds
its manifest and adds nothing. So every message is in the topic once, and the
offsets of each partition run from 0 without gaps.

A topic has one writing query: its manifests are numbered by that query's
micro-batches, and a query with a new checkpoint needs a new topic.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

FORMAT = "riverbed_topic"
PARTITIONS = 4
MESSAGE_SCHEMA = "partition int, key binary, value binary, timestamp timestamp"
MANIFEST_SCHEMA = "files array<struct<file: string, partition: int, first_offset: bigint, messages: bigint>>, next_offsets map<string, bigint>"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and the path within it, for files that a data source handles itself."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@dataclass
class WrittenFiles(WriterCommitMessage):
    """What one task wrote: file, partition and number of messages."""

    files: list[tuple[str, int, int]]


class TopicWriter(DataSourceStreamArrowWriter, DataSourceArrowWriter):
    """Writes messages to files, and commits them with their offsets."""

    def __init__(self, path: str, batch: int | None):
        self.path, self.batch = path, batch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, folder = file_system(self.path)
        store.create_dir(f"{folder}/messages", recursive=True)
        writers: dict[int, tuple[str, pq.ParquetWriter]] = {}
        counts: dict[int, int] = {}
        for batch in iterator:
            rows = batch.select(["key", "value", "timestamp"])
            for partition in pc.unique(batch.column("partition")).to_pylist():
                own = rows.filter(pc.equal(batch.column("partition"), partition))
                if partition not in writers:
                    name = f"{uuid.uuid4().hex}.parquet"
                    writers[partition] = name, pq.ParquetWriter(f"{folder}/messages/{name}", own.schema, filesystem=store)
                writers[partition][1].write_batch(own)
                counts[partition] = counts.get(partition, 0) + own.num_rows
        for _, writer in writers.values():
            writer.close()
        return WrittenFiles([(name, partition, counts[partition]) for partition, (name, _) in writers.items()])

    def commit(self, messages: list[WrittenFiles | None], batch_id: int | None = None) -> None:
        store, folder = file_system(self.path)
        number = self.batch if batch_id is None else batch_id

        def manifest(k: int) -> str:
            return f"{folder}/batches/{k}.json"

        def exists(k: int) -> bool:
            return store.get_file_info(manifest(k)).type == fs.FileType.File

        if exists(number):
            return
        before = number - 1
        while before >= 0 and not exists(before):
            before -= 1
        offsets = json.loads(store.open_input_stream(manifest(before)).read())["next_offsets"] if before >= 0 else {}
        files = []
        for name, partition, count in (f for m in messages if m for f in m.files):
            first = offsets.get(str(partition), 0)
            files.append({"file": name, "partition": partition, "first_offset": first, "messages": count})
            offsets[str(partition)] = first + count
        store.create_dir(f"{folder}/batches", recursive=True)
        attempt = f"{folder}/batches/_{uuid.uuid4().hex}"
        with store.open_output_stream(attempt) as out:
            out.write(json.dumps({"files": files, "next_offsets": offsets}).encode())
        store.move(attempt, manifest(number))

    def abort(self, messages: list[WrittenFiles | None], batch_id: int | None = None) -> None:
        """Nothing to undo: files that no manifest names are not in the topic."""


class TopicSource(DataSource):
    """The topic format. Option ``path`` is its folder; ``batch`` numbers a write that is not a stream's own."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamArrowWriter:
        return TopicWriter(self.options["path"], None)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return TopicWriter(self.options["path"], int(self.options["batch"]))


def topic_messages(df: DataFrame, value: Column | str, key: Column | str | None = None, timestamp: Column | str | None = None,
                   partitions: int = PARTITIONS) -> DataFrame:
    """Rows as messages, placed by their key so that equal keys share a partition; without a key, by their value."""
    columns = [c if isinstance(c, Column) else F.col(c) if c else F.lit(None) for c in (key, value, timestamp)]
    rows = df.select(*(c.cast(t).alias(n) for c, t, n in zip(columns, ("binary", "binary", "timestamp"), ("key", "value", "timestamp"), strict=True)))
    placed = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    return rows.select(placed.alias("partition"), "key", "value", "timestamp").repartition(partitions, "partition")


def publish_batch(messages: DataFrame, path: str, batch_id: int) -> None:
    """Publish one micro-batch of ``topic_messages`` in order of their timestamp; again, if it was published before, adds nothing."""
    messages.sparkSession.dataSource.register(TopicSource)
    ordered = messages.sortWithinPartitions("partition", "timestamp")
    ordered.write.format(FORMAT).mode("append").option("batch", batch_id).save(path)


def start_publishing(messages: DataFrame, path: str, checkpoint: str, output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``topic_messages`` to the topic at ``path``.

    Spark lets a data source take appended rows straight from the stream;
    updated ones reach it micro-batch by micro-batch.
    """
    messages.sparkSession.dataSource.register(TopicSource)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if output_mode == "append":
        writer = writer.format(FORMAT).option("path", path)
    else:
        writer = writer.foreachBatch(lambda batch, batch_id: publish_batch(batch, path, batch_id))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All committed messages: ``partition``, ``offset``, ``key``, ``value`` and ``timestamp``."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/batches/*.json").select(F.explode("files").alias("f")).select("f.*")
    rows = spark.read.schema("key binary, value binary, timestamp timestamp").parquet(f"{path}/messages")
    placed = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")).join(manifests, "file")
    return placed.select("partition", (F.col("first_offset") + F.col("row")).alias("offset"), "key", "value", "timestamp")
