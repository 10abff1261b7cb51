"""Running streaming queries: file-stream sources, update-mode sinks and
reading their results back.

Update-mode results go through ``foreachBatch`` into one folder per batch id,
overwritten when a batch is replayed after a failure, so the output is
exactly-once per batch. Readers then keep each key's row from the latest
batch. All state, offsets and commits live under a checkpoint folder, so a
stopped query restarts where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators.metrics import observed
from riverbed.sources.tables import table_path


# Data files of a stored table that one micro-batch reads at most.
FILES_PER_TRIGGER = 1000


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A stored table read as a file stream: each data file is picked up once,
    at most ``max_files_per_trigger`` of them per micro-batch.

    The table is either a folder of Parquet files or one Parquet file
    ``<root>/<name>.parquet``.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return df.select(*columns) if columns else df


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1,
                  fmt: str = "parquet") -> DataFrame:
    """Files arriving in a folder as a stream, oldest first, ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def batch_writer(path: str, fmt: str = "parquet",
                 transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``<path>/batch=<id>``, replacing a replayed batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def updates_and_lines_writer(path: str, lines_path: str | None,
                             write_lines: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for updated totals and, with ``lines_path``, their text lines.

    Both go to a folder per batch; a replayed batch replaces its earlier attempt.
    """
    update = batch_writer(path)
    if lines_path is None:
        return update

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            update(batch, batch_id)
            write_lines(batch, f"{lines_path.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def routed_writer(path: str, route: str | None = None,
                  counters: Mapping[str, Column] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing every output of a batch in one pass, with named counters of its rows.

    Rows go to ``<path>/rows/batch=<id>``, those of each value of the column
    ``route`` to a folder of their own; NULL routes are left out. The counters
    are collected by the same pass and go to ``<path>/counters/batch=<id>``.
    Both replace what an earlier attempt at the batch wrote, so no row is lost
    or counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, observation = observed(batch, f"batch-{batch_id}", counters) if counters else (batch, None)
        writer = (rows.where(F.col(route).isNotNull()) if route else rows).write.mode("overwrite")
        (writer.partitionBy(route) if route else writer).parquet(f"{path.rstrip('/')}/rows/batch={batch_id}")
        if observation:
            totals = {name: int(observation.get.get(name) or 0) for name in counters}
            schema = ", ".join(f"{name} long" for name in totals)
            batch.sparkSession.createDataFrame([tuple(totals.values())], schema).coalesce(1).write.mode("overwrite").parquet(
                f"{path.rstrip('/')}/counters/batch={batch_id}")

    return write


def read_routes(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a ``routed_writer`` with their ``batch`` and route; a filter on the route reads only its folders."""
    return read_batches(spark, f"{path.rstrip('/')}/rows", schema)


def start(df: DataFrame, checkpoint: str, *, output_mode: str = "append",
          foreach_batch: Callable[[DataFrame, int], None] | None = None, fmt: str | None = None,
          path: str | None = None, trigger: dict | None = None, query_name: str | None = None,
          partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start a streaming query with its checkpoint; ``trigger`` as for ``DataStreamWriter.trigger``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt or "parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All rows written by a ``batch_writer``, with their ``batch`` id."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def latest_updates(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The last update per key across the batches of an update-mode output."""
    rows = read_batches(spark, path, schema)
    cols = [c for c in rows.columns if c not in (*keys, "batch")]
    best = F.max_by(F.struct(*cols), F.col("batch"))
    return rows.groupBy(*keys).agg(best.alias("__r")).select(*keys, *[F.col("__r")[c].alias(c) for c in cols])


def merged_metrics(progress: Sequence, name: str) -> dict[str, int]:
    """Sum a named observation over the progress reports of a streaming query
    (``recentProgress`` objects or their JSON dictionaries)."""
    totals: dict[str, int] = {}
    for p in progress:
        observed = p.get("observedMetrics", {}) if isinstance(p, dict) else (p.observedMetrics or {})
        row = observed.get(name)
        values = row.asDict() if hasattr(row, "asDict") else (row or {})
        for k, v in values.items():
            totals[k] = totals.get(k, 0) + (v or 0)
    return totals
