"""File sinks: text lines, per-window file sets, and append-mode stream text.

Spark writes a folder of part files. A shard count is honoured only when it
is asked for, since forcing one costs a shuffle (or, for one shard, a single
writing task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def write_text_lines(df: DataFrame, line: Column | str, path: str, shards: int | None = None,
                     mode: str = "overwrite") -> None:
    """Write one text line per row; ``shards`` fixes the number of files."""
    out = df.select((F.col(line) if isinstance(line, str) else line).cast("string").alias("value"))
    if shards:
        out = out.repartition(shards)
    out.write.mode(mode).text(path)


def write_windowed_text(df: DataFrame, line: Column | str, path: str, window_start: str = "window_start",
                        mode: str = "append", shards: int | None = None) -> None:
    """Write text lines into one file set per window (``window_start=...`` folders).

    With ``shards``, each window's lines are spread over at most that many
    files (by a hash of the line), instead of one file per writing task.
    """
    out = df.select(
        F.date_format(F.col(window_start), "yyyy-MM-dd'T'HH-mm-ss").alias("window_start"),
        (F.col(line) if isinstance(line, str) else line).cast("string").alias("value"),
    )
    if shards:
        out = out.repartition("window_start", F.pmod(F.hash("value"), F.lit(shards)))
    out.write.mode(mode).partitionBy("window_start").text(path)


def stream_text_sink(df: DataFrame, line: Column | str, path: str, checkpoint: str,
                     partition_by: str | None = None) -> DataStreamWriter:
    """Append-mode text sink for a stream; exactly once through the sink's own log."""
    cols = [(F.col(line) if isinstance(line, str) else line).cast("string").alias("value")]
    if partition_by:
        cols.insert(0, F.date_format(F.col(partition_by), "yyyy-MM-dd'T'HH-mm-ss").alias(partition_by))
    writer = df.select(*cols).writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.outputMode("append")
