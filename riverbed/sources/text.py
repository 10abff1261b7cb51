"""Line-oriented text input: files named by a path or glob, and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_lines(spark: SparkSession, path: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """One row per line of the files matched by a path, glob or list of them.

    Columns: ``line`` and, with ``with_file``, the ``file_path`` it came from.
    Works on any file system Spark can reach, object stores included.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.text(paths).withColumnRenamed("value", "line")
    if with_file:
        df = df.select("line", F.col("_metadata.file_path").alias("file_path"))
    return df


def stream_text_lines(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in a directory, each file picked up once."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(directory).withColumnRenamed("value", "line")


def inline_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """Literal rows with an explicit schema, for small fixed inputs."""
    return spark.createDataFrame(list(rows), schema)
