"""Reading the stored tables the jobs start from.

Each table is a Parquet data set ``<root>/<name>.parquet``. Callers name the
columns they need, so the scan reads only those (the projection reaches the
Parquet reader as its ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
