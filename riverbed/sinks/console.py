"""Inspection taps: render rows with a label and print them, passing the rows on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riverbed.functions.format import labelled

log = logging.getLogger("riverbed.tap")


def render(df: DataFrame, label: str, column: str, name: str = "rendered") -> DataFrame:
    """The same rows with ``label: value`` added as a column."""
    return df.withColumn(name, labelled(label, column))


def print_sample(df: DataFrame, column: str = "rendered", rows: int = 20) -> DataFrame:
    """Log the first rendered rows (a bounded sample, never the whole input) and return ``df``."""
    for r in df.select(column).take(rows):
        log.info("%s", r[0])
        print(r[0])
    return df


def console_stream(df: DataFrame, column: str = "rendered", rows: int = 20) -> DataStreamWriter:
    """Print each micro-batch's rendered rows to the console sink."""
    return df.select(column).writeStream.format("console").option("truncate", "false").option("numRows", rows)
