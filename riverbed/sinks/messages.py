"""Message sinks: publish envelope rows to a partitioned log or any stream sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riverbed.functions.payloads import utf8_bytes


def to_envelope(df: DataFrame, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """Rows as ``value`` bytes, plus ``key`` bytes when a key is given (none is omitted)."""
    v = F.col(value) if isinstance(value, str) else value
    cols = [F.when(v.isNull(), F.lit(None).cast("binary")).otherwise(
        v if dict(df.select(v.alias("v")).dtypes)["v"] == "binary" else utf8_bytes(v)
    ).alias("value")]
    if key is not None:
        k = F.col(key) if isinstance(key, str) else key
        cols.insert(0, utf8_bytes(k).alias("key"))
    return df.select(*cols)


def kafka_sink(df: DataFrame, servers: str | Sequence[str], topic: str, checkpoint: str) -> DataStreamWriter:
    """Publish envelope rows to a Kafka topic (needs the Kafka connector)."""
    servers = servers if isinstance(servers, str) else ",".join(servers)
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def message_sink(df: DataFrame, fmt: str, checkpoint: str, **options: str) -> DataStreamWriter:
    """Publish envelope rows through any streaming sink format (files, a broker connector)."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer
