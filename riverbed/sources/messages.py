"""Message sources: a partitioned log (Kafka), a generic message envelope, and a
counting sequence.

Every message job works on the envelope ``key binary, value binary,
timestamp timestamp`` (plus position columns when the source has them), so
the same code runs against a broker, a file stream of stored messages, or a
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("key", "value", "timestamp")


def kafka_options(servers: str | Sequence[str], topics: str | Sequence[str], from_earliest: bool = False) -> dict[str, str]:
    """Reader options for a Kafka topic list; ``from_earliest`` reads the whole retained log."""
    servers = servers if isinstance(servers, str) else ",".join(servers)
    topics = topics if isinstance(topics, str) else ",".join(topics)
    options = {"kafka.bootstrap.servers": servers, "subscribe": topics}
    if from_earliest:
        options["startingOffsets"] = "earliest"
    return options


def kafka_stream(spark: SparkSession, servers: str | Sequence[str], topics: str | Sequence[str], from_earliest: bool = False) -> DataFrame:
    """Unbounded records of Kafka topics as envelopes with their log position.

    Needs the Kafka connector on the classpath. The record timestamp is kept
    as the event time; other metadata columns are dropped.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(servers, topics, from_earliest).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")


def message_envelope(df: DataFrame, value: str = "value", timestamp: str = "timestamp", key: str | None = "key",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Project any message source onto the envelope columns."""
    cols = [
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.col(timestamp).cast("timestamp").alias("timestamp"),
    ]
    return df.select(*keep, *cols)


def message_stream(spark: SparkSession, fmt: str, path: str | None = None, schema=None, value: str = "value",
                   timestamp: str = "timestamp", key: str | None = None, keep: Sequence[str] = (),
                   **options: str) -> DataFrame:
    """Any streaming source (a broker connector, files of stored messages) as envelope rows."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    return message_envelope(df, value=value, timestamp=timestamp, key=key, keep=keep)


def message_values(df: DataFrame, keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Drop the key of each message, keeping the value and event time."""
    return df.select("value", *keep)


def sequence(spark: SparkSession, count: int) -> DataFrame:
    """A bounded counting sequence 0..count-1 as ``value``."""
    return spark.range(count).withColumnRenamed("id", "value")


def sequence_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """An unbounded counting sequence from 0 at the given rate, with its time."""
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .load()
        .select("value", "timestamp")
    )
