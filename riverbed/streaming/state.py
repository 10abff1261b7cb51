"""A running count per key on a stream, kept as totals beside its output.

Each micro-batch numbers its own rows as the batch job does, spread over time
buckets however many rows one key has, and adds what the key had before. The
totals of the keys in a batch are stored with the batch; every so many batches
all keys are written, so that a batch reads few of the totals before it. A
batch that is run again after a failure replaces its rows and totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverbed.operators.aggregate import key_struct, running_count

# Batches between those that store the totals of all keys.
FULL_TOTALS_EVERY = 50


def running_count_writer(path: str, key: str, arrival: str, order: Sequence[str],
                         name: str = "running_count", full_every: int = FULL_TOTALS_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding to every row 1 + the number of earlier rows of its key.

    Rows go to ``<path>/rows/batch=<id>`` and totals to
    ``<path>/totals/batch=<id>``. Rows count in the order of micro-batches,
    within one in order of ``arrival``, then ``order``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = spark.createDataFrame([], f"k struct<{batch.select(key).schema[0].simpleString()}>, total long")
        if batch_id:
            since = (batch_id - 1) // full_every * full_every
            stored = spark.read.schema(StructType([*totals.schema, StructField("batch", LongType())])).parquet(f"{path}/totals")
            totals = stored.where((F.col("batch") >= since) & (F.col("batch") < batch_id)).groupBy("k").agg(F.max("total").alias("total"))
        keyed = running_count_in_arrival_order(batch, key, arrival, order, name=name).withColumn("k", key_struct([key]))
        counted = keyed.join(totals, "k", "left").withColumn(name, F.col(name) + F.coalesce("total", F.lit(0)))
        counted.select(*batch.columns, name).write.mode("overwrite").parquet(f"{path}/rows/batch={batch_id}")
        grown = batch.groupBy(key_struct([key]).alias("k")).agg(F.count(F.lit(1)).alias("n")).join(
            totals, "k", "left" if batch_id % full_every else "full")
        grown.select("k", (F.coalesce("n", F.lit(0)) + F.coalesce("total", F.lit(0))).alias("total")).write.mode(
            "overwrite").parquet(f"{path}/totals/batch={batch_id}")

    return write


def running_count_in_arrival_order(events: DataFrame, key: str, arrival: str, order: Sequence[str],
                                   bucket_size: timedelta = timedelta(hours=1), name: str = "running_count") -> DataFrame:
    """The running count a stream emits, evaluated over stored rows.

    Rows count in order of arrival, then ``order`` within an arrival group,
    which is what the streaming job gives when each arrival group is one
    micro-batch. Spread over (key, arrival hour) buckets like any running count.
    """
    bucket_us = int(bucket_size.total_seconds() * 1_000_000)
    bucket = F.floor(F.unix_micros(arrival) / F.lit(bucket_us))
    return running_count(events, key, [arrival, *order], bucket, name)
