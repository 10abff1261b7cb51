"""Event-time semantics of a stream, evaluated over a stored table of its rows.

A stream's rows arrive in order of an arrival column (ingest or append
time); rows with equal arrival time arrive together. The watermark a row
sees is the greatest event time among rows that arrived strictly earlier.
A windowed operator drops a row when its window's end plus the allowed
lateness is at or below that watermark. This is what Structured Streaming
does when every arrival group is its own micro-batch; with coarser batches
the engine's watermark lags and it drops fewer rows. Evaluating the rule
over the stored rows gives the exact, batching-independent answer, which is
what audits, backfills and tests need.

The watermark is a running maximum in arrival order. Nearly every row can be
decided without knowing it exactly: a table with one row per minute of
arrival time holds the greatest event time before and through that minute. A
row that closes at or before the first is late, and one that closes after the
second is on time. Only the few rows in between get their exact watermark,
from the arrivals of their minute that raised it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.joins import bounded_broadcast

DEFAULT_BUCKET = timedelta(minutes=1)


def _micros(d: timedelta | int) -> int:
    return d // timedelta(microseconds=1) if isinstance(d, timedelta) else int(d * 1_000_000)


def _bucket_of(arrival: str, bucket: timedelta) -> Column:
    return F.floor(F.unix_micros(arrival) / F.lit(_micros(bucket)))


def bucket_marks(df: DataFrame, arrival: str, event_time: str, bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """One row per bucket ``__b`` of arrival time: the greatest event time of
    earlier buckets (``__before``) and of those and this one (``__through``).

    Its size follows the span of time, not the number of rows.
    """
    highest = df.where(F.col(arrival).isNotNull()).groupBy(_bucket_of(arrival, bucket).alias("__b")).agg(
        F.max(event_time).alias("__highest"))
    in_order = Window.orderBy("__b")
    return highest.select(
        "__b",
        F.max("__highest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.max("__highest").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("__through"),
    )


def arrival_marks(df: DataFrame, arrival: str, event_time: str, bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """One row per distinct arrival time: ``watermark`` (greatest event time of
    strictly earlier arrivals, NULL for the first) and the group's smallest
    and greatest event time (``group_min``, ``group_max``).
    """
    groups = df.groupBy(arrival).agg(F.min(event_time).alias("group_min"), F.max(event_time).alias("group_max"))
    placed = groups.withColumn("__b", _bucket_of(arrival, bucket)).join(bucket_marks(df, arrival, event_time, bucket), "__b")
    earlier = Window.partitionBy("__b").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        arrival, F.greatest(F.max("group_max").over(earlier), F.col("__before")).alias("watermark"), "group_min", "group_max")


def arrival_watermark(df: DataFrame, arrival: str, event_time: str, name: str = "watermark",
                      bucket: timedelta = DEFAULT_BUCKET, together: str | None = None) -> DataFrame:
    """Add the greatest ``event_time`` among rows that arrived strictly before each row.

    NULL for the first arrival group (no earlier rows) and while every earlier
    event time is NULL. The rows of each bucket are put in order by
    themselves, on top of what the marks say of earlier buckets. Where only
    late rows matter, ``split_late`` moves far fewer rows.

    With ``together``, also add the bucket under this name. All rows of one
    bucket are in one task, so sums per bucket move no rows.
    """
    marks = bounded_broadcast(bucket_marks(df, arrival, event_time, bucket).checkpoint())
    earlier = Window.partitionBy("__b").orderBy(F.unix_micros(arrival)).rangeBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("__b", _bucket_of(arrival, bucket)).withColumn("__seen", F.max(event_time).over(earlier))
    marked = placed.join(marks, "__b").withColumn(name, F.greatest("__seen", "__before"))
    return marked.select(*df.columns, name, *([F.col("__b").alias(together)] if together else []))


def split_late(df: DataFrame, arrival: str, event_time: str, closes_at: Column, bucket: timedelta = DEFAULT_BUCKET,
               late_watermarks: bool = False) -> DataFrame:
    """Add ``late``: whether the moment ``closes_at`` is at or below the row's watermark.

    With ``late_watermarks`` also add ``watermark``, which is exact for late
    rows and may be NULL for others. Rows without an arrival time are left
    out; rows without an event time are never late.

    The marks are written once to the checkpoint folder and, if they measure
    small, sent to every task, so the rows stay where they are.
    """
    marks = bounded_broadcast(bucket_marks(df, arrival, event_time, bucket).checkpoint())
    placed = df.withColumn("__closes", closes_at).withColumn("__b", _bucket_of(arrival, bucket)).join(marks, "__b")
    surely_late = F.coalesce(F.col("__closes") <= F.col("__before"), F.lit(False))
    unclear = F.coalesce(F.col("__closes") <= F.col("__through"), F.lit(False))
    if not late_watermarks:
        unclear = unclear & ~surely_late
    raises = F.coalesce(F.col(event_time) > F.col("__before"), F.col(event_time).isNotNull())
    arrivals = placed.where(unclear | raises).groupBy("__b", "__before", F.col(arrival).alias("__arrival")).agg(
        F.max(F.when(raises, F.col(event_time))).alias("__highest"), F.bool_or(unclear).alias("__asked"))
    earlier = Window.partitionBy("__b").orderBy("__arrival").rowsBetween(Window.unboundedPreceding, -1)
    exact = arrivals.withColumn("watermark", F.greatest(F.max("__highest").over(earlier), F.col("__before"))).where(
        "__asked").select("__arrival", "watermark")
    clear = placed.where(~unclear).withColumn("watermark", F.lit(None).cast("timestamp")).withColumn("late", surely_late)
    rest = placed.where(unclear).join(exact, F.col(arrival) == F.col("__arrival")).withColumn(
        "late", is_late(F.col("__closes"), F.col("watermark")))
    kept = [*df.columns, *(["watermark"] if late_watermarks else []), "late"]
    return clear.select(*kept).unionByName(rest.select(*kept))


def window_start(ts: Column, size: timedelta | int) -> Column:
    size_us = _micros(size)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def is_late(closes_at: Column, watermark: Column) -> Column:
    """True when the moment a row's state closes is at or below its watermark."""
    return F.coalesce(closes_at <= watermark, F.lit(False))


def split_late_windowed(df: DataFrame, arrival: str, event_time: str, size: timedelta | int,
                        lateness: timedelta | int, bucket: timedelta = DEFAULT_BUCKET,
                        late_watermarks: bool = False) -> DataFrame:
    """Rows with ``window_start`` and ``late`` for tumbling windows of ``size``.

    A row is late when its window end + ``lateness`` <= its watermark.
    """
    closes = F.timestamp_micros(F.unix_micros("window_start") + F.lit(_micros(size) + _micros(lateness)))
    timed = df.withColumn("window_start", window_start(F.col(event_time), size))
    return split_late(timed, arrival, event_time, closes, bucket, late_watermarks)


def kept_for_sessions(df: DataFrame, arrival: str, event_time: str, gap: timedelta | int,
                      bucket: timedelta = DEFAULT_BUCKET, together: str | None = None) -> DataFrame:
    """The rows that gap sessions on a stream keep, with their ``watermark``: event time + gap is beyond it.

    ``together`` is as in ``arrival_watermark``.
    """
    marked = arrival_watermark(df, arrival, event_time, bucket=bucket, together=together)
    closes = F.timestamp_micros(F.unix_micros(event_time) + F.lit(_micros(gap)))
    return marked.where(~is_late(closes, F.col("watermark")))
