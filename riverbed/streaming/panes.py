"""Labelled panes of windowed counts: EARLY, ON_TIME and LATE, with a pane index.

For each key and event-time window, a stream emits accumulating totals:

* EARLY panes while the watermark is still before the window end, on a
  processing-time cadence of ``early_delay`` (rows arriving within one
  period fire together at the period's end, as a micro-batch trigger does;
  a zero delay fires after every arrival group);
* one ON_TIME pane when the watermark first reaches the window end, with
  everything that arrived on time (it replaces an early pane due after the
  arrival that closed the window);
* one LATE pane per arrival group of late rows while the watermark is below
  window end + ``lateness``; rows later than that are dropped.

Processing time is the arrival column, so the panes are a pure function of
the stored rows. Everything is computed with aggregations and window
functions partitioned by (key, window): no per-group Python and no task
that sees more than one window of one key. ``labelled_panes_stream`` runs
the same rules on a live stream with custom state.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from riverbed.streaming.replay import DEFAULT_BUCKET, _micros, arrival_marks, arrival_watermark, is_late, window_start


def window_close_times(marks: DataFrame, arrival: str, size: timedelta) -> DataFrame:
    """For each window end, the arrival time at which the watermark first reaches it.

    ``marks`` comes from ``arrival_marks``. The watermark passes the ends in
    (previous maximum, new maximum] at each arrival group; those intervals do
    not overlap, so the table has at most one row per window end over the
    time span, whatever the data volume.
    """
    size_us = _micros(size)
    hi = F.unix_micros(F.greatest(F.col("watermark"), F.col("group_max")))
    lo = F.coalesce(F.unix_micros("watermark"), F.unix_micros("group_min"))
    first_end = (F.floor(lo / F.lit(size_us)) + 1) * F.lit(size_us)
    last_end = F.floor(hi / F.lit(size_us)) * F.lit(size_us)
    ends = F.when(first_end <= last_end, F.sequence(first_end, last_end, F.lit(size_us)))
    return marks.select(
        F.col(arrival).alias("close_time"), F.explode(ends).alias("__end_us")
    ).select(F.timestamp_micros("__end_us").alias("window_end"), "close_time")


def labelled_panes(df: DataFrame, key: str, arrival: str, event_time: str, size: timedelta,
                   lateness: timedelta, early_delay: timedelta, bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Panes per key and tumbling window: key, window_start, window_end, pane_index, pane_timing,
    event_count (accumulating) and fired_at (processing time of the firing).

    One pass: every counted row names the pane it first shows up in (an
    early tick, the on-time firing, or its own late arrival) and, when on
    time, adds a zero-count marker for the on-time pane, which fires even
    if nothing arrived since the last early pane. One aggregation per
    (key, window, firing) and a running sum per (key, window) give the
    accumulating totals.
    """
    size_us, delay_us = _micros(size), _micros(early_delay)
    rows = df.where(F.col(event_time).isNotNull()).select(key, arrival, event_time)
    marks = arrival_marks(rows, arrival, event_time, bucket)
    marked = arrival_watermark(rows, arrival, event_time, bucket=bucket).withColumn("window_start", window_start(F.col(event_time), size))
    marked = marked.withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)))
    closes = F.timestamp_micros(F.unix_micros("window_end") + F.lit(_micros(lateness)))
    counted = marked.where(~is_late(closes, F.col("watermark"))).join(window_close_times(marks, arrival, size), "window_end", "left")

    on_time = F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end"))
    if delay_us > 0:
        tick = F.timestamp_micros(F.ceil(F.unix_micros(arrival) / F.lit(delay_us)) * F.lit(delay_us))
    else:
        tick = F.col(arrival)
    # Rows are handled before the watermark moves past them, so the arrival
    # group that closes a window still fires its early pane, just before the
    # on-time pane; an early tick due after the close is replaced by it.
    early = on_time & (F.col("close_time").isNull() | (tick <= F.col("close_time")))
    pane = F.struct(
        F.when(early, tick).when(on_time, F.col("close_time")).otherwise(F.col(arrival)).alias("fired_at"),
        F.when(early, 0).when(on_time, 1).otherwise(2).alias("timing"),
        F.lit(1).alias("n"),
    )
    on_time_marker = F.struct(
        F.when(on_time, F.col("close_time")).alias("fired_at"), F.lit(1).alias("timing"), F.lit(0).alias("n"))
    w_keys = [key, "window_start", "window_end"]
    entries = counted.select(*w_keys, F.explode(F.array(pane, on_time_marker)).alias("e")).where(
        F.col("e.fired_at").isNotNull())
    firings = entries.groupBy(*w_keys, F.col("e.fired_at").alias("fired_at"), F.col("e.timing").alias("timing")).agg(
        F.sum("e.n").alias("__n"))
    in_order = Window.partitionBy(*w_keys).orderBy("fired_at", "timing")
    timing_name = F.when(F.col("timing") == 0, "EARLY").when(F.col("timing") == 1, "ON_TIME").otherwise("LATE")
    return firings.select(
        key, "window_start", "window_end",
        (F.row_number().over(in_order) - 1).cast("int").alias("pane_index"),
        timing_name.alias("pane_timing"),
        F.sum("__n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("event_count"),
        "fired_at",
    )


def labelled_panes_stream(events: DataFrame, key: str, event_time: str, size: timedelta, lateness: timedelta) -> DataFrame:
    """Labelled panes on a live stream, with custom state per (key, window).

    State holds the running count, the next pane index and whether the on-time
    pane has fired. Spark drops rows by their own event time, so its watermark
    delay is set to ``lateness + size`` and the logical watermark is Spark's
    plus that delay. An event-time timeout wakes a window when the logical
    watermark reaches its end (ON_TIME) and again when it passes end +
    lateness (state removed). Every micro-batch fires an early pane for each
    open window it has rows of, so the query's processing-time trigger is the
    cadence of early panes.
    """
    size_ms, late_ms = (int(d.total_seconds() * 1000) for d in (size, lateness))
    spark_delay_ms = size_ms + late_ms
    start = F.timestamp_micros(F.unix_micros(event_time) - F.pmod(F.unix_micros(event_time), F.lit(size_ms * 1000)))
    rows = (events.where(F.col(event_time).isNotNull()).select(key, event_time)
            .withColumn("window_start", start)
            .withWatermark(event_time, f"{spark_delay_ms} milliseconds"))
    key_type = events.schema[key].dataType
    out_schema = StructType([
        StructField(key, key_type), StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
        StructField("pane_index", IntegerType()), StructField("pane_timing", StringType()),
        StructField("event_count", LongType()),
    ])
    state_schema = "count long, pane_index int, closed boolean"

    def step(group_key, batches, state):
        key_value, window_start = group_key
        start_ms = int(pd.Timestamp(window_start).value // 1_000_000)
        end_ms = start_ms + size_ms
        spark_wm = state.getCurrentWatermarkMs()
        logical_wm = spark_wm + spark_delay_ms if spark_wm > 0 else None
        count, index, closed = state.get if state.exists else (0, 0, False)
        out = []

        def emit(timing: str) -> None:
            nonlocal index
            out.append((key_value, pd.Timestamp(window_start), pd.Timestamp(window_start) + pd.Timedelta(milliseconds=size_ms),
                        index, timing, count))
            index += 1

        if logical_wm is not None and logical_wm >= end_ms and not closed:
            if count > 0:
                emit("ON_TIME")
            closed = True
        expired = logical_wm is not None and logical_wm >= end_ms + late_ms
        if not state.hasTimedOut and not expired:
            n = sum(len(b) for b in batches)
            if n:
                count += n
                emit("LATE" if closed else "EARLY")
        if expired:
            state.remove()
        else:
            state.update((count, index, closed))
            # A timeout fires once Spark's watermark passes the timestamp, so one
            # millisecond earlier fires exactly when it reaches the target.
            target = (end_ms + late_ms if closed else end_ms) - spark_delay_ms - 1
            state.setTimeoutTimestamp(max(target, spark_wm))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return rows.groupBy(key, "window_start").applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
