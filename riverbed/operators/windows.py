"""Event time and event-time windows: tumbling, sliding and gap-based sessions.

Tumbling and sliding windows are Spark's ``window`` grouping expression
(epoch-aligned, half-open), so they aggregate partially before the shuffle.

Sessions are computed without sending a key's rows to one task. A row starts
a session when it is at least one gap after the previous row of its key, so
rows of a key within one stretch of time no longer than the gap are always in
one session. Rows are summed up per key and stretch (count, first and last
time, optional values) before the shuffle, and only these sums are put in
order: a key has at most one per stretch, however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _micros(d: timedelta | int | float) -> int:
    """A duration as whole microseconds; numbers are seconds."""
    if isinstance(d, timedelta):
        return d // timedelta(microseconds=1)
    return int(round(d * MICROS_PER_SECOND))


def _interval(d: timedelta | int | float) -> str:
    return f"{_micros(d)} microseconds"


def event_time_from_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, kept to the millisecond."""
    return F.timestamp_millis(F.col(millis) if isinstance(millis, str) else millis)


def event_time_from_seconds(seconds: Column | str) -> Column:
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def assign_event_time(df: DataFrame, millis: str, name: str = "event_time", not_before: str | None = None) -> DataFrame:
    """Add an explicit event-time column from an epoch-millisecond field.

    With ``not_before`` the event time may not precede that column (zero
    allowed backward skew); an earlier event time fails the job.
    """
    out = df.withColumn(name, event_time_from_millis(millis))
    if not_before:
        out = out.withColumn(
            name,
            F.when(F.col(name) >= F.col(not_before), F.col(name)).otherwise(
                F.raise_error(F.concat(F.lit("event time before "), F.lit(not_before)))
            ),
        )
    return out


def window_column(ts: Column | str, size: timedelta | int, slide: timedelta | int | None = None) -> Column:
    """Epoch-aligned half-open windows of ``size``, starting every ``slide``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    if slide is None:
        return F.window(t, _interval(size))
    return F.window(t, _interval(size), _interval(slide))


def windowed_counts(df: DataFrame, keys: str | Sequence[str], ts: str, size: timedelta | int,
                    slide: timedelta | int | None = None, name: str = "count") -> DataFrame:
    """Rows per key and window, with ``window_start`` and ``window_end`` columns."""
    keys = _cols(keys)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, window_column(ts, size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)
    )


def windowed_aggregate(df: DataFrame, keys: str | Sequence[str], ts: str, size: timedelta | int,
                       aggs: Sequence[Column], slide: timedelta | int | None = None) -> DataFrame:
    """Any aggregates per key and window, with ``window_start``/``window_end``."""
    keys = _cols(keys)
    out = df.where(F.col(ts).isNotNull()).groupBy(*keys, window_column(ts, size, slide).alias("w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "w")]
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def session_start_of(segments: DataFrame, keys: str | Sequence[str], first: str, last: str, gap_us: int, name: str,
                     linked_from: str | None = None) -> DataFrame:
    """Add the start of the session that each segment of a key belongs to.

    A segment sums up rows of one session: ``first`` and ``last`` are their
    times in microseconds. A segment opens a session if no row from it on
    reaches back to the rows before. Rows reach back from their own time or,
    with ``linked_from``, from a later one, but less than a gap later; then
    segments may overlap. So only segments that begin within a gap can reach
    back past this one.
    """
    per_key = Window.partitionBy(*_cols(keys)).orderBy(first)
    previous, nearest = F.lag(last).over(per_key), F.col(first)
    if linked_from:
        previous = F.max(last).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
        nearest = F.min(linked_from).over(per_key.rangeBetween(0, gap_us))
    opens = F.when(previous.isNull() | (nearest - previous >= F.lit(gap_us)), F.col(first))
    return segments.withColumn("__open", opens).withColumn(
        name, F.max("__open").over(per_key.rowsBetween(Window.unboundedPreceding, 0))).drop("__open")


def _stretch(gap_us: int) -> Column:
    """A stretch of time ``__t`` whose rows are in one session, whatever rows there are besides.

    A row reaches back to all rows of its key later than ``__seen`` less the
    gap. So it is in one session with every earlier row of a stretch no longer
    than what its own time is ahead of that; the longest power of two will do.
    Rows that the watermark has not left far behind share stretches of half a
    gap or more.
    """
    bits = F.length(F.bin(F.col("__t") + F.lit(gap_us) - F.col("__seen"))) - 1
    return F.struct(bits.alias("bits"), F.call_function("shiftright", F.col("__t"), bits).alias("number"))


def session_summaries(df: DataFrame, keys: str | Sequence[str], ts: str, gap: timedelta | int,
                      collect: str | None = None, items: str = "items", watermark: str | None = None,
                      together: str | None = None, each: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per gap-based session: keys, ``session_start`` (first event),
    ``session_last`` (last event), ``event_count`` and, with ``collect``, the
    collected values ordered by time, then value (duplicates kept).

    Per key, ordered by ``ts``, a row opens a new session when it is at least
    ``gap`` after the previous row, so rows exactly one gap apart are in two
    sessions and rows one microsecond closer are in one. Rows with a NULL
    time are left out; NULL keys form one key of their own.

    Two rows of a key in one stretch of time as long as the gap are always in
    one session. So rows are first summed up per key and stretch, in every
    task before the shuffle, and only these sums are put in order.

    With ``watermark``, a column with the watermark that each row arrived at,
    sessions close as on a stream: once the watermark is a whole gap past its
    last event, a session takes no more rows, and a row near it opens a new
    one. Every row's time must be less than a gap behind its watermark.

    A row then links to an earlier one of its key that is less than a gap
    before both its own time and its watermark. Closed sessions lie before all
    rows still to come, so sessions never overlap: a new one opens where no
    link crosses.

    ``together`` names a column whose equal rows are in one task already. Rows
    are then summed up per value of it first, which moves none of them, and
    the sums go straight to their key.

    ``each`` is an array of structs, made from the columns ``by``, whose fields
    are further keys: a row counts once for each element that is not NULL.
    Rows are summed up per value of ``by``, and only the sums are repeated.
    """
    keys = _cols(keys)
    gap_us = _micros(gap)
    apart = [*by, *([together] if together else [])]
    cols = [*keys, ts, *apart] + ([collect] if collect else []) + ([watermark] if watermark else [])
    d = df.where(F.col(ts).isNotNull()).select(*cols).withColumn("__t", F.unix_micros(F.col(ts)))
    seg_aggs = [F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__min"), F.max("__t").alias("__max")]
    if collect:
        seg_aggs.append(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(collect).alias("v"))).alias("__items"))
    stretch = F.floor(F.col("__t") / F.lit(gap_us))
    if watermark:
        d = d.withColumn("__seen", F.greatest("__t", F.unix_micros(watermark)))
        seg_aggs.append(F.min("__seen").alias("__from"))
        stretch = _stretch(gap_us)
    segments = d.groupBy(*keys, *apart, stretch.alias("__b")).agg(*seg_aggs)
    if each is not None:
        merged = {"__n": F.sum, "__min": F.min, "__max": F.max, "__from": F.min, "__items": lambda c: F.flatten(F.collect_list(c))}
        # With a number, partitions are not joined for being small: each row becomes several in them.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        segments = segments.repartition(parts, *keys).groupBy(*keys, *by, "__b").agg(*(f(c).alias(c) for c, f in merged.items() if c in segments.columns))
        segments = segments.withColumn("__each", F.explode(each)).where(F.col("__each").isNotNull())
        keys = [*keys, *segments.schema["__each"].dataType.names]
        segments = segments.select("*", "__each.*")
    segments = session_start_of(segments, keys, "__min", "__max", gap_us, "__start", "__from" if watermark else None)
    final_aggs = [F.sum("__n").cast("bigint").alias("event_count"), F.max("__max").alias("__last")]
    if collect:
        final_aggs.append(F.flatten(F.collect_list("__items")).alias("__all"))
    out = segments.groupBy(*keys, "__start").agg(*final_aggs)
    result = [
        *keys,
        F.timestamp_micros("__start").alias("session_start"),
        F.timestamp_micros("__last").alias("session_last"),
        "event_count",
    ]
    if collect:
        result.append(F.transform(F.sort_array("__all"), lambda x: x["v"]).alias(items))
    return out.select(*result)


def session_counts(df: DataFrame, keys: str | Sequence[str], ts: str, gap: timedelta | int) -> DataFrame:
    """Session windows per key: start = first event, end = last event + gap."""
    keys = _cols(keys)
    gap_us = _micros(gap)
    return session_summaries(df, keys, ts, gap).select(
        *keys,
        F.col("session_start").alias("window_start"),
        F.timestamp_micros(F.unix_micros("session_last") + F.lit(gap_us)).alias("window_end"),
        "event_count",
    )
