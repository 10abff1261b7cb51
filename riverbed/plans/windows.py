"""Event-time jobs: explicit event time, tumbling, sliding and session windows,
click sessions, inactivity bursts and windowed word counts.

Windows are epoch-aligned and half-open. Sessions split on gaps of at least
the given length and are put together from sums per key and stretch of time
(see ``riverbed.operators.windows.session_summaries``), so a crawler with a
huge share of the clicks is spread over many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.format import session_line
from riverbed.functions.payloads import utf8_text
from riverbed.functions.text import tokenize_whitespace
from riverbed.operators.routing import flat_map
from riverbed.operators.windows import (
    assign_event_time,
    event_time_from_millis,
    session_counts,
    session_start_of,
    session_summaries,
    windowed_counts,
)
from riverbed.sinks.files import write_text_lines
from riverbed.plans.sql_parts import DUCK_EPOCH, DUCK_WHITE_SPACE_RUN
from riverbed.session import job
from riverbed.sources.tables import read_table

# Window sizes and inactivity gaps of the event-time jobs.
TUMBLING = timedelta(minutes=5)
SLIDING_SIZE, SLIDING_EVERY = timedelta(minutes=10), timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=30)
INACTIVITY_GAP = timedelta(minutes=10)
WORD_WINDOW = timedelta(minutes=1)

_EPOCH = DUCK_EPOCH


def _duck_event_time(col: str = "timestamp_millis") -> str:
    return f"make_timestamptz({col} * 1000)"


# --- explicit event time ------------------------------------------------------------


def assign_event_time_job(events: DataFrame) -> DataFrame:
    """Every event with ``event_time`` from its epoch milliseconds."""
    out = assign_event_time(events, "timestamp_millis")
    return out.select("event_id", "user_id", "type", "value", "event_time")


@job
def assign_event_time_query(spark: SparkSession, root: str) -> DataFrame:
    return assign_event_time_job(
        read_table(spark, root, "user_events", ["event_id", "user_id", "type", "value", "timestamp_millis"])
    )


ASSIGN_EVENT_TIME_SQL = f"SELECT event_id, user_id, type, value, {_duck_event_time()} AS event_time FROM user_events"

# --- per-user window counts ----------------------------------------------------------


def user_events_with_time(events: DataFrame) -> DataFrame:
    return events.select("user_id", event_time_from_millis("timestamp_millis").alias("event_time"))


def user_tumbling_counts(events: DataFrame, size: timedelta = TUMBLING) -> DataFrame:
    return windowed_counts(user_events_with_time(events), "user_id", "event_time", size, name="event_count")


def user_sliding_counts(events: DataFrame, size: timedelta = SLIDING_SIZE, every: timedelta = SLIDING_EVERY) -> DataFrame:
    return windowed_counts(user_events_with_time(events), "user_id", "event_time", size, every, name="event_count")


def user_session_counts(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    return session_counts(user_events_with_time(events), "user_id", "event_time", gap)


def user_window_counts_fan_out(events: DataFrame) -> DataFrame:
    """Tumbling, sliding and session counts of one input, told apart by ``window_kind``.

    The input is read once and summed up per user and five minutes. Each sum
    then counts in one tumbling window, two sliding windows and one session.
    """
    t_us, s_us, e_us, gap_us = (d // timedelta(microseconds=1) for d in (TUMBLING, SLIDING_SIZE, SLIDING_EVERY, SESSION_GAP))
    us = F.unix_micros("event_time")
    sums = (
        user_events_with_time(events).where(F.col("event_time").isNotNull())
        .groupBy("user_id", (us - F.pmod(us, F.lit(t_us))).alias("at"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(us).alias("first"), F.max(us).alias("last"))
    )
    sums = session_start_of(sums, "user_id", "first", "last", gap_us, "session")

    def window(kind: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))

    at = F.col("at")
    windows = F.array(
        window("tumbling", at, at + t_us),
        window("sliding", at - e_us, at - e_us + s_us),
        window("sliding", at, at + s_us),
        window("session", F.col("session"), F.col("last") + gap_us),
    )
    return (
        sums.select("user_id", "n", F.explode(windows).alias("w"))
        .groupBy(F.col("w.kind").alias("window_kind"), "user_id", F.col("w.start").alias("start"))
        .agg(F.max("w.end").alias("end"), F.sum("n").alias("event_count"))
        .select("window_kind", "user_id", F.timestamp_micros("start").alias("window_start"),
                F.timestamp_micros("end").alias("window_end"), "event_count")
    )


def run_user_window_counts_fan_out(events: DataFrame, output: str) -> None:
    """Read the input once (persisted) and write each kind of result to its own folder."""
    timed = events.select("user_id", "timestamp_millis").persist()
    try:
        user_tumbling_counts(timed).write.mode("overwrite").parquet(f"{output}/tumbling")
        user_sliding_counts(timed).write.mode("overwrite").parquet(f"{output}/sliding")
        user_session_counts(timed).write.mode("overwrite").parquet(f"{output}/session")
    finally:
        timed.unpersist()


@job
def user_tumbling_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Each user's events in fixed five-minute windows."""
    return user_tumbling_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


@job
def user_sliding_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Each user's events in ten-minute windows starting every five minutes."""
    return user_sliding_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


@job
def user_session_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Each user's events in session windows closing after thirty quiet minutes."""
    return user_session_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


@job
def user_window_counts_fan_out_query(spark: SparkSession, root: str) -> DataFrame:
    return user_window_counts_fan_out(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


USER_TUMBLING_COUNTS_SQL = f"""
SELECT user_id, time_bucket(INTERVAL 300 SECOND, t, {_EPOCH}) AS window_start,
       time_bucket(INTERVAL 300 SECOND, t, {_EPOCH}) + INTERVAL 300 SECOND AS window_end, count(*) AS event_count
FROM (SELECT user_id, {_duck_event_time()} AS t FROM user_events) GROUP BY 1, 2, 3
"""

USER_SLIDING_COUNTS_SQL = f"""
WITH t AS (SELECT user_id, {_duck_event_time()} AS t FROM user_events),
     w AS (
       SELECT user_id, time_bucket(INTERVAL 300 SECOND, t, {_EPOCH}) AS s FROM t
       UNION ALL
       SELECT user_id, time_bucket(INTERVAL 300 SECOND, t, {_EPOCH}) - INTERVAL 300 SECOND AS s FROM t
     )
SELECT user_id, s AS window_start, s + INTERVAL 600 SECOND AS window_end, count(*) AS event_count FROM w GROUP BY 1, 2, 3
"""


def _duck_sessions(source: str, key: str, ts: str, gap_seconds: int) -> str:
    """Gaps-and-islands session numbering in DuckDB."""
    return f"""
WITH s AS (SELECT * FROM ({source})),
     l AS (SELECT *, lag({ts}) OVER (PARTITION BY {key} ORDER BY {ts}) AS prev FROM s),
     f AS (SELECT *, CASE WHEN prev IS NULL OR {ts} - prev >= INTERVAL {gap_seconds} SECOND THEN 1 ELSE 0 END AS is_start FROM l),
     n AS (SELECT *, sum(is_start) OVER (PARTITION BY {key} ORDER BY {ts}, is_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT * FROM n
"""


USER_SESSION_COUNTS_SQL = f"""
SELECT user_id, min(t) AS window_start, max(t) + INTERVAL 1800 SECOND AS window_end, count(*) AS event_count
FROM ({_duck_sessions(f"SELECT user_id, {_duck_event_time()} AS t FROM user_events", "user_id", "t", 1800)})
GROUP BY user_id, sid
"""

USER_WINDOW_COUNTS_FAN_OUT_SQL = f"""
SELECT 'tumbling' AS window_kind, * FROM ({USER_TUMBLING_COUNTS_SQL})
UNION ALL SELECT 'sliding' AS window_kind, * FROM ({USER_SLIDING_COUNTS_SQL})
UNION ALL SELECT 'session' AS window_kind, * FROM ({USER_SESSION_COUNTS_SQL})
"""

# --- click sessions and inactivity bursts --------------------------------------------------


def click_sessions(clicks: DataFrame, gap: timedelta = SESSION_GAP, watermark: str | None = None, together: str | None = None) -> DataFrame:
    """Per user and session: click count, first and last click time, URLs in time order.

    With ``watermark``, sessions close as on a stream (see ``session_summaries``, also for ``together``).
    """
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    sessions = session_summaries(rows, "user_id", "event_time", gap, collect="url", items="urls", watermark=watermark, together=together)
    return sessions.select("user_id", "event_count", "session_start", F.col("session_last").alias("session_end"), "urls")


def session_summary_lines(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        session_line("user_id", "event_count", "session_start", "session_end", "urls").alias("value")
    )


def run_click_sessions(clicks: DataFrame, output: str) -> None:
    """Write one summary text line per session."""
    write_text_lines(session_summary_lines(click_sessions(clicks)), "value", output)


@job
def click_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    return click_sessions(read_table(spark, root, "clickstream", ["user_id", "url", "event_time"]))


CLICK_SESSIONS_SQL = f"""
SELECT user_id, count(*) AS event_count, min(event_time) AS session_start, max(event_time) AS session_end,
       list(url ORDER BY event_time, url) AS urls
FROM ({_duck_sessions("SELECT user_id, url, event_time FROM clickstream WHERE user_id IS NOT NULL AND event_time IS NOT NULL", "user_id", "event_time", 1800)})
GROUP BY user_id, sid
"""


def inactivity_counts(events: DataFrame, gap: timedelta = INACTIVITY_GAP, watermark: str | None = None) -> DataFrame:
    """Per user, bursts of events separated by at least ``gap`` of event time.

    With ``watermark``, bursts close as on a stream (see ``session_summaries``).
    """
    rows = events.where(F.col("user_id").isNotNull()).withColumn("event_time", event_time_from_millis("timestamp_millis"))
    bursts = session_summaries(rows, "user_id", "event_time", gap, watermark=watermark)
    return bursts.select("user_id", F.col("session_start").alias("first_event"),
                         F.col("session_last").alias("last_event"), "event_count")


@job
def inactivity_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return inactivity_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


INACTIVITY_COUNTS_SQL = f"""
SELECT user_id, min(t) AS first_event, max(t) AS last_event, count(*) AS event_count
FROM ({_duck_sessions(f"SELECT user_id, {_duck_event_time()} AS t FROM user_events WHERE user_id IS NOT NULL", "user_id", "t", 600)})
GROUP BY user_id, sid
"""

# --- windowed word count --------------------------------------------------------------------


def broker_words(messages: DataFrame, topic: str = "words") -> DataFrame:
    """Decoded values of a topic with their event time; NULL and invalid UTF-8 values are left out."""
    rows = messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return rows.select(utf8_text("value").alias("text"), "timestamp").where(F.col("text").isNotNull())


def windowed_word_count(messages: DataFrame, size: timedelta = WORD_WINDOW) -> DataFrame:
    """Word occurrences per one-minute window of the record timestamp."""
    words = flat_map(broker_words(messages), tokenize_whitespace("text"), "word", keep=["timestamp"])
    counted = windowed_counts(words, "word", "timestamp", size, name="count")
    return counted.select("window_start", "window_end", "word", "count")


@job
def windowed_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return windowed_word_count(read_table(spark, root, "broker_messages", ["topic", "value", "timestamp"]))


_DUCK_WS = DUCK_WHITE_SPACE_RUN

DUCK_BROKER_WORDS = f"""
SELECT "timestamp", unnest(regexp_split_to_array(text, '{_DUCK_WS}')) AS word, append_time
FROM (SELECT "timestamp", append_time, try(decode(value)) AS text FROM broker_messages
      WHERE topic = 'words' AND value IS NOT NULL)
WHERE text IS NOT NULL
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 60 SECOND, "timestamp", {_EPOCH}) AS window_start,
       time_bucket(INTERVAL 60 SECOND, "timestamp", {_EPOCH}) + INTERVAL 60 SECOND AS window_end,
       word, count(*) AS count
FROM ({DUCK_BROKER_WORDS}) WHERE word <> '' GROUP BY 1, 2, 3
"""
