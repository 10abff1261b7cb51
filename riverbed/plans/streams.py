"""Stream jobs: the same transforms as the batch jobs, run by Structured
Streaming, plus exact replays of watermark-dependent results.

Two kinds of entry point per job:

* ``start_*`` / ``*_stream``: a real streaming query over any streaming
  source (Kafka, a file stream, a table read as a stream), with its
  checkpoint, watermark and sink. These restart from their checkpoint
  without losing or repeating output.
* ``*_query``: the job over the stored tables. Stateless and accumulating
  jobs run the real streaming query over the table read as a file stream
  and return what it wrote. Jobs whose result depends on when rows arrive
  relative to the watermark are evaluated with ``riverbed.streaming.replay``,
  which applies the arrival-order watermark rule exactly, independent of how
  an engine would batch the rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.format import key_value_line, window_count_label
from riverbed.functions.payloads import is_utf8, utf8_bytes, utf8_text
from riverbed.functions.records import number_from_text
from riverbed.functions.text import tokenize_whitespace, upper_text
from riverbed.operators.metrics import counter
from riverbed.operators.routing import flat_map
from riverbed.operators.windows import event_time_from_millis, session_summaries, window_column, windowed_aggregate, windowed_counts
from riverbed.plans import records as record_jobs
from riverbed.plans import text as text_jobs
from riverbed.plans import windows as window_jobs
from riverbed.plans.sql_parts import DUCK_EPOCH, DUCK_WHITE_SPACE, DUCK_WHITE_SPACE_RUN
from riverbed.session import job, work_dir
from riverbed.sinks.files import write_text_lines, write_windowed_text
from riverbed.sources.arrivals import arrivals_stream, run_to_end
from riverbed.sources.tables import read_table
from riverbed.streaming import runner
from riverbed.streaming.panes import labelled_panes, labelled_panes_stream
from riverbed.streaming.replay import kept_for_sessions, split_late_windowed
from riverbed.streaming.state import running_count_in_arrival_order, running_count_writer

# --- shared pieces ---------------------------------------------------------------------------


def user_events_timed(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", event_time_from_millis("timestamp_millis"))


def topic_values(messages: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with a non-NULL value."""
    return messages.where((F.col("topic") == topic) & F.col("value").isNotNull())


def word_rows(messages: DataFrame) -> DataFrame:
    """Words of decoded values with their record timestamp; invalid UTF-8 gives no words.

    No filter precedes the explode: on a stream, Spark moves such filters below
    the watermark, which should see every record of the topic.
    """
    decoded = messages.select(utf8_text("value").alias("text"), "timestamp")
    return flat_map(decoded, tokenize_whitespace("text"), "word", keep=["timestamp"])


def token_rows(messages: DataFrame) -> DataFrame:
    """Comma-separated tokens (untrimmed, empty ones dropped) with their record timestamp."""
    decoded = messages.select(utf8_text("value").alias("text"), "timestamp")
    return flat_map(decoded, F.split("text", ",", -1), "token", keep=["timestamp"]).where(F.col("token") != "")


# --- replayed watermark semantics -----------------------------------------------------------

# Window size and allowed lateness of the per-user stream counts.
USER_WINDOW = timedelta(minutes=5)
USER_WINDOW_LATENESS = timedelta(minutes=5)


def late_row_audit(events: DataFrame, size: timedelta = USER_WINDOW, lateness: timedelta = USER_WINDOW_LATENESS) -> DataFrame:
    """Rows a windowed stream drops as too late, with the watermark that dropped them."""
    marked = split_late_windowed(user_events_timed(events), "ingest_time", "event_time", size, lateness, late_watermarks=True)
    return marked.where("late").select("event_id", "user_id", "event_time", "ingest_time", "window_start", "watermark")


@job
def late_row_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return late_row_audit(read_table(spark, root, "user_events", ["event_id", "user_id", "timestamp_millis", "ingest_time"]))


def stream_user_window_counts(events: DataFrame) -> DataFrame:
    """Final accumulating counts per user and 5-minute window over rows not dropped as late."""
    marked = split_late_windowed(user_events_timed(events), "ingest_time", "event_time", USER_WINDOW, USER_WINDOW_LATENESS)
    return windowed_counts(marked.where(~F.col("late")), "user_id", "event_time", USER_WINDOW, name="event_count")


@job
def stream_user_window_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_user_window_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis", "ingest_time"]))


# Window size and allowed lateness of the per-user stream totals.
TOTALS_WINDOW = timedelta(minutes=1)
TOTALS_LATENESS = timedelta(minutes=1)


def user_totals(rows: DataFrame, size: timedelta = TOTALS_WINDOW) -> DataFrame:
    return windowed_aggregate(rows, "user_id", "event_time", size, [
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("value"), F.lit(0).cast("bigint")).alias("total")])


def stream_user_totals(events: DataFrame) -> DataFrame:
    """Final accumulating per-user sums per 1-minute window over rows not dropped as late."""
    marked = split_late_windowed(user_events_timed(events), "ingest_time", "event_time", TOTALS_WINDOW, TOTALS_LATENESS)
    return user_totals(marked.where(~F.col("late")))


@job
def stream_user_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_user_totals(read_table(spark, root, "user_events", ["user_id", "timestamp_millis", "value", "ingest_time"]))


# Window size and allowed lateness of the token counts.
TOKEN_WINDOW = timedelta(minutes=5)
TOKEN_LATENESS = timedelta(minutes=1)


def token_counts(tokens: DataFrame, size: timedelta = TOKEN_WINDOW) -> DataFrame:
    counted = windowed_counts(tokens, "token", "timestamp", size, name="count")
    return counted.select("window_start", "window_end", "token", "count", key_value_line("token", "count", "=").alias("line"))


def stream_token_count(messages: DataFrame) -> DataFrame:
    """Final 'token=count' per 5-minute window, rows later than 1 minute after the window dropped."""
    rows = topic_values(messages, "tokens")
    marked = split_late_windowed(rows, "append_time", "timestamp", TOKEN_WINDOW, TOKEN_LATENESS)
    return token_counts(token_rows(marked.where(~F.col("late"))))


@job
def stream_token_count_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_token_count(read_table(spark, root, "broker_messages", ["topic", "value", "timestamp", "append_time"]))


def windowed_words(messages: DataFrame, size: timedelta, lateness: timedelta) -> DataFrame:
    rows = topic_values(messages, "words")
    marked = split_late_windowed(rows, "append_time", "timestamp", size, lateness)
    counted = windowed_counts(word_rows(marked.where(~F.col("late"))), "word", "timestamp", size, name="count")
    return counted.select("window_start", "window_end", "word", "count")


@job
def stream_triggered_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Final accumulating word counts per 5-minute window with 5 minutes of lateness."""
    return windowed_words(read_table(spark, root, "broker_messages", ["topic", "value", "timestamp", "append_time"]),
                          timedelta(minutes=5), timedelta(minutes=5))


@job
def stream_word_count_per_minute_query(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 1-minute window, emitted once the window closes (no lateness)."""
    return windowed_words(read_table(spark, root, "broker_messages", ["topic", "value", "timestamp", "append_time"]),
                          timedelta(minutes=1), timedelta(0))


def stream_click_sessions(clicks: DataFrame) -> DataFrame:
    """Session summaries as the click stream emits them, each once it has closed.

    Clicks 30 minutes behind the watermark are dropped; one near a session
    that has closed before it arrived opens a new session.
    """
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    kept = kept_for_sessions(rows, "ingest_time", "event_time", window_jobs.SESSION_GAP, together="arrived")
    return window_jobs.click_sessions(kept, watermark="watermark", together="arrived")


@job
def stream_click_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_click_sessions(read_table(spark, root, "clickstream", ["user_id", "url", "event_time", "ingest_time"]))


def stream_inactivity_counts(events: DataFrame) -> DataFrame:
    """Bursts per user as the event stream emits them after ten quiet minutes; an emitted burst takes no more events."""
    rows = user_events_timed(events.where(F.col("user_id").isNotNull()))
    kept = kept_for_sessions(rows, "ingest_time", "event_time", window_jobs.INACTIVITY_GAP)
    return window_jobs.inactivity_counts(kept, watermark="watermark")


@job
def stream_inactivity_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_inactivity_counts(read_table(spark, root, "user_events", ["user_id", "timestamp_millis", "ingest_time"]))


# --- running count and labelled panes ----------------------------------------------------------

# Arrival time that a live job takes per micro-batch when it runs over a stored table.
REPLAY_STRETCH = timedelta(days=7)
# Columns of the running-count output.
RUNNING_COUNT_COLUMNS = ["event_id", "user_id", "timestamp_millis", "ingest_time"]


def stream_running_count(events: DataFrame) -> DataFrame:
    """Each event with its user's count so far, in arrival order (then time, then id)."""
    counted = running_count_in_arrival_order(events.select(*RUNNING_COUNT_COLUMNS), "user_id", "ingest_time",
                                             ["timestamp_millis", "event_id"])
    return counted.select(*RUNNING_COUNT_COLUMNS, "running_count")


def start_running_count(events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The per-user running count on a live stream; every event is emitted with its count so far."""
    writer = running_count_writer(output, "user_id", "ingest_time", ["timestamp_millis", "event_id"])
    return runner.start(events.select(*RUNNING_COUNT_COLUMNS), checkpoint, foreach_batch=writer, trigger=trigger)


@job
def stream_running_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Each user event with its user's count so far, counted on a stream of the stored events in order of arrival."""
    out, ckpt = _stream_run(spark, "running-count")
    events = arrivals_stream(spark, root, "user_events", RUNNING_COUNT_COLUMNS, "ingest_time", REPLAY_STRETCH)
    run_to_end(start_running_count(events, out, ckpt))
    return runner.read_batches(spark, f"{out}/rows").select(*RUNNING_COUNT_COLUMNS, "running_count")


# Window size, allowed lateness and early-firing delay of the labelled panes.
PANE_WINDOW = timedelta(minutes=5)
PANE_LATENESS = timedelta(minutes=5)
PANE_EARLY_DELAY = timedelta(seconds=60)


def stream_labelled_panes(events: DataFrame, early_delay: timedelta = PANE_EARLY_DELAY) -> DataFrame:
    """Per-user 5-minute window counts as EARLY / ON_TIME / LATE panes with a pane index."""
    return labelled_panes(user_events_timed(events), "user_id", "ingest_time", "event_time", PANE_WINDOW,
                          PANE_LATENESS, early_delay)


def start_labelled_panes(events: DataFrame, output: str, checkpoint: str, early_delay: timedelta = PANE_EARLY_DELAY,
                         trigger: dict | None = None) -> StreamingQuery:
    """Labelled panes of per-user 5-minute counts on a live stream, one folder per batch.

    Early panes fire once per micro-batch: every ``early_delay``, unless ``trigger`` says otherwise.
    """
    panes = labelled_panes_stream(user_events_timed(events), "user_id", "event_time", PANE_WINDOW, PANE_LATENESS)
    cadence = {"processingTime": f"{early_delay // timedelta(milliseconds=1)} milliseconds"}
    return runner.start(panes, checkpoint, foreach_batch=runner.batch_writer(output), trigger=trigger or cadence)


@job
def stream_labelled_panes_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_labelled_panes(read_table(spark, root, "user_events", ["user_id", "timestamp_millis", "ingest_time"]))


# --- streaming queries: windowed aggregations ----------------------------------------------------


def words_per_minute_stream(messages: DataFrame, size: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Streaming word counts per window, finalised once the watermark passes the window end."""
    words = word_rows(topic_values(messages, "words").withWatermark("timestamp", "0 seconds"))
    counted = words.groupBy(window_column("timestamp", size).alias("w"), "word").count()
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def start_words_per_minute(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """'word: count' lines in one file set per window, each window written once when it closes."""
    counts = words_per_minute_stream(messages)
    lines = counts.select(F.date_format("window_start", "yyyy-MM-dd'T'HH-mm-ss").alias("window_start"),
                          key_value_line("word", "count").alias("value"))
    return runner.start(lines, checkpoint, output_mode="append", fmt="text", path=output,
                        partition_by=["window_start"], trigger=trigger)


def triggered_word_count_stream(messages: DataFrame, size: timedelta = timedelta(minutes=5),
                                lateness: timedelta = timedelta(minutes=5)) -> DataFrame:
    words = word_rows(topic_values(messages, "words").withWatermark("timestamp", f"{int(lateness.total_seconds())} seconds"))
    counted = words.groupBy(window_column("timestamp", size).alias("w"), "word").count()
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def start_triggered_word_count(messages: DataFrame, output: str, checkpoint: str,
                               early: str = "60 seconds", trigger: dict | None = None,
                               lines_output: str | None = None) -> StreamingQuery:
    """Accumulating totals in update mode: early totals every ``early``, corrected on late rows.

    Each batch's updated totals go to ``<output>/batch=<id>`` with their
    'word=count' line; readers keep the latest update per window and word.
    ``lines_output`` receives the lines as text, one folder per window.
    """
    updates = triggered_word_count_stream(messages).withColumn("line", key_value_line("word", "count", "="))
    writer = runner.updates_and_lines_writer(
        output, lines_output, lambda batch, path: write_windowed_text(batch, "line", path, mode="overwrite"))
    return runner.start(updates, checkpoint, output_mode="update", foreach_batch=writer,
                        trigger=trigger or {"processingTime": early})


def token_count_stream(messages: DataFrame) -> DataFrame:
    tokens = token_rows(topic_values(messages, "tokens").withWatermark("timestamp", "60 seconds"))
    counted = tokens.groupBy(window_column("timestamp", TOKEN_WINDOW).alias("w"), "token").count()
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "token", "count",
                          key_value_line("token", "count", "=").alias("line"))


def start_token_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish updated 'token=count' values without a key (envelope rows), one folder per batch."""
    envelope = token_count_stream(messages).select("window_start", "token", utf8_bytes("line").alias("value"))
    return runner.start(envelope, checkpoint, output_mode="update", foreach_batch=runner.batch_writer(output), trigger=trigger)


def user_totals_stream(events: DataFrame, size: timedelta = TOTALS_WINDOW, lateness: timedelta = TOTALS_LATENESS) -> DataFrame:
    timed = user_events_timed(events).withWatermark("event_time", f"{int(lateness.total_seconds())} seconds")
    return user_totals(timed, size)


def start_user_totals(events: DataFrame, output: str, checkpoint: str, early: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Per-user totals per minute: early results every ``early``, late corrections, accumulating."""
    return runner.start(user_totals_stream(events), checkpoint, output_mode="update",
                        foreach_batch=runner.batch_writer(output), trigger=trigger or {"processingTime": early})


def user_window_counts_stream(events: DataFrame) -> DataFrame:
    timed = user_events_timed(events).withWatermark("event_time", "300 seconds")
    return windowed_counts(timed, "user_id", "event_time", USER_WINDOW, name="event_count")


def start_user_window_counts(events: DataFrame, output: str, checkpoint: str, early: str = "60 seconds", trigger: dict | None = None) -> StreamingQuery:
    return runner.start(user_window_counts_stream(events), checkpoint, output_mode="update",
                        foreach_batch=runner.batch_writer(output), trigger=trigger or {"processingTime": early})


def click_sessions_stream(clicks: DataFrame, gap: timedelta = window_jobs.SESSION_GAP) -> DataFrame:
    """Session summaries emitted once each session closes (append mode).

    The session window is one microsecond shorter than the gap, so rows
    exactly one gap apart fall into different sessions; the watermark delay
    of one microsecond makes Spark drop a row exactly when event time + gap
    is at or below the greatest event time seen before, and close a session
    exactly when a row one gap later has been seen.
    """
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).withWatermark("event_time", "1 microsecond")
    window = F.session_window("event_time", f"{int(gap.total_seconds() * 1_000_000) - 1} microseconds")
    summary = rows.groupBy("user_id", window.alias("s")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.sort_array(F.collect_list(F.struct("event_time", "url"))).alias("__clicks"),
    )
    return summary.select("user_id", "event_count", "session_start", "session_end",
                          F.transform("__clicks", lambda c: c["url"]).alias("urls"))


def start_click_sessions(clicks: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One summary row per closed session; writes parquet and the summary text line."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{output}/sessions/batch={batch_id}")
            window_jobs.session_summary_lines(batch).write.mode("overwrite").text(f"{output}/lines/batch={batch_id}")
        finally:
            batch.unpersist()

    return runner.start(click_sessions_stream(clicks), checkpoint, output_mode="append", foreach_batch=write, trigger=trigger)


def inactivity_stream(events: DataFrame, gap: timedelta = window_jobs.INACTIVITY_GAP) -> DataFrame:
    """Per-user bursts emitted once ten quiet minutes of event time have passed; state is then dropped."""
    rows = user_events_timed(events.where(F.col("user_id").isNotNull())).withWatermark("event_time", "1 microsecond")
    window = F.session_window("event_time", f"{int(gap.total_seconds() * 1_000_000) - 1} microseconds")
    return rows.groupBy("user_id", window.alias("s")).agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("event_count"),
    ).select("user_id", "first_event", "last_event", "event_count")


def start_inactivity_counts(events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One row per burst once ten quiet minutes have passed, one folder per batch."""
    return runner.start(inactivity_stream(events), checkpoint, output_mode="append",
                        foreach_batch=runner.batch_writer(output), trigger=trigger)


def _user_windows(us: Column) -> list[Column]:
    """The windows of an event at ``us``: kind, start and end in microseconds; a session reaches a gap ahead and has no fixed start."""
    size, slide_size, every, gap = (d // timedelta(microseconds=1) for d in (
        window_jobs.TUMBLING, window_jobs.SLIDING_SIZE, window_jobs.SLIDING_EVERY, window_jobs.SESSION_GAP))

    def window(kind: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))

    slide = us - F.pmod(us, F.lit(every))
    return [window("tumbling", us - F.pmod(us, F.lit(size)), us - F.pmod(us, F.lit(size)) + size),
            *(window("sliding", slide - k * every, slide - k * every + slide_size) for k in range(slide_size // every)),
            window("session", F.lit(None), us + gap)]


def user_window_fan_out_stream(events: DataFrame) -> DataFrame:
    """Tumbling, sliding and session counts per user from one read and one state.

    Every event is put into its four windows. A session window reaches from
    the event to a gap after it, and those that meet are merged; a fixed
    window is one that reaches to its end, so that all of its events meet.
    Event times are whole milliseconds, and windows end a microsecond early,
    which leaves windows that only touch apart.
    """
    timed = user_events_timed(events).withWatermark("event_time", "1 microsecond")
    placed = timed.select("user_id", "event_time", F.explode(F.array(*_user_windows(F.unix_micros("event_time")))).alias("w"))
    reach = F.concat((F.col("w.end") - F.unix_micros("event_time") - 1).cast("string"), F.lit(" microseconds"))
    merged = placed.groupBy("user_id", F.col("w.kind").alias("window_kind"), F.col("w.start").alias("start"), F.session_window("event_time", reach).alias("s")).agg(
        F.min("event_time").alias("first"), F.max("w.end").alias("end"), F.count(F.lit(1)).alias("event_count"))
    return merged.select("window_kind", "user_id", F.coalesce(F.timestamp_micros("start"), "first").alias("window_start"),
                         F.timestamp_micros("end").alias("window_end"), "event_count")


def start_user_window_counts_fan_out(events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each kind of count in its own folder ``window_kind=<kind>``, every window once, when it closes."""
    return runner.start(user_window_fan_out_stream(events), checkpoint, path=output, partition_by=["window_kind"], trigger=trigger)


def stream_user_window_fan_out(events: DataFrame) -> DataFrame:
    """The counts that the live fan-out ends with, over stored events in order of arrival.

    An event counts in each of its windows that was still open when it
    arrived. All events of a fixed window are nearer to each other than a
    session's gap, so the windows are summed up as sessions of their own.
    """
    rows = kept_for_sessions(user_events_timed(events), "ingest_time", "event_time", window_jobs.SESSION_GAP, together="arrived")
    # Fixed windows start and end with these steps, so events and watermarks of one step are alike to them.
    step = window_jobs.SLIDING_EVERY // timedelta(microseconds=1)
    placed = rows.withColumns({name: F.unix_micros(c) - F.pmod(F.unix_micros(c), F.lit(step)) for name, c in (("at", "event_time"), ("passed", "watermark"))})
    closed = [F.coalesce(w["start"].isNotNull() & (w["end"] <= F.col("passed")), F.lit(False)) for w in _user_windows(F.col("at"))]
    still_open = F.array(*(F.when(~c, F.struct(w["kind"].alias("kind"), w["start"].alias("start"))) for c, w in zip(closed, _user_windows(F.col("at")))))
    counted = session_summaries(placed, "user_id", "event_time", window_jobs.SESSION_GAP, watermark="watermark", together="arrived",
                                each=still_open, by=["at", "passed"])
    length = F.when(F.col("kind") == "tumbling", F.lit(window_jobs.TUMBLING)).when(F.col("kind") == "sliding", F.lit(window_jobs.SLIDING_SIZE))
    start = F.timestamp_micros("start")
    return counted.select(F.col("kind").alias("window_kind"), "user_id", F.coalesce(start, "session_start").alias("window_start"),
                          F.coalesce(start + length, F.col("session_last") + F.lit(window_jobs.SESSION_GAP)).alias("window_end"), "event_count")


@job
def stream_user_window_fan_out_query(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling, sliding and session counts per user that one stream of events keeps from one read."""
    return stream_user_window_fan_out(read_table(spark, root, "user_events", ["user_id", "timestamp_millis", "ingest_time"]))


def sensor_alert_counts_stream(messages: DataFrame, lateness: timedelta = timedelta(0)) -> DataFrame:
    """Alerts per sensor and five-minute window of message time, each window final once it closes."""
    # Alerts are counted conditionally over every temperature message, and windows without one are dropped
    # after aggregating: a filter before it would be moved below the watermark, which would then only follow
    # alerts and leave windows open through quiet periods.
    timed = messages.withWatermark("publish_time", f"{int(lateness.total_seconds() * 1_000_000)} microseconds")
    parsed = record_jobs.parse_temperatures(record_jobs.temperature_messages(timed))
    alert = F.col("good") & record_jobs.is_alert(F.col("temperature"))
    counted = windowed_aggregate(parsed, "sensor_id", "publish_time", timedelta(minutes=5),
                                 [F.count_if(alert).alias("alerts")])
    return counted.where(F.col("alerts") > 0)


def start_sensor_alert_counts(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                              lateness: timedelta = timedelta(0)) -> StreamingQuery:
    """Closed windows' alert counts per sensor, appended as parquet; a window closes ``lateness`` after its end."""
    return runner.start(sensor_alert_counts_stream(messages, lateness), checkpoint, output_mode="append", fmt="parquet",
                        path=output, trigger=trigger)


def sensor_mean_stream(messages: DataFrame, size: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Mean reading per window of message time; every reading message moves the watermark."""
    timed = messages.withWatermark("publish_time", "0 seconds").where(F.col("topic") == "sensor-readings")
    reading = number_from_text(utf8_text("data"), finite=True)
    counted = windowed_aggregate(timed.select("publish_time", reading.alias("reading")), [], "publish_time", size,
                                 [F.count("reading").alias("readings"), F.avg("reading").alias("mean_reading")])
    return counted.where(F.col("readings") > 0)


def start_sensor_mean(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One text line per closed 5-minute window, plus the rows as parquet."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{output}/windows/batch={batch_id}")
            batch.select(F.format_string("%s: %d readings, mean %s", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
                                         "readings", "mean_reading").alias("value")) \
                .write.mode("overwrite").text(f"{output}/lines/batch={batch_id}")
        finally:
            batch.unpersist()

    return runner.start(sensor_mean_stream(messages), checkpoint, output_mode="append", foreach_batch=write, trigger=trigger)


def message_rate_stream(messages: DataFrame, size: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Valid messages per window of message time; every message moves the watermark."""
    timed = messages.withWatermark("publish_time", "0 seconds").select("publish_time", is_utf8("data").alias("valid"))
    counted = windowed_aggregate(timed, [], "publish_time", size, [F.count_if("valid").alias("message_count")])
    return counted.where(F.col("message_count") > 0).withColumn(
        "label", window_count_label("window_start", "message_count"))


def start_message_rate(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each closed window's label as UTF-8 bytes (envelope rows) and keep the counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{output}/windows/batch={batch_id}")
            batch.select(utf8_bytes("label").alias("value")).write.mode("overwrite").parquet(f"{output}/topic/batch={batch_id}")
        finally:
            batch.unpersist()

    return runner.start(message_rate_stream(messages), checkpoint, output_mode="append", foreach_batch=write, trigger=trigger)


# --- sensor readings and message rate (nothing is late: event time is publish time) ----------


def sensor_readings(messages: DataFrame) -> DataFrame:
    """Finite readings of the 'sensor-readings' topic; anything else is set aside."""
    rows = messages.where(F.col("topic") == "sensor-readings")
    return rows.select("publish_time", number_from_text(utf8_text("data"), finite=True).alias("reading")).where(
        F.col("reading").isNotNull()
    )


def stream_sensor_mean(messages: DataFrame) -> DataFrame:
    """Mean reading per 5-minute window of message time over all sensors."""
    return windowed_aggregate(sensor_readings(messages), [], "publish_time", timedelta(minutes=5),
                              [F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_reading")])


@job
def stream_sensor_mean_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_sensor_mean(read_table(spark, root, "sensor_messages", ["topic", "data", "publish_time"]))


def stream_message_rate(messages: DataFrame) -> DataFrame:
    """Messages per 1-minute window of message time with a 'Window starting ...' label."""
    valid = messages.where(is_utf8("data")).select("publish_time")
    counted = windowed_aggregate(valid, [], "publish_time", timedelta(minutes=1), [F.count(F.lit(1)).alias("message_count")])
    return counted.withColumn("label", window_count_label("window_start", "message_count"))


@job
def stream_message_rate_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_message_rate(read_table(spark, root, "sensor_messages", ["data", "publish_time"]))


# --- stateless streams, run as real streaming queries over the table -----------------------------


def _stream_run(spark: SparkSession, name: str):
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def start_temperature_alerts(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Alerts (route ``alerts``) and bad readings with their raw bytes (route ``bad``), from one pass per batch."""
    parsed = record_jobs.parse_temperatures(record_jobs.temperature_messages(messages), keep=("message_id",))
    alert = F.col("good") & record_jobs.is_alert(F.col("temperature"))
    route = F.when(~F.col("good"), "bad").when(alert, "alerts")
    routed = parsed.select("message_id", F.when(alert, F.col("line")).alias("line"), F.when(~F.col("good"), F.col("data")).alias("data"), route.alias("route"))
    return runner.start(routed, checkpoint, foreach_batch=runner.routed_writer(output, "route"), trigger=trigger)


def start_alert_lines(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every reading above 75 to text files, as the line that it came as."""
    parsed = record_jobs.parse_temperatures(record_jobs.temperature_messages(messages), keep=("message_id",))
    alerts = parsed.where(F.col("good") & record_jobs.is_alert(F.col("temperature")))
    return runner.start(alerts.select("line"), checkpoint, fmt="text", path=output, trigger=trigger)


@job
def stream_temperature_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings above 75 as raw lines on a stream; bad readings set aside."""
    out, ckpt = _stream_run(spark, "temperature-alerts")
    source = runner.table_stream(spark, root, "sensor_messages", ["message_id", "topic", "data"])
    started = [start_temperature_alerts(source, out, ckpt, trigger={"availableNow": True}),
               start_alert_lines(source, f"{out}-lines", f"{ckpt}-lines", trigger={"availableNow": True})]
    for query in started:
        query.awaitTermination()
    return runner.read_routes(spark, out).where("route = 'alerts'").select("message_id", "line")


def relay_rows(messages: DataFrame) -> DataFrame:
    rows = messages.where((F.col("topic") == "relay-in") & F.col("value").isNotNull())
    return rows.select("partition", "offset", "value", is_utf8("value").alias("valid"),
                       utf8_bytes(upper_text(utf8_text("value"))).alias("upper"))


def start_uppercase_relay(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upper-cased values (route ``relayed``) and undecodable ones as they came (route ``quarantine``), from one pass per batch."""
    routed = relay_rows(messages).select("partition", "offset", F.when(F.col("valid"), F.col("upper")).otherwise(F.col("value")).alias("value"),
                                         F.when(F.col("valid"), "relayed").otherwise("quarantine").alias("route"))
    return runner.start(routed, checkpoint, foreach_batch=runner.routed_writer(output, "route"), trigger=trigger)


@job
def stream_uppercase_relay_query(spark: SparkSession, root: str) -> DataFrame:
    """Relay of a topic's text values, upper-cased, as UTF-8 bytes; undecodable records set aside."""
    out, ckpt = _stream_run(spark, "uppercase-relay")
    source = runner.table_stream(spark, root, "broker_messages", ["topic", "partition", "offset", "value"])
    start_uppercase_relay(source, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return runner.read_routes(spark, out).where("route = 'relayed'").select("partition", "offset", "value")


def decoded_payloads(messages: DataFrame) -> DataFrame:
    valid = F.coalesce(is_utf8("value"), F.lit(True))
    return messages.select("topic", "partition", "offset", utf8_text("value").alias("text"), valid.alias("valid"), "value")


def start_payload_decode(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decoded messages (route ``decoded``) and, with their raw bytes, undecodable ones (route ``quarantine``)."""
    routed = decoded_payloads(messages).withColumn("value", F.when(~F.col("valid"), F.col("value"))).withColumn(
        "route", F.when(F.col("valid"), "decoded").otherwise("quarantine"))
    return runner.start(routed, checkpoint, foreach_batch=runner.routed_writer(output, "route"), trigger=trigger)


@job
def stream_payload_decode_query(spark: SparkSession, root: str) -> DataFrame:
    """Message values decoded as UTF-8 on a stream; undecodable records quarantined."""
    out, ckpt = _stream_run(spark, "payload-decode")
    source = runner.table_stream(spark, root, "broker_messages", ["topic", "partition", "offset", "value"])
    start_payload_decode(source, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return runner.read_routes(spark, out).select("topic", "partition", "offset", "text", "valid")


def start_dead_letters(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Good records and dead letters by ``route``, and each batch's count of malformed ones, from one pass per batch."""
    counters = {"malformed_json_count": counter(F.col("route") == "dead")}
    return runner.start(record_jobs.json_dead_letters(records), checkpoint, trigger=trigger,
                        foreach_batch=runner.routed_writer(output, "route", counters))


def malformed_count(spark: SparkSession, output: str) -> DataFrame:
    """Running malformed count: the per-batch counts summed."""
    return final_totals(spark, f"{output}/counters", ["malformed_json_count"])


@job
def stream_dead_letters_query(spark: SparkSession, root: str) -> DataFrame:
    """JSON records parsed on a stream: good records and raw dead letters from one pass per batch."""
    out, ckpt = _stream_run(spark, "dead-letters")
    source = runner.table_stream(spark, root, "raw_records", ["line_id", "body"])
    start_dead_letters(source, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return runner.read_routes(spark, out).select("line_id", "route", "id", "payload", "raw")


def start_order_enrich(orders: DataFrame, lookup: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Stream-static lookup; ``lookup`` should be materialised once (see ``records.stored_lookup``)."""
    enriched = record_jobs.order_category_enrich(orders, None, lookup=lookup)
    return runner.start(enriched, checkpoint, foreach_batch=runner.batch_writer(output), trigger=trigger)


@job
def stream_order_enrich_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders enriched on a stream from a product lookup built once from the feed."""
    out, ckpt = _stream_run(spark, "order-enrich")
    lookup = record_jobs.stored_lookup(read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]))
    source = runner.table_stream(spark, root, "shop_orders", ["order_id", "product_id", "user_id", "amount"])
    start_order_enrich(source, lookup, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return runner.read_batches(spark, out).select("order_id", "product_id", "user_id", "amount", "product_category")


def start_order_counters(orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Orders passed through unchanged, and each batch's counters, from one pass per batch."""
    return runner.start(orders, checkpoint, trigger=trigger,
                        foreach_batch=runner.routed_writer(output, counters=record_jobs.order_counter_columns()))


def running_totals(spark: SparkSession, counters_path: str, columns: list[str]) -> DataFrame:
    """The per-batch counters merged into running totals, one row per batch in order."""
    from pyspark.sql import Window

    rows = runner.read_batches(spark, counters_path)
    upto = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("batch", *[F.sum(c).over(upto).cast("bigint").alias(c) for c in columns])


def final_totals(spark: SparkSession, counters_path: str, columns: list[str]) -> DataFrame:
    rows = runner.read_batches(spark, counters_path)
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


@job
def stream_order_counters_query(spark: SparkSession, root: str) -> DataFrame:
    """Order counters merged over the micro-batches of an order stream."""
    out, ckpt = _stream_run(spark, "order-counters")
    source = runner.table_stream(spark, root, "shop_orders")
    start_order_counters(source, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return final_totals(spark, f"{out}/counters", ["orders_processed", "large_orders"])


def start_log_error_count(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-batch error-line counts; each new file is picked up once by the file source."""
    return runner.start(lines, checkpoint, trigger=trigger, foreach_batch=runner.batch_writer(
        output, transform=text_jobs.log_error_count))


@job
def stream_log_error_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Error lines counted per batch of arriving log files, summed into a running total."""
    out, ckpt = _stream_run(spark, "log-error-count")
    source = runner.table_stream(spark, root, "log_lines", ["line"])
    start_log_error_count(source, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return final_totals(spark, out, ["error_lines"])


def start_word_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     lines_output: str | None = None) -> StreamingQuery:
    """The batch word-count transform on a stream: updated counts per batch, latest wins.

    ``lines_output`` receives the updated counts as 'word: count' text lines.
    """
    writer = runner.updates_and_lines_writer(
        output, lines_output, lambda batch, path: write_text_lines(text_jobs.word_count_lines(batch), "value", path))
    return runner.start(word_count_batch(messages), checkpoint, output_mode="update", foreach_batch=writer, trigger=trigger)


def word_count_batch(messages: DataFrame) -> DataFrame:
    words = topic_values(messages, "words").select(utf8_text("value").alias("line")).where(F.col("line").isNotNull())
    return text_jobs.word_count(words)


@job
def word_count_batch_stream_parity_query(spark: SparkSession, root: str) -> DataFrame:
    """The batch word-count transform run on a stream of the 'words' topic; final counts."""
    out, ckpt = _stream_run(spark, "word-count-stream")
    source = runner.table_stream(spark, root, "broker_messages", ["topic", "value"])
    start_word_count(source, out, ckpt, {"availableNow": True}, lines_output=f"{out}-lines").awaitTermination()
    return runner.latest_updates(spark, out, ["word"]).select("word", "count")


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_EPOCH = DUCK_EPOCH


def _duck_watermarked(source: str, arrival: str, event: str) -> str:
    """Rows of ``source`` with the greatest event time among strictly earlier arrivals."""
    return f"""
WITH src AS ({source}),
     g AS (SELECT {arrival} AS __a, max({event}) AS __gmax FROM src GROUP BY 1),
     w AS (SELECT __a, max(__gmax) OVER (ORDER BY __a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM g)
SELECT src.*, w.watermark FROM src JOIN w ON src.{arrival} = w.__a
"""


def _duck_bucket(ts: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {ts}, {_EPOCH})"


def _duck_counted_windowed(source: str, arrival: str, event: str, size: int, lateness: int) -> str:
    return f"""
SELECT * FROM ({_duck_watermarked(source, arrival, event)})
WHERE watermark IS NULL OR {_duck_bucket(event, size)} + INTERVAL {size + lateness} SECOND > watermark
"""


_USER_EVENTS_TIMED = (
    "SELECT event_id, user_id, type, value, timestamp_millis, make_timestamptz(timestamp_millis * 1000) AS event_time, "
    "ingest_time FROM user_events"
)

LATE_ROW_AUDIT_SQL = f"""
SELECT event_id, user_id, event_time, ingest_time, {_duck_bucket("event_time", 300)} AS window_start, watermark
FROM ({_duck_watermarked(_USER_EVENTS_TIMED, "ingest_time", "event_time")})
WHERE {_duck_bucket("event_time", 300)} + INTERVAL 600 SECOND <= watermark
"""

STREAM_USER_WINDOW_COUNTS_SQL = f"""
SELECT user_id, {_duck_bucket("event_time", 300)} AS window_start, {_duck_bucket("event_time", 300)} + INTERVAL 300 SECOND AS window_end,
       count(*) AS event_count
FROM ({_duck_counted_windowed(_USER_EVENTS_TIMED, "ingest_time", "event_time", 300, 300)}) GROUP BY 1, 2, 3
"""

STREAM_USER_TOTALS_SQL = f"""
SELECT user_id, {_duck_bucket("event_time", 60)} AS window_start, {_duck_bucket("event_time", 60)} + INTERVAL 60 SECOND AS window_end,
       count(*) AS events, coalesce(sum(value), 0) AS total
FROM ({_duck_counted_windowed(_USER_EVENTS_TIMED, "ingest_time", "event_time", 60, 60)}) GROUP BY 1, 2, 3
"""

_DUCK_WS = DUCK_WHITE_SPACE_RUN


def _duck_topic(topic: str) -> str:
    return f"""SELECT "timestamp" AS ts, append_time, value FROM broker_messages WHERE topic = '{topic}' AND value IS NOT NULL"""


STREAM_TOKEN_COUNT_SQL = f"""
WITH c AS ({_duck_counted_windowed(_duck_topic("tokens"), "append_time", "ts", 300, 60)}),
     t AS (SELECT ts, unnest(string_split(try(decode(value)), ',')) AS token FROM c WHERE try(decode(value)) IS NOT NULL)
SELECT {_duck_bucket("ts", 300)} AS window_start, {_duck_bucket("ts", 300)} + INTERVAL 300 SECOND AS window_end, token,
       count(*) AS count, token || '=' || CAST(count(*) AS VARCHAR) AS line
FROM t WHERE token <> '' GROUP BY 1, 2, 3
"""


def _duck_windowed_words(size: int, lateness: int) -> str:
    return f"""
WITH c AS ({_duck_counted_windowed(_duck_topic("words"), "append_time", "ts", size, lateness)}),
     w AS (SELECT ts, unnest(regexp_split_to_array(try(decode(value)), '{_DUCK_WS}')) AS word FROM c
           WHERE try(decode(value)) IS NOT NULL)
SELECT {_duck_bucket("ts", size)} AS window_start, {_duck_bucket("ts", size)} + INTERVAL {size} SECOND AS window_end, word,
       count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2, 3
"""


STREAM_TRIGGERED_WORD_COUNT_SQL = _duck_windowed_words(300, 300)
STREAM_WORD_COUNT_PER_MINUTE_SQL = _duck_windowed_words(60, 0)


def _duck_closing_sessions(source: str, key: str, ts: str, gap: int) -> str:
    """Rows of ``source`` (with their watermark) numbered by session. A row links to the rows of its key less than
    the gap before both its time and its watermark; a session starts where no row from there on links back."""
    return f"""
WITH s AS (SELECT *, greatest({ts}, coalesce(watermark, {ts})) AS linked_from FROM ({source})
           WHERE watermark IS NULL OR {ts} + INTERVAL {gap} SECOND > watermark),
     l AS (SELECT *, lag({ts}) OVER (PARTITION BY {key} ORDER BY {ts}, linked_from) AS prev,
                  min(linked_from) OVER (PARTITION BY {key} ORDER BY {ts}, linked_from
                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nearest FROM s),
     f AS (SELECT *, CASE WHEN prev IS NULL OR nearest - prev >= INTERVAL {gap} SECOND THEN 1 ELSE 0 END AS is_start FROM l)
SELECT *, sum(is_start) OVER (PARTITION BY {key} ORDER BY {ts}, linked_from, is_start DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
FROM f
"""


_ARRIVED_CLICKS = _duck_watermarked(
    "SELECT user_id, url, event_time, ingest_time FROM clickstream WHERE user_id IS NOT NULL AND event_time IS NOT NULL",
    "ingest_time", "event_time")

STREAM_CLICK_SESSIONS_SQL = f"""
SELECT user_id, count(*) AS event_count, min(event_time) AS session_start, max(event_time) AS session_end,
       list(url ORDER BY event_time, url) AS urls
FROM ({_duck_closing_sessions(_ARRIVED_CLICKS, "user_id", "event_time", 1800)}) GROUP BY user_id, sid
"""

_ARRIVED_USER_EVENTS = _duck_watermarked(_USER_EVENTS_TIMED + " WHERE user_id IS NOT NULL", "ingest_time", "event_time")

STREAM_INACTIVITY_COUNTS_SQL = f"""
SELECT user_id, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS event_count
FROM ({_duck_closing_sessions(_ARRIVED_USER_EVENTS, "user_id", "event_time", 600)}) GROUP BY user_id, sid
"""

_WATERMARKED_EVENTS = _duck_watermarked(_USER_EVENTS_TIMED, "ingest_time", "event_time")

STREAM_USER_WINDOW_FAN_OUT_SQL = f"""
WITH e AS MATERIALIZED ({_WATERMARKED_EVENTS}),
     w AS (SELECT 'tumbling' AS window_kind, user_id, watermark, {_duck_bucket("event_time", 300)} AS s, INTERVAL 300 SECOND AS size FROM e
           UNION ALL SELECT 'sliding', user_id, watermark, {_duck_bucket("event_time", 300)} - k * INTERVAL 300 SECOND, INTERVAL 600 SECOND FROM e, range(2) r(k))
SELECT window_kind, user_id, s AS window_start, s + size AS window_end, count(*) AS event_count
FROM w WHERE watermark IS NULL OR s + size > watermark GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'session', user_id, min(event_time), max(event_time) + INTERVAL 1800 SECOND, count(*)
FROM ({_duck_closing_sessions("SELECT * FROM e", "user_id", "event_time", 1800)}) GROUP BY user_id, sid
"""

_DUCK_FINITE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DUCK_WS1 = DUCK_WHITE_SPACE

STREAM_SENSOR_MEAN_SQL = f"""
WITH r AS (
  SELECT publish_time, regexp_replace(try(decode(data)), '^{_DUCK_WS1}+|{_DUCK_WS1}+$', '', 'g') AS s
  FROM sensor_messages WHERE topic = 'sensor-readings'
), g AS (SELECT publish_time, TRY_CAST(s AS DOUBLE) AS reading FROM r WHERE regexp_full_match(s, '{_DUCK_FINITE}'))
SELECT {_duck_bucket("publish_time", 300)} AS window_start, {_duck_bucket("publish_time", 300)} + INTERVAL 300 SECOND AS window_end,
       count(*) AS readings, CAST(sum(CAST(reading AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS mean_reading
FROM g GROUP BY 1, 2
"""

STREAM_MESSAGE_RATE_SQL = f"""
SELECT {_duck_bucket("publish_time", 60)} AS window_start, {_duck_bucket("publish_time", 60)} + INTERVAL 60 SECOND AS window_end,
       count(*) AS message_count,
       'Window starting ' || strftime({_duck_bucket("publish_time", 60)}, '%Y-%m-%d %H:%M:%S') || ': count = ' || CAST(count(*) AS VARCHAR) AS label
FROM sensor_messages WHERE try(decode(data)) IS NOT NULL GROUP BY 1, 2
"""

STREAM_RUNNING_COUNT_SQL = """
SELECT event_id, user_id, timestamp_millis, ingest_time,
       row_number() OVER (PARTITION BY user_id ORDER BY ingest_time, timestamp_millis, event_id) AS running_count
FROM user_events
"""

STREAM_UPPERCASE_RELAY_SQL = """
SELECT partition, "offset", encode(upper(replace(try(decode(value)), 'ß', 'SS'))) AS value
FROM broker_messages WHERE topic = 'relay-in' AND value IS NOT NULL AND try(decode(value)) IS NOT NULL
"""

STREAM_PAYLOAD_DECODE_SQL = """
SELECT topic, partition, "offset", try(decode(value)) AS text, value IS NULL OR try(decode(value)) IS NOT NULL AS valid
FROM broker_messages
"""

WORD_COUNT_BATCH_STREAM_PARITY_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(try(decode(value)), '{_DUCK_WS}')) AS word FROM broker_messages
      WHERE topic = 'words' AND value IS NOT NULL AND try(decode(value)) IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
