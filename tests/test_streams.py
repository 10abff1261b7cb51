"""Streaming jobs over file streams built in the test: one file per arrival group,
restarts from the checkpoint, and agreement with the replayed results."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riverbed.plans import record_streams, records, streams
from riverbed.plans import windows as window_jobs
from riverbed.sources.arrivals import arrivals_stream, run_to_end
from riverbed.streaming import runner
from riverbed.streaming.panes import labelled_panes
from riverbed.streaming.replay import arrival_watermark

UTC = timezone.utc
BASE = datetime(2026, 2, 14, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


def write_arrivals(spark, folder: str, groups: list[list[tuple]], schema: str, start: int = 0) -> None:
    """One parquet file per arrival group, with rising modification times."""
    for i, rows in enumerate(groups, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
        t = time.time() - 10_000 + i
        os.utime(path, (t, t))


def test_arrival_watermark_is_strictly_earlier_max(spark):
    rows = [(1, at(0), at(10)), (2, at(0), at(5)), (3, at(1), at(400)), (4, at(2), at(20)), (5, at(2), at(30))]
    df = spark.createDataFrame(rows, "id long, arrival timestamp, event_time timestamp")
    got = {r.id: r.watermark for r in arrival_watermark(df, "arrival", "event_time").collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == at(10).replace(tzinfo=None)
    assert got[4] == got[5] == at(400).replace(tzinfo=None)


def test_labelled_panes_late_data_scenario(spark):
    # 300 s windows, 300 s lateness, zero early delay, one row per arrival.
    rows = [("a", 10), ("z", 400), ("a", 20), ("z", 700), ("a", 30), ("a", 40)]
    df = spark.createDataFrame([(k, at(i), at(s)) for i, (k, s) in enumerate(rows)],
                               "user_id string, arrival timestamp, event_time timestamp")
    panes = labelled_panes(df, "user_id", "arrival", "event_time", timedelta(seconds=300), timedelta(seconds=300),
                           timedelta(0))
    a0 = [(r.pane_index, r.pane_timing, r.event_count) for r in
          panes.where("user_id = 'a'").orderBy("pane_index").collect()]
    assert a0 == [(0, "EARLY", 1), (1, "ON_TIME", 1), (2, "LATE", 2)]


def test_labelled_panes_early_cadence(spark):
    # Rows of one window arriving over 150 s with a 60 s early cadence, closed by a later row;
    # rows arriving in (T - 60 s, T] fire together at T.
    arrivals = [(10, 10), (20, 20), (70, 30), (130, 40), (200, 900)]
    df = spark.createDataFrame([("k", at(a), at(s)) for a, s in arrivals],
                               "user_id string, arrival timestamp, event_time timestamp")
    panes = labelled_panes(df, "user_id", "arrival", "event_time", timedelta(seconds=300), timedelta(seconds=300),
                           timedelta(seconds=60))
    got = [(r.pane_timing, r.event_count) for r in panes.where("window_start = '2026-02-14 00:00:00'")
           .orderBy("pane_index").collect()]
    assert got == [("EARLY", 2), ("EARLY", 3), ("EARLY", 4), ("ON_TIME", 4)]


def test_running_count_state_matches_replay_across_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "event_id long, user_id string, timestamp_millis long, ingest_time timestamp"
    groups = []
    n = 0
    for g in range(8):
        rows = []
        for j in range(3):
            n += 1
            rows.append((n, f"u{(g + j) % 3}", 1_000_000 - n * 1000 if j == 1 else n * 1000, at(g)))
        groups.append(rows)
    write_arrivals(spark, src, groups[:5], schema)
    stream = runner.folder_stream(spark, src, schema)
    streams.start_running_count(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    write_arrivals(spark, src, groups[5:], schema, start=5)
    stream = runner.folder_stream(spark, src, schema)
    streams.start_running_count(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in runner.read_routes(spark, out).select(*streams.RUNNING_COUNT_COLUMNS, "running_count").collect())
    table = spark.createDataFrame([r for g in groups for r in g], schema)
    want = sorted(tuple(r) for r in streams.stream_running_count(table).collect())
    assert got == want


def test_dead_letters_stream_exactly_once_across_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "line_id long, body string"
    # Made-up record bodies, valid and broken.
    bodies = ['{"id":"1","payload":"a"}', "oops", '{"id":"2"}', "", None, '{"id":3,"payload":{"x":1}}', "[1]"]
    groups = [[(i, b)] for i, b in enumerate(bodies)]
    write_arrivals(spark, src, groups[:3], schema)
    streams.start_dead_letters(runner.folder_stream(spark, src, schema), out, ckpt,
                               trigger={"availableNow": True}).awaitTermination()
    write_arrivals(spark, src, groups[3:], schema, start=3)
    streams.start_dead_letters(runner.folder_stream(spark, src, schema), out, ckpt,
                               trigger={"availableNow": True}).awaitTermination()
    cols = ["line_id", "route", "id", "payload", "raw"]
    got = runner.read_routes(spark, out).select(*cols)
    want = records.json_dead_letters(spark.createDataFrame([r for g in groups for r in g], schema))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert streams.malformed_count(spark, out).first()[0] == 4


def test_order_counters_stream_running_totals(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "order_id string, amount double"
    groups = [[("O1", 50.0), ("O2", 2500.0)], [("O3", None)], [("O4", 1000.0), ("O5", 1000.5)]]
    write_arrivals(spark, src, groups, schema)
    streams.start_order_counters(runner.folder_stream(spark, src, schema), out, ckpt,
                                 trigger={"availableNow": True}).awaitTermination()
    totals = [tuple(r)[1:] for r in streams.running_totals(spark, f"{out}/counters",
                                                            ["orders_processed", "large_orders"]).orderBy("batch").collect()]
    assert totals == [(2, 1), (3, 1), (5, 2)]
    assert runner.read_routes(spark, out).count() == 5


def test_click_sessions_stream_closes_sessions(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, url string, event_time timestamp"
    clicks = [("a", "/home", at(0)), ("a", "/x", at(60)), ("b", "/y", at(30)), ("a", "/z", at(1860)),
              ("b", "/w", at(1829.999999)), ("a", "/late", at(2000))]
    # The last group is a far-later row whose only job is to move the watermark past every session.
    closer = [("closer", "/end", at(100_000))]
    write_arrivals(spark, src, [[c] for c in clicks] + [closer], schema)
    stream = runner.folder_stream(spark, src, schema)
    streams.start_click_sessions(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = runner.read_batches(spark, f"{out}/sessions").where("user_id <> 'closer'").drop("batch")
    want = window_jobs.click_sessions(spark.createDataFrame(clicks, schema))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_word_count_stream_equals_batch(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary"
    msgs = [("words", bytearray(b"the cat the")), ("words", bytearray(b"\xff bad")), ("tokens", bytearray(b"a,b")),
            ("words", bytearray("straße the".encode())), ("words", None)]
    write_arrivals(spark, src, [[m] for m in msgs], schema)
    streams.start_word_count(runner.folder_stream(spark, src, schema), out, ckpt,
                             trigger={"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in runner.latest_updates(spark, out, ["word"]).select("word", "count").collect())
    want = sorted(tuple(r) for r in streams.word_count_batch(spark.createDataFrame(msgs, schema)).collect())
    assert got == want == [("cat", 1), ("straße", 1), ("the", 3)]


def test_words_per_minute_stream_writes_closed_windows(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary, timestamp timestamp"
    msgs = [("words", bytearray(b"a b"), at(1)), ("words", bytearray(b"a"), at(59)), ("words", bytearray(b"c"), at(61)),
            ("words", bytearray(b"end"), at(10_000))]
    write_arrivals(spark, src, [[m] for m in msgs], schema)
    streams.start_words_per_minute(runner.folder_stream(spark, src, schema), out, ckpt,
                                   trigger={"availableNow": True}).awaitTermination()
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["a: 2", "b: 1", "c: 1"]


def test_message_rate_and_sensor_mean_streams(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    schema = "message_id string, topic string, data binary, publish_time timestamp"
    msgs = [("1", "sensor-readings", bytearray(b"10"), at(1)), ("2", "sensor-readings", bytearray(b" 20\n"), at(2)),
            ("3", "sensor-readings", bytearray(b"NaN"), at(3)), ("4", "temperature", bytearray(b"\xff"), at(4)),
            ("5", "sensor-readings", bytearray(b"1"), at(100_000))]
    write_arrivals(spark, src, [[m] for m in msgs], schema)
    out = os.path.join(scratch, "rate")
    streams.start_message_rate(runner.folder_stream(spark, src, schema), out, os.path.join(scratch, "c1"),
                               trigger={"availableNow": True}).awaitTermination()
    rate = runner.read_batches(spark, f"{out}/windows").collect()
    assert [(r.message_count, r.label) for r in rate] == [(3, "Window starting 2026-02-14 00:00:00: count = 3")]
    out = os.path.join(scratch, "mean")
    streams.start_sensor_mean(runner.folder_stream(spark, src, schema), out, os.path.join(scratch, "c2"),
                              trigger={"availableNow": True}).awaitTermination()
    mean = runner.read_batches(spark, f"{out}/windows").collect()
    assert [(r.readings, r.mean_reading) for r in mean] == [(2, 15.0)]


def test_stateless_relays(spark):
    msgs = spark.createDataFrame(
        [("relay-in", 0, 1, bytearray("straße".encode())), ("relay-in", 0, 2, bytearray(b"\xc3")),
         ("relay-in", 0, 3, bytearray(b"")), ("relay-in", 0, 4, None), ("words", 1, 1, bytearray(b"x"))],
        "topic string, partition int, offset long, value binary")
    rows = {r.offset: (r.valid, bytes(r.upper) if r.upper is not None else None) for r in streams.relay_rows(msgs).collect()}
    assert rows == {1: (True, b"STRASSE"), 2: (False, None), 3: (True, b"")}
    decoded = {(r.topic, r.offset): (r.text, r.valid) for r in streams.decoded_payloads(msgs).collect()}
    assert decoded[("relay-in", 2)] == (None, False) and decoded[("relay-in", 4)] == (None, True)
    assert decoded[("relay-in", 3)] == ("", True)


def test_live_labelled_panes_late_data_scenario(spark, scratch):
    # One row per micro-batch: 300 s windows, 300 s lateness.
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long"
    base_ms = int(BASE.timestamp() * 1000)
    rows = [("a", 10), ("z", 400), ("a", 20), ("z", 700), ("a", 30), ("a", 40)]
    write_arrivals(spark, src, [[(k, base_ms + s * 1000)] for k, s in rows], schema)
    streams.start_labelled_panes(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = [(r.pane_index, r.pane_timing, r.event_count) for r in runner.read_batches(spark, out)
           .where(f"user_id = 'a' AND window_start = '{BASE.strftime('%Y-%m-%d %H:%M:%S')}'").orderBy("pane_index").collect()]
    assert got == [(0, "EARLY", 1), (1, "ON_TIME", 1), (2, "LATE", 2)]


def test_last_pane_equals_final_window_count(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "user_events.parquet"))
    panes = streams.stream_labelled_panes(events)
    last = panes.groupBy("user_id", "window_start").agg(
        F.max_by("event_count", "pane_index").alias("event_count"), F.count(F.lit(1)).alias("panes"),
        F.max("pane_index").alias("top"))
    assert last.where("top <> panes - 1").count() == 0
    final = streams.stream_user_window_counts(events).select("user_id", "window_start", "event_count")
    diff = last.select("user_id", "window_start", "event_count").exceptAll(final)
    assert diff.count() == 0 and final.exceptAll(last.select("user_id", "window_start", "event_count")).count() == 0
    timings = {r.pane_timing for r in panes.select("pane_timing").distinct().collect()}
    assert timings == {"EARLY", "ON_TIME", "LATE"}


def test_triggered_word_count_updates_and_drops(spark, scratch):
    # One message per micro-batch; 300 s windows with 300 s lateness.
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary, timestamp timestamp"
    msgs = [(b"a b", 10), (b"c", 400), (b"a", 20), (b"d", 1000), (b"e", 1001), (b"a", 30)]
    write_arrivals(spark, src, [[("words", bytearray(v), at(t))] for v, t in msgs], schema)
    streams.start_triggered_word_count(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True},
                                       lines_output=f"{out}-lines").awaitTermination()
    lines = {(r.batch, r.value) for r in spark.read.text(f"{out}-lines").collect()}
    assert {value for _, value in lines} == {"a=1", "b=1", "c=1", "a=2", "d=1", "e=1"}
    final = runner.latest_updates(spark, out, ["window_start", "word"])
    got = sorted((int((r.window_start - BASE.replace(tzinfo=None)).total_seconds()), r.word, r["count"], r.line)
                 for r in final.collect())
    assert got == [(0, "a", 2, "a=2"), (0, "b", 1, "b=1"), (300, "c", 1, "c=1"), (900, "d", 1, "d=1"), (900, "e", 1, "e=1")]
    updates = runner.read_batches(spark, out).where("word = 'a'").orderBy("batch").collect()
    assert [u["count"] for u in updates] == [1, 2]


def test_words_per_minute_restart_keeps_state(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary, timestamp timestamp"
    msgs = [("words", bytearray(b"a b"), at(1)), ("words", bytearray(b"a"), at(59)), ("words", bytearray(b"c"), at(61)),
            ("words", bytearray(b"a"), at(62)), ("words", bytearray(b"end"), at(10_000))]
    write_arrivals(spark, src, [[m] for m in msgs[:3]], schema)
    streams.start_words_per_minute(runner.folder_stream(spark, src, schema), out, ckpt,
                                   trigger={"availableNow": True}).awaitTermination()
    write_arrivals(spark, src, [[m] for m in msgs[3:]], schema, start=3)
    streams.start_words_per_minute(runner.folder_stream(spark, src, schema), out, ckpt,
                                   trigger={"availableNow": True}).awaitTermination()
    got = sorted((r.window_start, r.value) for r in spark.read.text(out).collect())
    assert got == [("2026-02-14T00-00-00", "a: 2"), ("2026-02-14T00-00-00", "b: 1"),
                   ("2026-02-14T00-01-00", "a: 1"), ("2026-02-14T00-01-00", "c: 1")]


def test_live_window_counts_equal_replay_with_fine_batches(spark, scratch):
    # Each arrival group is one micro-batch followed by an empty one, so Spark's
    # late-row watermark is the greatest event time of all earlier groups.
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, value long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    events = [("a", 10, 0), ("b", 30, 0), ("a", 200, 1), ("a", 900, 2), ("b", 100, 2), ("a", 250, 3),
              ("b", 1500, 4), ("a", 320, 5), ("a", 910, 5), ("b", 1000, 6), ("c", 2400, 7), ("a", 1600, 8),
              ("b", 1190, 9), ("a", 1210, 9)]
    groups = {}
    for user, sec, arrival in events:
        groups.setdefault(arrival, []).append((user, base_ms + sec * 1000, 1, at(10_000 + arrival)))
    files = []
    for arrival in sorted(groups):
        files += [groups[arrival], []]
    write_arrivals(spark, src, files, schema)
    streams.start_user_window_counts(runner.folder_stream(spark, src, schema), out, ckpt,
                                     trigger={"availableNow": True}).awaitTermination()
    live = runner.latest_updates(spark, out, ["user_id", "window_start"]).select("user_id", "window_start", "event_count")
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_user_window_counts(table).select("user_id", "window_start", "event_count")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, replay.collect()))
    assert replay.agg(F.sum("event_count")).first()[0] < len(events)


def test_live_click_sessions_equal_replay_with_fine_batches(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, url string, event_time timestamp, ingest_time timestamp"
    clicks = [("a", "/1", 0, 0), ("a", "/2", 600, 1), ("b", "/1", 100, 1), ("a", "/3", 4000, 2), ("a", "/late", 700, 3),
              ("b", "/2", 1899, 3), ("a", "/4", 5800, 4), ("b", "/3", 2000, 4), ("a", "/old", 1000, 5),
              ("a", "/5", 7600, 6), ("b", "/4", 3699, 6)]
    groups = {}
    for user, url, sec, arrival in clicks:
        groups.setdefault(arrival, []).append((user, url, at(sec), at(20_000 + arrival)))
    # The last group only moves the watermark far ahead so every session closes.
    groups[99] = [("closer", "/end", at(100_000), at(20_099))]
    files = []
    for arrival in sorted(groups):
        files += [groups[arrival], []]
    write_arrivals(spark, src, files, schema)
    streams.start_click_sessions(runner.folder_stream(spark, src, schema), out, ckpt,
                                 trigger={"availableNow": True}).awaitTermination()
    live = runner.read_batches(spark, f"{out}/sessions").where("user_id <> 'closer'").drop("batch")
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_click_sessions(table).where("user_id <> 'closer'")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, replay.collect()))
    assert replay.agg(F.sum("event_count")).first()[0] < len(clicks)


def test_live_panes_equal_replay_with_fine_batches(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    events = [("a", 10, 0), ("b", 30, 0), ("a", 200, 1), ("a", 290, 2), ("b", 350, 2), ("a", 250, 3),
              ("b", 700, 4), ("a", 120, 5), ("a", 910, 5), ("b", 20, 6), ("c", 1500, 7), ("a", 1250, 8),
              ("b", 1190, 9), ("a", 330, 9), ("c", 3000, 10)]
    groups = {}
    for user, sec, arrival in events:
        groups.setdefault(arrival, []).append((user, base_ms + sec * 1000, at(10_000 + arrival)))
    files = []
    for arrival in sorted(groups):
        files += [groups[arrival], []]
    write_arrivals(spark, src, files, schema)
    streams.start_labelled_panes(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    cols = ["user_id", "window_start", "pane_index", "pane_timing", "event_count"]
    live = runner.read_batches(spark, out).select(*cols)
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_labelled_panes(table, early_delay=timedelta(0)).select(*cols)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, replay.collect()))
    assert {r.pane_timing for r in replay.collect()} == {"EARLY", "ON_TIME", "LATE"}


def test_early_panes_every_minute_equal_the_replay(spark, scratch):
    # Micro-batches of one minute of arrival time, as a trigger of 60 s makes them.
    base_ms = int(BASE.timestamp() * 1000)
    events = [("a", 10, 0), ("a", 20, 30), ("a", 40, 70), ("z", 400, 130), ("a", 50, 190), ("z", 900, 250), ("a", 60, 310), ("z", 1300, 370), ("y", 1301, 430)]
    table = spark.createDataFrame([(k, base_ms + s * 1000, BASE + timedelta(seconds=arrived, microseconds=1)) for k, s, arrived in events],
                                  "user_id string, timestamp_millis long, ingest_time timestamp")
    pq.write_table(table.toArrow(), os.path.join(scratch, "user_events.parquet"))
    stored = arrivals_stream(spark, scratch, "user_events", ["user_id", "timestamp_millis"], "ingest_time", timedelta(seconds=60))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(streams.start_labelled_panes(stored, out, ckpt, early_delay=timedelta(0)))
    cols = ["user_id", "window_start", "pane_index", "pane_timing", "event_count"]
    live = sorted(map(tuple, runner.read_batches(spark, out).select(*cols).collect()))
    assert [r[2:] for r in live if r[0] == "a"] == [(0, "EARLY", 2), (1, "EARLY", 3), (2, "ON_TIME", 3), (3, "LATE", 4)]
    assert live == sorted(map(tuple, streams.stream_labelled_panes(table, early_delay=timedelta(seconds=60)).select(*cols).collect()))


def test_table_stream_reads_file_or_folder_tables(spark, scratch):
    spark.createDataFrame([(1,), (2,)], "x long").write.parquet(os.path.join(scratch, "t.parquet"))
    pq.write_table(spark.createDataFrame([(3,)], "x long").toArrow(), os.path.join(scratch, "u.parquet"))
    for name, want in (("t", [1, 2]), ("u", [3])):
        out, ckpt = os.path.join(scratch, f"out-{name}"), os.path.join(scratch, f"ckpt-{name}")
        runner.start(runner.table_stream(spark, scratch, name), ckpt, fmt="parquet", path=out,
                     trigger={"availableNow": True}).awaitTermination()
        assert sorted(r.x for r in spark.read.parquet(out).collect()) == want


def _fine_batches(groups: dict) -> list:
    files = []
    for arrival in sorted(groups):
        files += [groups[arrival], []]
    return files


def test_live_token_counts_equal_replay_with_fine_batches(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary, timestamp timestamp, append_time timestamp"
    msgs = [(b"a,b", 10, 0), (b"a,,b ", 20, 1), (b" x", 400, 2), (b"a", 250, 3), (b"b", 700, 4),
            (b"a", 280, 5), (b"c,c", 1000, 6), (b"a", 950, 7), (b"d", 1250, 8), (b"a", 100, 9)]
    groups = {}
    for value, sec, arrival in msgs:
        groups.setdefault(arrival, []).append(("tokens", bytearray(value), at(sec), at(30_000 + arrival)))
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_token_count(runner.folder_stream(spark, src, schema), out, ckpt,
                              trigger={"availableNow": True}).awaitTermination()
    live = runner.latest_updates(spark, out, ["window_start", "token"]).select(
        "window_start", "token", F.decode("value", "UTF-8").alias("line"))
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_token_count(table).select("window_start", "token", "line")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, replay.collect()))


def test_live_user_totals_equal_replay_with_fine_batches(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, value long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    events = [("a", 5, 3, 0), ("a", 50, None, 1), (None, 70, 4, 1), ("a", 130, 2, 2), ("a", 40, 9, 3),
              ("b", 200, 1, 4), ("a", 110, 5, 5), ("b", 100, 7, 6), ("a", 260, 4_000_000_000_000, 7)]
    groups = {}
    for user, sec, value, arrival in events:
        groups.setdefault(arrival, []).append((user, base_ms + sec * 1000, value, at(40_000 + arrival)))
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_user_totals(runner.folder_stream(spark, src, schema), out, ckpt,
                              trigger={"availableNow": True}).awaitTermination()
    cols = ["user_id", "window_start", "events", "total"]
    live = runner.latest_updates(spark, out, ["user_id", "window_start"]).select(*cols)
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_user_totals(table).select(*cols)
    assert sorted(map(tuple, live.collect()), key=repr) == sorted(map(tuple, replay.collect()), key=repr)
    assert replay.agg(F.sum("events")).first()[0] < len(events)


def test_live_inactivity_counts_equal_replay_with_fine_batches(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    events = [("a", 0, 0), ("a", 300, 1), ("b", 100, 1), ("a", 1500, 2), ("a", 400, 3), ("b", 699, 3),
              ("a", 2200, 4), ("b", 1300, 4), ("a", 1000, 5), (None, 5, 5), ("a", 2799, 6), ("b", 2000, 6)]
    groups = {}
    for user, sec, arrival in events:
        groups.setdefault(arrival, []).append((user, base_ms + sec * 1000, at(50_000 + arrival)))
    # The last group only moves the watermark far ahead so every burst closes.
    groups[99] = [("closer", base_ms + 100_000_000, at(50_099))]
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_inactivity_counts(runner.folder_stream(spark, src, schema), out, ckpt,
                                    trigger={"availableNow": True}).awaitTermination()
    live = runner.read_batches(spark, out).where("user_id <> 'closer'").drop("batch")
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = streams.stream_inactivity_counts(table).where("user_id <> 'closer'")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, replay.collect()))
    assert replay.agg(F.sum("event_count")).first()[0] < len([e for e in events if e[0]])


def test_live_bursts_do_not_reopen_after_emitting(spark, scratch):
    # b@1300 s is emitted once the watermark passes 1900 s; b@1899 s then arrives, is not late by
    # its own time, and starts a new burst: an emitted burst is never opened again.
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    groups = {0: [("b", base_ms + 1_300_000, at(0))], 1: [("a", base_ms + 2_200_000, at(1))],
              2: [("b", base_ms + 1_899_000, at(2))], 3: [("closer", base_ms + 100_000_000, at(3))]}
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_inactivity_counts(runner.folder_stream(spark, src, schema), out, ckpt,
                                    trigger={"availableNow": True}).awaitTermination()
    live = sorted(r.event_count for r in runner.read_batches(spark, out).where("user_id = 'b'").collect())
    table = spark.createDataFrame([r for g in files for r in g], schema)
    replay = sorted(r.event_count for r in streams.stream_inactivity_counts(table).where("user_id = 'b'").collect())
    assert live == replay == [1, 1]


def test_streaming_fan_out_writes_three_results(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    rows = [("u1", 10), ("u1", 200), ("u1", 320), ("u2", 50), ("u2", 400)]
    # The last row only moves the watermark far ahead so every window closes.
    groups = [[(u, base_ms + s * 1000, at(i))] for i, (u, s) in enumerate(rows)] + [[("closer", base_ms + 10**8, at(9))]]
    write_arrivals(spark, src, groups, schema)
    query = streams.start_user_window_counts_fan_out(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True})
    query.awaitTermination()
    assert len(query.lastProgress["sources"]) == 1 and len(query.lastProgress["stateOperators"]) == 1
    table = spark.createDataFrame([r for g in groups[:-1] for r in g], schema)
    want = {k: sorted(map(tuple, window_jobs.user_window_counts_fan_out(table).where(f"window_kind = '{k}'")
                          .drop("window_kind").collect())) for k in ("tumbling", "sliding", "session")}
    for kind in want:
        got = sorted(map(tuple, spark.read.parquet(out).where(f"window_kind = '{kind}' and user_id <> 'closer'")
                         .select("user_id", "window_start", "window_end", "event_count").collect()))
        assert got == want[kind], kind


def test_live_fan_out_with_late_events_equals_replay(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "user_id string, timestamp_millis long, ingest_time timestamp"
    base_ms = int(BASE.timestamp() * 1000)
    # The events at 290 s and 100 s come after some of their windows have closed; the last row closes all.
    events = [("a", 10, 0), ("b", 30, 0), ("a", 620, 1), ("a", 290, 2), ("b", 100, 3), ("a", 2419.999, 4), ("b", 2500, 5), ("a", 705, 6), (None, 2600, 6)]
    groups = {}
    for user, sec, arrival in [*events, ("closer", 100_000, 99)]:
        groups.setdefault(arrival, []).append((user, base_ms + int(sec * 1000), at(50_000 + arrival)))
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_user_window_counts_fan_out(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    columns = ["window_kind", "user_id", "window_start", "window_end", "event_count"]
    live = spark.read.parquet(out).where("user_id is null or user_id <> 'closer'").select(*columns)
    replay = streams.stream_user_window_fan_out(spark.createDataFrame([r for g in files for r in g], schema)).where("user_id is null or user_id <> 'closer'")
    assert sorted(map(repr, live.collect())) == sorted(map(repr, replay.select(*columns).collect()))


def test_live_sensor_alert_counts_equal_batch(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "message_id string, topic string, sensor_id string, data binary, publish_time timestamp"
    # Made-up readings, in publish-time order; the last one only closes the windows.
    msgs = [("1", "temperature", "s1", bytearray(b"t,80"), at(10)), ("2", "temperature", "s1", bytearray(b"t,75"), at(20)),
            ("3", "temperature", None, bytearray(b"t,inf"), at(30)), ("4", "temperature", "s2", bytearray(b"t,1e2"), at(310)),
            ("5", "sensor-readings", "s1", bytearray(b"99"), at(320)), ("6", "temperature", "s1", bytearray(b"t,76"), at(320)),
            ("7", "temperature", "zz", bytearray(b"t,0"), at(100_000))]
    write_arrivals(spark, src, [[m] for m in msgs], schema)
    streams.start_sensor_alert_counts(runner.folder_stream(spark, src, schema), out, ckpt,
                                      trigger={"availableNow": True}).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    want = sorted(map(tuple, records.sensor_alert_counts(spark.createDataFrame(msgs, schema)).collect()), key=repr)
    assert got == want and len(want) == 4


def test_live_sensor_alerts_with_late_messages_equal_replay(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "message_id string, sensor_id string, data binary, publish_time timestamp, arrival_time timestamp"
    # Made-up readings in order of arrival: the third is late but counts, the sixth comes after its window closed, two are bad.
    readings = [("s1", b"t,80", 10), ("s1", b"t,90", 550), ("s1", b"t,81", 20), (None, b"t,x", 560), ("s2", b"t,99", 700),
                ("s1", b"t,82", 30), ("s1", b"\xff,80", 710), ("s2", b"t,76", 590), ("closer", b"t,0", 100_000)]
    msgs = [(str(k), sensor, bytearray(data), at(sec), at(1000 + k)) for k, (sensor, data, sec) in enumerate(readings)]
    # An empty micro-batch after each message lets the watermark catch up; the job stops and restarts in between.
    files = [group for m in msgs for group in ([m], [])]
    for start, part in ((0, files[:6]), (6, files[6:])):
        write_arrivals(spark, src, part, schema, start=start)
        for query in record_streams.start_sensor_alerts(runner.folder_stream(spark, src, schema), out, ckpt, trigger={"availableNow": True}):
            query.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{out}/alerts").collect()), key=repr)
    want = sorted(map(tuple, record_streams.stream_sensor_alert_counts(spark.createDataFrame(msgs, schema)).collect()), key=repr)
    assert got == want and sorted((r[0], r[-1]) for r in want) == [("s1", 1), ("s1", 2), ("s2", 1), ("s2", 1)]
    bad = {(r.message_id, bytes(r.data)) for r in spark.read.parquet(f"{out}/bad").collect()}
    assert bad == {("3", b"t,x"), ("6", b"\xff,80")}


def test_undecodable_records_still_move_the_watermark(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = "topic string, value binary, timestamp timestamp, append_time timestamp"
    # Made-up records: the second is not valid UTF-8 but its time still advances the watermark.
    msgs = [(b"a", 10, 0), (b"\xff", 1000, 1), (b"a", 20, 2), (b"b", 1010, 3)]
    groups = {arrival: [("tokens", bytearray(v), at(t), at(60_000 + arrival))] for v, t, arrival in msgs}
    files = _fine_batches(groups)
    write_arrivals(spark, src, files, schema)
    streams.start_token_count(runner.folder_stream(spark, src, schema), out, ckpt,
                              trigger={"availableNow": True}).awaitTermination()
    live = sorted((r.token, bytes(r.value)) for r in runner.latest_updates(spark, out, ["window_start", "token"]).collect())
    replay = sorted((r.token, r.line.encode()) for r in
                    streams.stream_token_count(spark.createDataFrame([r for g in files for r in g], schema)).collect())
    assert live == replay == [("a", b"a=1"), ("b", b"b=1")]


def test_streamed_word_count_writes_text_lines(spark, scratch):
    messages = spark.createDataFrame([("words", bytearray(b"b a b"))], "topic string, value binary")
    messages.write.parquet(f"{scratch}/in")
    stream = runner.folder_stream(spark, f"{scratch}/in", messages.schema)
    streams.start_word_count(stream, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True},
                             lines_output=f"{scratch}/lines").awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == ["a: 1", "b: 2"]
