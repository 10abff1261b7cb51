"""Sources, sinks and small column helpers."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riverbed.functions import format as fmt
from riverbed.functions import records as rec
from riverbed.operators import routing
from riverbed.plans import text
from riverbed.sinks import console, files, messages as msg_sinks
from riverbed.sources import messages, text as text_sources
from riverbed.streaming import runner


def test_sequence_and_rate_stream(spark, scratch):
    assert [r.value for r in messages.sequence(spark, 5).collect()] == [0, 1, 2, 3, 4]
    stream = messages.sequence_stream(spark, rows_per_second=10)
    assert stream.isStreaming and stream.columns == ["value", "timestamp"]


def test_kafka_options_and_envelopes(spark):
    opts = messages.kafka_options(["b1:9092", "b2:9092"], ["a", "b"], from_earliest=True)
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "a,b", "startingOffsets": "earliest"}
    df = spark.createDataFrame([("k", "hello", datetime(2026, 2, 1))], "k string, v string, t timestamp")
    env = messages.message_envelope(df, value="v", timestamp="t", key=None)
    assert env.columns == ["key", "value", "timestamp"] and bytes(env.first().value) == b"hello"
    assert messages.message_values(env).columns == ["value", "timestamp"]
    out = msg_sinks.to_envelope(df, F.concat(F.col("v"), F.lit("!")))
    assert out.columns == ["value"] and bytes(out.first().value) == b"hello!"


def test_text_files_round_trip_and_word_count_job(spark, scratch):
    src = os.path.join(scratch, "books")
    os.makedirs(src)
    for i, body in enumerate(["the cat\nthe  dog\n", "\n  \ncat\tthe\n"]):
        with open(os.path.join(src, f"b{i}.txt"), "w") as fh:
            fh.write(body)
    lines = text_sources.text_lines(spark, os.path.join(src, "*.txt"), with_file=True)
    assert lines.count() == 5
    out = os.path.join(scratch, "counts")
    text.run_word_count(spark, os.path.join(src, "*.txt"), out, shards=2)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["cat: 2", "dog: 1", "the: 3"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 2
    log_out = os.path.join(scratch, "errors")
    text.run_log_error_count(spark, os.path.join(src, "*.txt"), log_out)
    assert [r.value for r in spark.read.text(log_out).collect()] == ["0"]


def test_windowed_text_sink_and_labels(spark, scratch):
    df = spark.createDataFrame([(datetime(2026, 2, 1, 0, 5), "a: 1"), (datetime(2026, 2, 1, 0, 6), "b: 2")],
                               "window_start timestamp, line string")
    files.write_windowed_text(df, "line", scratch, mode="overwrite")
    assert sorted(d for d in os.listdir(scratch) if d.startswith("window_start=")) == [
        "window_start=2026-02-01T00-05-00", "window_start=2026-02-01T00-06-00"]
    label = spark.range(1).select(fmt.window_count_label(F.lit(datetime(2026, 2, 1, 0, 5)), F.lit(12))).first()[0]
    assert label == "Window starting 2026-02-01 00:05:00: count = 12"


def test_console_tap_passes_rows(spark, capsys):
    df = spark.createDataFrame([("x",), ("",)], "line string")
    out = console.print_sample(console.render(df, "corpus", "line"))
    assert [r.rendered for r in out.collect()] == ["corpus: x", "corpus: "]
    assert "corpus: x" in capsys.readouterr().out


def test_filters_and_field_helpers(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("abcd",), ("abc",)], "w string")
    assert sorted(r.w for r in routing.filter_non_empty(df, "w").collect()) == [" ", "abc", "abcd"]
    assert [r.w for r in routing.filter_longer_than(df, "w").collect()] == ["abcd"]
    s = spark.createDataFrame([(1, None)], "a int, b string").select(F.struct("a", "b").alias("r"))
    row = s.select(rec.set_field("r", "b", rec.with_default("r.b", "none")).alias("r")).first().r
    assert (row.a, row.b) == (1, "none")


def test_failfast_json_raises(spark):
    df = spark.createDataFrame([('{"id":"1"}',), ("{'id':'2'}",)], "body string")
    with pytest.raises(Exception):
        df.select(rec.parse_json_failfast("body", "id string")).collect()


def test_epoch_seconds_and_iso(spark):
    df = spark.createDataFrame([("2026-01-11T09:00:00Z",), ("2026-01-11T11:00:00+02:00",), ("2026-01-11T09:00:00",),
                                ("2026-01-11 09:00:00",), ("yesterday",)], "t string")
    got = [r.s for r in df.select(rec.epoch_seconds(rec.iso_date_time("t")).alias("s")).collect()]
    assert got == [1768122000.0, 1768122000.0, 1768122000.0, None, None]


def test_latest_updates_reader(spark, scratch):
    for b, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        spark.createDataFrame(rows, "word string, count long").write.parquet(f"{scratch}/batch={b}")
    got = sorted(tuple(r) for r in runner.latest_updates(spark, scratch, ["word"]).collect())
    assert got == [("a", 2), ("b", 1)]


def test_shuffle_sizing():
    from riverbed.session import shuffle_partitions_for

    assert shuffle_partitions_for(10, 8) == 16
    assert shuffle_partitions_for(100 * 1024**4, 8000) == 819200


def test_key_by_and_dead_letter_outputs(spark, scratch):
    from riverbed.plans import records

    df = spark.createDataFrame([(1, '{"id":"a"}'), (2, "nope"), (3, None)], "line_id long, body string")
    keyed = routing.key_by(df, "line_id", "k")
    assert keyed.columns == ["k", "value"] and keyed.first().value.body == '{"id":"a"}'
    good, dead = routing.dead_letter_split(records.json_dead_letters(df))
    assert good.count() == 1 and dead.count() == 2
    metrics = records.run_json_dead_letters(df, scratch)
    assert metrics == {"malformed_json_count": 2}
    back = spark.read.parquet(scratch)
    assert sorted((r.route, r.line_id) for r in back.collect()) == [("dead", 2), ("dead", 3), ("good", 1)]


def test_fan_out_writes_three_outputs(spark, scratch):
    from riverbed.plans import windows

    ev = spark.createDataFrame([("u", 1_770_000_000_000), ("u", 1_770_000_100_000), (None, 1_770_000_000_000)],
                               "user_id string, timestamp_millis long")
    windows.run_user_window_counts_fan_out(ev, scratch)
    sums = {k: spark.read.parquet(f"{scratch}/{k}").agg(F.sum("event_count")).first()[0]
            for k in ("tumbling", "sliding", "session")}
    assert sums == {"tumbling": 3, "sliding": 6, "session": 3}


def test_number_text_matches_python_float(spark):
    import math

    vals = ["+nan", "-NaN", "nan", "+inf", "-INF", "Infinity", "iNf", "1e2", ".5", "5.", "+.5e-1", " 7 ", "\t8\n",
            "0x10", "1e", "e1", "", "80d", "75.0"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = {r.s: r.n for r in df.select("s", rec.number_from_text("s").alias("n")).collect()}
    for v in vals:
        try:
            want = float(v)
        except ValueError:
            want = None
        if want is not None and math.isnan(want):
            assert got[v] is not None and math.isnan(got[v]), v
        else:
            assert got[v] == want, v


def test_small_helpers(spark):
    from riverbed.operators import aggregate, windows as win

    rows = text_sources.inline_rows(spark, [("a", 1), ("a", 2), (None, 3)], "k string, s long")
    counts = {r.k: r["count"] for r in aggregate.count_per_key(rows, "k").collect()}
    assert counts == {"a": 2, None: 1}
    ts = rows.select(win.event_time_from_seconds("s").alias("t")).first().t
    assert ts == datetime(1970, 1, 1, 0, 0, 1)


def test_text_stream_sink_console_and_observed_metrics(spark, scratch):
    from riverbed.operators.metrics import counter, observed_stream

    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    for i, body in enumerate(["x ERROR y\nok\n", "ERROR_TIMEOUT\nerror\n"]):
        with open(os.path.join(src, f"app-{i}.log"), "w") as fh:
            fh.write(body)
    lines = observed_stream(text_sources.stream_text_lines(spark, src, max_files_per_trigger=1), "log_lines",
                            {"lines": counter(), "errors": counter(F.col("line").contains("ERROR"))})
    q = files.stream_text_sink(lines, "line", out, os.path.join(ckpt, "a")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["ERROR_TIMEOUT", "error", "ok", "x ERROR y"]
    assert runner.merged_metrics(q.recentProgress, "log_lines") == {"lines": 4, "errors": 2}
    shown = console.console_stream(console.render(text_sources.stream_text_lines(spark, src), "log", "line")) \
        .option("checkpointLocation", os.path.join(ckpt, "b")).trigger(availableNow=True).start()
    shown.awaitTermination()
    assert shown.exception() is None


def test_command_line_runs_a_job(spark, data_root, scratch, capsys):
    from riverbed.__main__ import jobs, main

    assert {"word_count", "click_sessions", "late_row_audit", "stream_labelled_panes"} <= set(jobs())
    assert main(["list"]) == 0 and "click_sessions" in capsys.readouterr().out
    out = os.path.join(scratch, "counts")
    assert main(["run", "word_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["word", "count"]


def test_windowed_text_shards_and_text_jobs(spark, scratch):
    from riverbed.plans import windows as window_jobs

    rows = [(datetime(2026, 2, 1, 0, 5), f"w{i}: {i}") for i in range(40)] + [(datetime(2026, 2, 1, 0, 6), "x: 1")]
    df = spark.createDataFrame(rows, "window_start timestamp, line string")
    out = os.path.join(scratch, "windows")
    files.write_windowed_text(df, "line", out, mode="overwrite", shards=3)
    per_window = os.path.join(out, "window_start=2026-02-01T00-05-00")
    assert 1 <= len([f for f in os.listdir(per_window) if f.startswith("part-")]) <= 3
    assert spark.read.text(per_window).count() == 40
    clicks = spark.createDataFrame([("u", "/a", datetime(2026, 2, 1)), ("u", "/b", datetime(2026, 2, 1, 0, 1))],
                                   "user_id string, url string, event_time timestamp")
    sessions = os.path.join(scratch, "sessions")
    window_jobs.run_click_sessions(clicks, sessions)
    assert [r.value for r in spark.read.text(sessions).collect()] == [
        "u: 2 clicks from 2026-02-01T00:00:00.000000Z to 2026-02-01T00:01:00.000000Z: /a /b"]
    lines = spark.createDataFrame([("f", 1, "hi"), ("f", 2, "")], "file_path string, line_no long, line string")
    assert [r.rendered for r in text.run_labelled_lines(lines, f"{scratch}/log").orderBy("line_no").collect()] == ["corpus: hi", "corpus: "]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/log").collect()) == ["corpus: ", "corpus: hi"]


def test_message_stream_from_stored_messages(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    spark.createDataFrame([("sensor-1", bytearray(b"12.5"), datetime(2026, 2, 1)), (None, bytearray(b"x"), datetime(2026, 2, 1))],
                          "sensor_id string, data binary, publish_time timestamp").write.parquet(src)
    schema = spark.read.parquet(src).schema
    env = messages.message_stream(spark, "parquet", src, schema, value="data", timestamp="publish_time",
                                  key="sensor_id", keep=["sensor_id"], maxFilesPerTrigger="1")
    assert env.isStreaming and env.columns == ["sensor_id", "key", "value", "timestamp"]
    runner.start(env, ckpt, fmt="parquet", path=out, trigger={"availableNow": True}).awaitTermination()
    assert sorted(bytes(r.value) for r in spark.read.parquet(out).collect()) == [b"12.5", b"x"]
