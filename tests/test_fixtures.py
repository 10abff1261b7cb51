"""Small hand-built inputs with known results, including edge rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riverbed.functions import records as record_functions
from riverbed.operators import aggregate, joins, routing, udfs, windows
from riverbed.plans import keyed, records, text
from riverbed.plans import windows as window_jobs

UTC = timezone.utc


def ts(seconds: float, base: datetime = datetime(2026, 2, 14, tzinfo=UTC)) -> datetime:
    return base + timedelta(seconds=seconds)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_doubling_and_squares(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, None, -3, 4_000_000_000_000])],
                               "event_id long, value long")
    assert [r.doubled for r in keyed.double_values(df).orderBy("event_id").collect()] == [2, 4, 6, 8, None, -6, 8_000_000_000_000]
    sq = [r.squared for r in keyed.square_values(df).orderBy("event_id").collect()]
    assert [None if v is None else int(v) for v in sq] == [1, 4, 9, 16, None, 9, 16_000_000_000_000_000_000_000_000]


def test_doubling_overflow_fails(spark):
    df = spark.createDataFrame([(1, 2**62)], "event_id long, value long")
    with pytest.raises(Exception, match="(?i)overflow"):
        keyed.double_values(df).collect()


def test_parity_sums(spark):
    df = spark.createDataFrame([(v,) for v in [*range(1, 11), None, -3, 0]], "value long")
    assert bag(keyed.parity_sums(df)) == [("even", 6, 30), ("odd", 6, 22)]
    assert bag(keyed.parity_sums_single_pass(df)) == [("even", 6, 30), ("odd", 6, 22)]
    evens = spark.createDataFrame([(2,), (4,)], "value long")
    assert bag(keyed.parity_sums(evens)) == [("even", 2, 6)]


def test_parity_routes_written_to_folders(spark, scratch):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, None]], "value long")
    keyed.run_parity_routes(df, scratch)
    back = spark.read.parquet(scratch)
    assert bag(back.select("route", "value")) == [("even", 2), ("odd", 1), ("odd", 3)]


def test_long_words_and_split(spark):
    lines = spark.createDataFrame(
        [("f", 1, "hello hi there river"), ("f", 2, "  a\tstraße  😀😀😀😀 ... "), ("f", 3, "")],
        "file_path string, line_no long, line string")
    got = bag(text.long_words(lines))
    assert got == [("f", 1, 1, "hello"), ("f", 1, 3, "there"), ("f", 1, 4, "river"),
                   ("f", 2, 2, "straße"), ("f", 2, 3, "😀😀😀😀")]
    pieces = bag(text.split_on_space(lines.where("line_no = 3")))
    assert pieces == [("f", 3, 0, "")]
    pieces = [r.piece for r in text.split_on_space(lines.where("line_no = 2")).orderBy("piece_index").collect()]
    assert " ".join(pieces) == "  a\tstraße  😀😀😀😀 ... "


def test_word_counts(spark):
    lines = spark.createDataFrame([("The cat the, cat",), (" cat\tThe",), ("",), ("   ",)], "line string")
    assert dict(bag(text.word_count(lines))) == {"The": 2, "cat": 3, "the,": 1}
    assert dict(bag(text.word_count_ascii(lines))) == {"The": 2, "cat": 2, "the,": 1, " cat": 1}
    assert dict(bag(text.word_count_keep_empty(spark.createDataFrame([(" a b ",), ("",), ("  ",), ("a",)], "line string")))) == {
        "": 2, "a": 2, "b": 1}
    norm = spark.createDataFrame([("River river, RIVER! ... don't",)], "line string")
    assert dict(bag(text.word_count_normalized(norm))) == {"river": 3, "": 1, "don't": 1}


def test_log_error_count_zero_when_none(spark):
    lines = spark.createDataFrame([("error here",), ("Error",), ("FATAL",)], "line string")
    assert bag(text.log_error_count(lines)) == [(0,)]
    lines = spark.createDataFrame([("x ERROR y",), ("ERROR_TIMEOUT",), ("",)], "line string")
    assert bag(text.log_error_count(lines)) == [(2,)]


def test_line_length_metrics_empty_and_observed(spark, scratch):
    empty = spark.createDataFrame([], "line string")
    assert bag(text.line_length_metrics(empty)) == [(0, 0, 0, None, None, None)]
    lines = spark.createDataFrame([("a",), ("bb",), ("ccc",), ("",), ("ß😀",)], "line string")
    metrics = text.run_uppercase_with_metrics(lines, scratch)
    assert metrics["processed_count"] == 5 and metrics["length_sum"] == 8
    assert sorted(spark.read.text(scratch).collect()) == sorted(
        [(v,) for v in ["A", "BB", "CCC", "", "SS😀"]])


def test_group_values_and_cogroup(spark):
    sales = spark.createDataFrame([("rope", 11), ("tar", 6), ("rope", 12), ("tar", 1), ("sail", 30),
                                   ("rope", None), (None, 9)], "k string, v int")
    got = {r.k: r.vs for r in aggregate.group_values(sales, "k", "v", "vs").collect()}
    assert got == {"rope": [None, 11, 12], "tar": [1, 6], "sail": [30], None: [9]}
    ages = spark.createDataFrame([("Ines", 61), ("Tarek", 44), (None, 1)], "name string, age int")
    cities = spark.createDataFrame([("Ines", "Porto"), ("Wilma", "Graz"), (None, None)], "name string, city string")
    co = {r.name: (r.ages, r.cities) for r in joins.cogroup({"ages": ages, "cities": cities}, "name",
                                                             {"ages": "age", "cities": "city"}).collect()}
    assert co == {"Ines": ([61], ["Porto"]), "Tarek": ([44], []), "Wilma": ([], ["Graz"]), None: ([1], [None])}


def test_sum_global_without_default(spark):
    empty = spark.createDataFrame([], "v long")
    assert aggregate.sum_global(empty, "v").collect() == []


def test_latest_and_running_count(spark):
    ev = spark.createDataFrame(
        [(1, "u", "a", 100, 1), (2, "u", "b", 300, 2), (3, "u", "c", 300, 3), (3, "u", "c", 300, 3),
         (4, None, "d", 999, 4), (5, "v", None, 5, None)],
        "event_id long, user_id string, type string, timestamp_millis long, value long")
    assert bag(keyed.latest_event_per_user(ev)) == [("u", 3, "c", 300, 3), ("v", 5, None, 5, None)]
    rc = [(r.event_id, r.running_count) for r in keyed.running_count_per_user(ev).orderBy("running_count").collect()
          if r.user_id == "u"]
    assert rc == [(1, 1), (2, 2), (3, 3), (3, 4)]


def test_running_count_across_many_buckets(spark):
    # One hot key spread over many hour buckets, plus a second key.
    rows = [(i, "hot", i * 600_000) for i in range(500)] + [(1000 + i, "cold", i * 7_200_000) for i in range(20)]
    ev = spark.createDataFrame(rows, "event_id long, user_id string, timestamp_millis long")
    got = {(r.user_id, r.event_id): r.running_count for r in keyed.running_count_per_user(ev).collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(500))
    assert all(got[("cold", 1000 + i)] == i + 1 for i in range(20))


def test_json_dead_letters_cases(spark):
    # Invented for this test: one body for each way to be a record, or not to be one.
    bodies = ['{"id":"q-17","payload":"valve shut"}', '{"id":90,"payload":"pump idle"}', '{"id":"q-18", "pa', "gauge offline",
              "{}", "{'id':'1'}", '{"id":"1"} x', '{"id":{"a":1}}', '{"id":"1","id":"2"}', "null", "5", "[]",
              '[{"id":"1"}]', '{id:"1"}', "", None, '{"id":1.50,"payload":[1, 2]} tail', "{'payload': {'b' : 1e3, 'id':2}, 'id': -0.0 }",
              '{"x":{"id":7},"id":"8","id": true}', '{"id": 9.0, "id": "s: 1.0", "payload": null}', '{"\\u0069d": 2.00, "payload": "[1, 2]"}']
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    got = {r.line_id: (r.route, r.id, r.payload, r.raw) for r in records.json_dead_letters(df).collect()}
    assert got[0] == ("good", "q-17", "valve shut", None)
    assert got[1] == ("good", "90", "pump idle", None)
    assert got[2][0] == "dead" and got[2][3] == bodies[2]
    assert got[3] == ("dead", None, None, "gauge offline")
    assert got[4] == ("good", None, None, None)
    assert got[5][:2] == ("good", "1") and got[6][:2] == ("good", "1")
    assert got[7] == ("good", '{"a":1}', None, None)
    assert got[8][:2] == ("good", "2")
    for i in (9, 10, 11, 12, 13, 14, 15):
        assert got[i][0] == "dead", (i, got[i])
    # Values that are no strings come as they stand in the text.
    assert [got[i][:3] for i in range(16, 21)] == [
        ("good", "1.50", "[1, 2]"), ("good", "-0.0", "{'b' : 1e3, 'id':2}"), ("good", "true", None), ("good", "s: 1.0", None), ("good", "2.00", "[1, 2]")]
    good, dead, obs = records.dead_letter_outputs(df)
    assert good.count() + dead.count() == len(bodies)
    assert obs.get["malformed_json_count"] == 9


def test_completed_orders_strict_json(spark):
    # Invented for this test: event lines that are one JSON object, and lines that are nearly one.
    lines = ['{"order_total": 3, "event_type": "SEARCH", "product_category": "Kites"}',
             '{"order_total": 82, "event_type": "ORDER_COMPLETED", "product_category": "Lamps"}',
             '  {"order_total": 7.25, "event_type": "ORDER_COMPLETED", "product_category": "Seeds"}  ',
             '{"event_type": "ORDER_COMPLETED", "product_category": 7, "order_total": "12"}',
             '{"event_type": "order_completed", "product_category": "Books", "order_total": 1}',
             '{"event_type": "ORDER_COMPLETED", "product_category": "X", "order_total": 1} trailing',
             '{"event_type": "ORDER_COMPLETED", "product_category": "X", "order_total": 1},{}',
             '{"event_type": "ORDER_COMPLETED", "order_total": 1}] x}', "{'event_type': 'ORDER_COMPLETED'}", '{"event_type": "ORDER_COMPLETED", "note": {"a": [1, 2]}}',
             "null", "[]", "", "{", '{"event_type": "ORDER_COMPLETED", "order_total": NaN}',
             '{"event_type": "ORDER_COMPLETED", "product_category": "A", "product_category": "B", "order_total": 2}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = bag(records.completed_orders(records.parse_shop_events(df)))
    assert got == [(1, "Lamps", 82.0), (2, "Seeds", 7.25), (3, None, None), (9, None, None), (15, "B", 2.0)]


def test_product_feed_and_enrich(spark):
    feed = spark.createDataFrame(
        [("a", 1, "product_id,category,updated_at"), ("a", 2, "K71,Lamps,2026-01-04T21:40:00Z"),
         ("a", 3, " K71 , Lamps ,\t2026-01-05T06:30:00Z "), ("a", 4, "K72,Seeds,2026-01-02T17:05:00Z"),
         ("a", 5, "product_id,category,updated_at"), ("a", 6, "P789,B,2026-01-09T10:00:00+02:00"),
         ("a", 7, "P789,A,2026-01-09T08:00:00Z"), ("a", 8, "P000,Books,yesterday"), ("a", 9, "P001,Toys"),
         ("a", 10, ""), ("a", 11, "P002,,2026-01-09T10:00:00.250Z,extra"), ("a", 12, "P003,C,2026-01-09T10:00:00")],
        "file_path string, line_no long, line string")
    latest = {r.product_id: (r.category, r.updated_at) for r in records.latest_product_versions(feed).collect()}
    assert latest["K71"] == ("Lamps", datetime(2026, 1, 5, 6, 30))
    assert int(latest["K71"][1].replace(tzinfo=UTC).timestamp()) == 1767594600
    assert latest["P789"][0] == "B"
    assert latest["P002"] == ("", datetime(2026, 1, 9, 10, 0, 0, 250000))
    assert set(latest) == {"K71", "K72", "P789", "P002", "P003"}
    bad = {r.line_no for r in records.bad_feed_lines(records.parse_product_feed(feed)).collect()}
    assert bad == {8, 9, 10}
    orders = spark.createDataFrame(
        [("A", "K71", "ines", 8.5), ("B", "K72", "tarek", 19.0), ("C", "K99", "wilma", 4.0),
         ("D", None, "ines", None), ("E", "k71", None, 1.0), ("F", "P002", "tarek", 2.0)],
        "order_id string, product_id string, user_id string, amount double")
    got = {r.order_id: r.product_category for r in records.order_category_enrich(orders, feed).collect()}
    assert got == {"A": "Lamps", "B": "Seeds", "C": "UNKNOWN", "D": "UNKNOWN", "E": "UNKNOWN", "F": ""}


def test_order_counters(spark):
    orders = spark.createDataFrame([(3.5,), (1000.01,), (8800.0,), (1000.0,), (None,)], "amount double")
    assert bag(records.order_counters(orders)) == [(5, 2)]
    passed, obs = records.counted_orders(orders)
    assert passed.count() == 5 and obs.get == {"orders_processed": 5, "large_orders": 2}


def test_temperature_parsing(spark):
    # Made-up sensor messages with dirty readings.
    data = ["2026-02-03T10:15:22Z,76.4", "t,75.0", "t,75", "t,nan", "t,-inf", "t,1e2", "t,80d", "t, 80 \n",
            "76", "t,1,2", "", "t,INFINITY"]
    rows = [(str(i), "temperature", "s1", bytearray(d.encode()), ts(0)) for i, d in enumerate(data)]
    rows.append(("99", "temperature", "s1", bytearray(b"\xff,99"), ts(0)))
    df = spark.createDataFrame(rows, "message_id string, topic string, sensor_id string, data binary, publish_time timestamp")
    alerts = {r.message_id: r.line for r in records.temperature_alerts(df).collect()}
    assert alerts == {"0": data[0], "5": "t,1e2", "7": "t, 80 \n", "11": "t,INFINITY"}
    bad = {r.message_id for r in records.bad_temperatures(df).collect()}
    assert bad == {"6", "8", "9", "10", "99"}


def test_batched_calls(spark):
    df = spark.createDataFrame([(f"O{i}", f"{i} High St") for i in range(101)], "order_id string, address string").coalesce(1)
    sizes = []

    def check(rows):
        sizes.append(len(rows))
        return [True] * len(rows)

    out = records.batched_address_check(df, check)
    assert out.count() == 101 and out.where("address_valid").count() == 101
    assert udfs.balanced_chunks(101, 50) == [(0, 34), (34, 68), (68, 101)]
    assert all(2 <= b - a <= 50 for a, b in udfs.balanced_chunks(51, 50))

    def short(rows):
        return [True] * (len(rows) - 1)

    with pytest.raises(Exception, match="answers"):
        records.batched_address_check(df, short).collect()


def test_window_fixtures(spark):
    # Events A: seconds from the epoch-aligned base.
    ev = spark.createDataFrame(
        [("u1", 10), ("u1", 200), ("u1", 320), ("u2", 50), ("u2", 400)], "user_id string, s long"
    ).select("user_id", (F.lit(int(ts(0).timestamp() * 1000)) + F.col("s") * 1000).alias("timestamp_millis"))
    base = ts(0).replace(tzinfo=None)

    def rel(rows):
        return sorted((r[0], int((r[1] - base).total_seconds()), int((r[2] - base).total_seconds()), r[3]) for r in rows)

    assert rel(window_jobs.user_tumbling_counts(ev).collect()) == [
        ("u1", 0, 300, 2), ("u1", 300, 600, 1), ("u2", 0, 300, 1), ("u2", 300, 600, 1)]
    assert rel(window_jobs.user_sliding_counts(ev).collect()) == [
        ("u1", -300, 300, 2), ("u1", 0, 600, 3), ("u1", 300, 900, 1),
        ("u2", -300, 300, 1), ("u2", 0, 600, 2), ("u2", 300, 900, 1)]
    assert rel(window_jobs.user_session_counts(ev).collect()) == [("u1", 10, 2120, 3), ("u2", 50, 2200, 2)]
    fan = window_jobs.user_window_counts_fan_out(ev)
    assert fan.where("window_kind = 'sliding'").agg(F.sum("event_count")).first()[0] == 10


def test_session_gap_boundary(spark):
    gap = 1800
    rows = [("a", 0), ("a", gap), ("b", 0), ("b", gap - 0.000001), ("c", 0), ("c", 0), (None, 5)]
    df = spark.createDataFrame([(k, ts(s)) for k, s in rows], "user_id string, t timestamp")
    got = sorted((r.user_id or "", r.event_count) for r in windows.session_counts(df, "user_id", "t", gap).collect())
    assert got == [("", 1), ("a", 1), ("a", 1), ("b", 2), ("c", 2)]


def test_sessions_cross_many_buckets(spark):
    # A long session crossing many hour buckets, then a gap, then another session.
    times = [i * 1500 for i in range(100)] + [100 * 1500 + 4000 + i for i in range(3)]
    df = spark.createDataFrame([("k", ts(s)) for s in times], "user_id string, t timestamp")
    got = sorted(r.event_count for r in windows.session_counts(df, "user_id", "t", 1800).collect())
    assert got == [3, 100]


def test_click_sessions_fixture(spark):
    base = datetime(2020, 1, 1, tzinfo=UTC)
    clicks = spark.createDataFrame(
        [("userA", "/home", base + timedelta(minutes=1)), ("userA", "/pricing", base + timedelta(minutes=10)),
         ("userB", "/home", base + timedelta(minutes=2)), ("userB", "/about", base + timedelta(minutes=80)),
         (None, "/x", base), ("userC", "/y", None)],
        "user_id string, url string, event_time timestamp")
    got = sorted((r.user_id, r.event_count, r.urls) for r in window_jobs.click_sessions(clicks).collect())
    assert got == [("userA", 2, ["/home", "/pricing"]), ("userB", 1, ["/about"]), ("userB", 1, ["/home"])]


def test_dead_letter_split_and_routes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,), (-3,)], "v long")
    even, odd = routing.split_routes(df, routing.route_by_modulo("v", 2), 2)
    assert bag(even) == [(2,)] and bag(odd) == [(-3,), (1,), (3,)]


def test_bucketed_sessions_equal_builtin_session_window(spark):
    # Generated rows: one key holds a third of them; times spread over ten days.
    n = 60_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 97).cast("string")))
        .alias("user_id"),
        F.timestamp_micros(F.lit(1_770_000_000_000_000) + (F.hash(F.col("id") * 7) % (10 * 86400)).cast("long") * 1_000_000)
        .alias("t"))
    ours = windows.session_counts(rows, "user_id", "t", 1800).select(
        "user_id", "window_start", "event_count")
    builtin = rows.groupBy("user_id", F.session_window("t", "1799999999 microseconds").alias("s")).agg(
        F.min("t").alias("window_start"), F.count(F.lit(1)).alias("event_count")).drop("s")
    assert ours.exceptAll(builtin).count() == 0 and builtin.exceptAll(ours).count() == 0


def test_bucketed_running_count_equals_plain_window(spark):
    from pyspark.sql import Window

    # Generated rows: a hot key with a third of the rows, ties on time broken by id.
    rows = spark.range(30_000).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 50).cast("string")))
        .alias("user_id"),
        (F.lit(1_770_000_000_000) + (F.hash("id") % 864_000).cast("long") * 1000).alias("timestamp_millis"))
    hour = F.floor(F.col("timestamp_millis") / F.lit(3_600_000))
    ours = aggregate.running_count(rows, "user_id", ["timestamp_millis", "event_id"], hour)
    plain = rows.withColumn("running_count", F.row_number().over(
        Window.partitionBy("user_id").orderBy("timestamp_millis", "event_id")).cast("bigint"))
    assert ours.exceptAll(plain.select(*ours.columns)).count() == 0


def test_arrival_watermark_equals_plain_window(spark):
    from pyspark.sql import Window

    from riverbed.streaming.replay import arrival_watermark

    # Generated rows: many rows share arrival times (bursts of copies).
    rows = spark.range(20_000).select(
        F.col("id"),
        F.timestamp_micros(F.lit(1_770_000_000_000_000) + (F.col("id") / 7).cast("long") * 3_000_000).alias("arrival"),
        F.timestamp_micros(F.lit(1_770_000_000_000_000) + (F.hash("id") % 100_000).cast("long") * 1_000_000)
        .alias("event_time"))
    ours = arrival_watermark(rows, "arrival", "event_time")
    plain = rows.withColumn("watermark", F.max("event_time").over(
        Window.orderBy(F.unix_micros("arrival")).rangeBetween(Window.unboundedPreceding, -1)))
    assert ours.exceptAll(plain.select(*ours.columns)).count() == 0


@pytest.mark.parametrize("bucket_seconds", [7, 3600])
def test_late_rows_equal_plain_window(spark, bucket_seconds):
    from pyspark.sql import Window

    from riverbed.streaming.replay import split_late

    # Generated rows: up to ten minutes of disorder, shared arrival times, some rows without an event time.
    arrival = F.lit(1_770_000_000_000_000) + (F.col("id") / 3).cast("long") * 1_700_000
    rows = spark.range(9_000).select(
        F.col("id"), F.timestamp_micros(arrival).alias("arrival"),
        F.when(F.col("id") % 50 != 0, F.timestamp_micros(arrival - F.pmod(F.hash("id"), F.lit(600)) * 1_000_000)).alias("event_time"))
    closes = F.timestamp_micros(F.unix_micros("event_time") + F.lit(300_000_000))
    ours = split_late(rows, "arrival", "event_time", closes, timedelta(seconds=bucket_seconds), late_watermarks=True)
    plain = rows.withColumn("watermark", F.max("event_time").over(
        Window.orderBy(F.unix_micros("arrival")).rangeBetween(Window.unboundedPreceding, -1)))
    late = {(r.id, r.watermark) for r in plain.where(closes <= F.col("watermark")).collect()}
    assert late and {(r.id, r.watermark) for r in ours.where("late").collect()} == late and ours.count() == 9_000
    brief = split_late(rows, "arrival", "event_time", closes, timedelta(seconds=bucket_seconds))
    assert {r.id for r in brief.where("late").collect()} == {i for i, _ in late} and brief.count() == 9_000


def test_running_sum_and_fail_mode(spark):
    ev = spark.createDataFrame([("u", 1, 5), ("u", 2, None), ("u", 3, 7), ("v", 1, 2)], "k string, t long, w long")
    got = {(r.k, r.t): r.total for r in aggregate.running_count(ev, "k", ["t"], F.floor(F.col("t") / 2), "total",
                                                                 weight="w").collect()}
    assert got == {("u", 1): 5, ("u", 2): 5, ("u", 3): 12, ("v", 1): 2}
    # Made-up messages: one good reading, one malformed.
    msgs = spark.createDataFrame([("1", "temperature", bytearray(b"t,80")), ("2", "temperature", bytearray(b"t,x"))],
                                 "message_id string, topic string, data binary")
    assert records.temperature_alerts(msgs).count() == 1
    with pytest.raises(Exception, match="malformed"):
        records.temperature_alerts(msgs, on_error="fail").collect()
    feed = spark.createDataFrame([("f", 1, "P1,A,2026-01-01T00:00:00Z"), ("f", 2, "P2,B")],
                                 "file_path string, line_no long, line string")
    assert records.latest_product_versions(feed).count() == 1
    with pytest.raises(Exception, match="malformed"):
        records.latest_product_versions(feed, on_error="fail").collect()


def test_bursts_at_one_instant(spark):
    # A burst: one key, 3,000 rows at the same instant, then 2,000 copies of one row.
    burst = spark.range(3000).select(F.col("id").alias("event_id"), F.lit("hot").alias("user_id"),
                                     F.lit(1_770_000_000_000).alias("timestamp_millis"))
    copies = spark.range(2000).select(F.lit(7).cast("long").alias("event_id"), F.lit("hot").alias("user_id"),
                                      F.lit(1_770_000_001_000).alias("timestamp_millis"))
    hour = F.floor(F.col("timestamp_millis") / F.lit(3_600_000))
    counted = aggregate.running_count(burst.unionByName(copies), "user_id", ["timestamp_millis", "event_id"], hour)
    got = sorted((r.running_count, r.timestamp_millis) for r in counted.collect())
    assert got == [(i, 1_770_000_000_000 + 1000 * (i > 3000)) for i in range(1, 5001)]
    sessions = windows.session_counts(burst.select("user_id", F.timestamp_millis("timestamp_millis").alias("t")),
                                      "user_id", "t", 1800)
    assert [r.event_count for r in sessions.collect()] == [3000]


def test_user_functions_get_integers_beside_null(spark):
    large = 2**53 + 1
    rows = spark.createDataFrame([("a", large), ("a", None), ("b", 1)], "k string, v long")
    kinds = udfs.map_rows(rows, "v", lambda v: type(v).__name__, "kind", "string")
    assert {tuple(r) for r in kinds.select("v", "kind").collect()} == {(large, "int"), (None, "NoneType"), (1, "int")}
    most = udfs.keyed_reduce(rows, "k", ["v"], lambda a, b: max(a, b, key=lambda x: -1 if x[0] is None else x[0]))
    assert bag(most) == [("a", large), ("b", 1)]


def test_batches_never_hold_a_single_row(spark):
    # 10,001 rows in one task reach it as one Arrow batch of 10,000 rows and one of a single row.
    rows = spark.range(10_001).coalesce(1)
    sizes = udfs.batched_call(rows, ["id"], lambda batch: [len(batch)] * len(batch), "size", "int")
    assert {r[0] for r in sizes.select("size").distinct().collect()} <= set(range(2, 51)) and sizes.count() == 10_001


def test_means_of_very_small_and_large_values(spark):
    rows = spark.createDataFrame([("1e-12",), ("3e-12",), ("1e400",)], "t string")
    assert rows.select(F.avg(record_functions.number_from_text("t", finite=True))).first()[0] == pytest.approx(2e-12, rel=1e-9)


def test_small_lookup_leaves_orders_where_they_are(spark):
    orders = spark.range(1000).select(F.col("id").cast("string").alias("order_id"), F.concat(F.lit("K"), F.col("id") % 3).alias("product_id"),
                                      F.lit("u").alias("user_id"), F.lit(1.0).alias("amount"))
    feed = spark.createDataFrame([("f", 1, "K1,Lamps,2026-01-04T21:40:00Z")], "file_path string, line_no long, line string")
    enriched = records.order_category_enrich(orders, feed)
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
