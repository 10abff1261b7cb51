"""Stream jobs over shop events and sensor messages on real file streams, with a stop in between."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from riverbed.plans import record_streams, records
from riverbed.streaming import runner

T0 = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)


def fed(spark, folder, batches, schema, start):
    """Run ``start`` once after each batch of rows has arrived, as after a stop."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = runner.folder_stream(spark, f"{folder}/in", spark.createDataFrame([], schema).schema)
        start(stream, f"{folder}/out", f"{folder}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return f"{folder}/out"


def test_router_publishes_each_line_once(spark, scratch):
    # Made-up events: a completed order, another event, a cut-off line, an empty one.
    lines = ['{"event_type": "ORDER_COMPLETED"} ', '{"event_type": 5}', '{"event_type"', ""]
    out = fed(spark, scratch, [[(x,) for x in lines[:2]], [(x,) for x in lines[2:]]], "line string", record_streams.start_event_router)
    got = {(r.topic, bytes(r.value).decode()) for r in spark.read.parquet(out).collect()}
    assert got == {("completed-orders", lines[0]), ("other-events", lines[1]), ("dead-letters", lines[2]), ("dead-letters", "")}


def test_rejected_readings_keep_their_bytes(spark, scratch):
    # Made-up messages: per topic, readable ones and ones that are not.
    data = {"temperature": [b"t,80", b"t,nan", b"t,x", b"80", b"\xff,1"], "sensor-readings": [b" 1.5 ", b"nan", b"1e400", b"", b"\xff"],
            "other": [b"x"]}
    rows = [(f"{t}{i}", t, None, T0, bytearray(d)) for t, ds in data.items() for i, d in enumerate(ds)]
    schema = "message_id string, topic string, sensor_id string, publish_time timestamp, data binary"
    out = fed(spark, scratch, [rows[:6], rows[6:]], schema, record_streams.start_rejected_readings)
    got = sorted((r.topic, bytes(r.data)) for r in spark.read.parquet(out).collect())
    assert got == sorted([("temperature", d) for d in data["temperature"][2:]] + [("sensor-readings", d) for d in data["sensor-readings"][1:]])


def test_revenue_totals_are_corrected_by_late_lines(spark, scratch):
    # Made-up orders: the third belongs to the first hour but arrives after its end.
    def order(minutes, total):
        return T0 + timedelta(minutes=minutes), f'{{"event_type": "ORDER_COMPLETED", "product_category": "lamps", "order_total": {total}}}'

    batches = [[order(5, 10)], [order(62, 1)], [order(58, 5)]]
    out = fed(spark, scratch, batches, "event_time timestamp, line string", record_streams.start_category_revenue_per_hour)
    last = runner.latest_updates(spark, out, ["product_category", "window_start"]).select(F.hour("window_start"), "orders", "revenue")
    assert sorted(tuple(r) for r in last.collect()) == [(8, 2, 15.0), (9, 1, 1.0)]


def test_invalid_events_are_set_aside(spark, scratch):
    # Made-up lines: an event, a cut-off one, an empty one.
    lines = ['{"event_type": "ORDER_COMPLETED", "product_category": "lamps", "order_total": 2}', '{"event_ty', ""]
    out = fed(spark, scratch, [[(T0, x)] for x in lines], "event_time timestamp, line string", record_streams.start_invalid_events)
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", '{"event_ty']
    stored = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert records.run_completed_order_totals(stored, f"{scratch}/orders") == 2
    written = {(r.line_id, r.route, r.order_total, r.line) for r in spark.read.parquet(f"{scratch}/orders").collect()}
    assert written == {(0, "orders", 2.0, None), (1, "invalid", None, '{"event_ty'), (2, "invalid", None, "")}
