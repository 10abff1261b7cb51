"""Stream jobs stopped between two micro-batches: the results are those of a run in one go."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from riverbed.plans import records, streams
from riverbed.streaming import runner
from tests.test_publishing import forget_last_commit

# Start function, table, event-time order, and how the results are read.
JOBS = {
    "temperature_alerts": (streams.start_temperature_alerts, "sensor_messages", "publish_time", runner.read_routes),
    "sensor_mean": (streams.start_sensor_mean, "sensor_messages", "publish_time", lambda s, out: runner.read_batches(s, f"{out}/windows")),
    "message_rate": (streams.start_message_rate, "sensor_messages", "publish_time", lambda s, out: runner.read_batches(s, f"{out}/windows")),
    "triggered_word_count": (streams.start_triggered_word_count, "broker_messages", "timestamp",
                             lambda s, out: runner.latest_updates(s, out, ["window_start", "word"])),
    "token_count": (streams.start_token_count, "broker_messages", "timestamp", lambda s, out: runner.latest_updates(s, out, ["window_start", "token"])),
    "uppercase_relay": (streams.start_uppercase_relay, "broker_messages", "timestamp", runner.read_routes),
    "user_totals": (streams.start_user_totals, "user_events", "timestamp_millis", lambda s, out: runner.latest_updates(s, out, ["user_id", "window_start"])),
    "user_window_counts": (streams.start_user_window_counts, "user_events", "timestamp_millis",
                           lambda s, out: runner.latest_updates(s, out, ["user_id", "window_start"])),
    "user_window_fan_out": (streams.start_user_window_counts_fan_out, "user_events", "timestamp_millis", lambda s, out: s.read.parquet(out)),
    "click_sessions": (streams.start_click_sessions, "clickstream", "event_time", lambda s, out: runner.read_batches(s, f"{out}/sessions")),
    "inactivity_counts": (streams.start_inactivity_counts, "user_events", "timestamp_millis", runner.read_batches),
    "order_enrich": (None, "shop_orders", "created_at", runner.read_batches),
    "order_counters": (streams.start_order_counters, "shop_orders", "created_at",
                       lambda s, out: streams.final_totals(s, f"{out}/counters", ["orders_processed", "large_orders"])),
    "log_error_count": (streams.start_log_error_count, "log_lines", "line_no", lambda s, out: streams.final_totals(s, out, ["error_lines"])),
}
PARTS = 4


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restarted_job_ends_like_one_run(spark, data_root, scratch, name):
    start, table, order, results = JOBS[name]
    root = os.path.join(data_root, "sf0.001")
    if start is None:
        lookup = records.stored_lookup(spark.read.parquet(os.path.join(root, "product_feed_lines.parquet")))

        def start(orders, *rest, **options):
            return streams.start_order_enrich(orders, lookup, *rest, **options)

    stored = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    rows = stored.orderBy(order).limit(600).toArrow()
    found = []
    for stops in ([PARTS], [2, PARTS]):
        base = os.path.join(scratch, f"run-{len(stops)}")
        os.makedirs(f"{base}/in")
        done = 0
        for stop in stops:
            for k in range(done, stop):  # in order of event time, so no row is late in either run
                path, at = f"{base}/in/part-{k}.parquet", time.time() - 1000 + k
                pq.write_table(rows.slice(k * len(rows) // PARTS, (k + 1) * len(rows) // PARTS - k * len(rows) // PARTS), path)
                os.utime(path, (at, at))
            if done:
                forget_last_commit(f"{base}/checkpoint")
            start(runner.folder_stream(spark, f"{base}/in", stored.schema), f"{base}/out", f"{base}/checkpoint", trigger={"availableNow": True}).awaitTermination()
            done = stop
        found.append(sorted((repr(r.asDict() | {"batch": None}) for r in results(spark, f"{base}/out").collect())))
    assert found[0] and found[0] == found[1]
