"""Topics: every message once and in order, also when a job stops while it publishes."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riverbed.plans import publishing, streams
from riverbed.sinks.topics import TopicWriter, read_topic, topic_messages
from riverbed.sources.arrivals import arrivals_stream, run_to_end
from riverbed.streaming import runner
from tests.test_streams import at, write_arrivals


def contents(spark, topic: str) -> list[str]:
    return sorted(bytes(r.value).decode() for r in read_topic(spark, topic).collect())


def forget_last_commit(checkpoint: str) -> None:
    """What a checkpoint looks like when its query stopped after publishing a micro-batch, before noting it as done."""
    done = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(done) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(done, name)):
            os.remove(os.path.join(done, name))


def check_offsets(topic) -> None:
    for r in topic.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"),
                                            F.count_distinct("offset").alias("places")).collect():
        assert (r.first, r.last, r.places) == (0, r.n - 1, r.n)


def test_files_count_only_when_committed(spark, scratch):
    messages = topic_messages(spark.createDataFrame([(f"m{k}", f"u{k % 5}") for k in range(50)], "v string, k string"), "v", "k")
    batches = messages.toArrow().to_batches()
    stopped, done, again = (TopicWriter(scratch, None) for _ in range(3))
    stopped.write(iter(batches))  # never committed
    first = done.write(iter(batches))
    done.commit([first, None], 0)
    again.commit([again.write(iter(batches))], 0)  # the same micro-batch once more
    done.commit([done.write(iter(batches[:1]))], 3)  # micro-batches in between had no messages
    topic = read_topic(spark, scratch)
    assert topic.count() == 50 + batches[0].num_rows
    check_offsets(topic)
    assert topic.groupBy("key").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0


@pytest.mark.parametrize("stopped_early", [False, True])
def test_relay_rate_and_tokens_are_published_once(spark, scratch, stopped_early):
    # Messages invented for this test, in two parts with a restart in between.
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    schema = "topic string, partition int, offset long, value binary, timestamp timestamp, data binary, publish_time timestamp"
    rows = [("relay-in", b"one"), ("tokens", b"a,b,a"), ("relay-in", b"\xff"), ("tokens", b"a"), ("relay-in", b"two"), ("tokens", b"b")]
    rows = [(topic, 0, k, bytearray(v), at(k), bytearray(v), at(k * 60)) for k, (topic, v) in enumerate(rows)]
    jobs = {"relay": publishing.publish_uppercase_relay, "rate": publishing.publish_message_rate, "tokens": publishing.publish_token_counts}
    for start, part in ((0, rows[:3]), (3, rows[3:])):
        write_arrivals(spark, source, [[r] for r in part], schema, start=start)
        for name, job in jobs.items():
            checkpoint = os.path.join(scratch, f"{name}-checkpoint")
            if start and stopped_early:
                forget_last_commit(checkpoint)
            job(runner.folder_stream(spark, source, schema), os.path.join(scratch, name), checkpoint, {"availableNow": True}).awaitTermination()
    assert contents(spark, os.path.join(scratch, "relay")) == ["ONE", "TWO"]
    assert contents(spark, os.path.join(scratch, "tokens")) == ["a=2", "a=3", "b=1", "b=2"]
    rate = contents(spark, os.path.join(scratch, "rate"))
    assert len(rate) == len(set(rate)) == 4 and all(label.endswith("count = 1") for label in rate)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_order_confirmations(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    found = publishing.stream_order_confirmations_query(spark, root).persist()
    check_offsets(found)
    orders = spark.read.parquet(os.path.join(root, "shop_orders.parquet")).select("order_id", "user_id", "amount", "created_at")
    published = found.select(*orders.columns)
    assert published.exceptAll(orders.distinct()).count() == 0 and found.count() == orders.select("order_id").distinct().count()
    place = {}
    for user, partition, _, created in sorted(found.where("user_id is not null").select("user_id", "partition", "offset", "created_at").collect()):
        before = place.setdefault(user, (partition, created))
        assert before[0] == partition and before[1] <= created
        place[user] = partition, created
    found.unpersist()


def test_stored_arrivals_go_on_after_a_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(os.path.join(root, "user_events.parquet"))

    def start():
        rows = arrivals_stream(spark, root, "user_events", ["event_id", "value"], "ingest_time", timedelta(days=5))
        return runner.start(rows, f"{scratch}/checkpoint", foreach_batch=runner.batch_writer(f"{scratch}/out"))

    query = start()
    while len(query.recentProgress) < 2:
        query.awaitTermination(0.2)
    query.stop()
    run_to_end(start())
    rows = runner.read_batches(spark, f"{scratch}/out")
    assert rows.drop("batch").exceptAll(table.select("event_id", "value", "ingest_time")).count() == 0 and rows.count() == table.count()
    spans = rows.groupBy("batch").agg(F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last")).orderBy("batch").collect()
    assert len(spans) > 4 and all(a.last < b.first for a, b in zip(spans, spans[1:], strict=False))


def test_running_count_of_a_hot_user_goes_on_after_a_restart(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "checkpoint"))
    os.makedirs(source)
    schema = "event_id long, user_id string, timestamp_millis long, ingest_time timestamp"
    # Invented events: one user has most rows of every micro-batch, and some have no user.
    rows = [(k, ["hot", "hot", "hot", f"u{k % 3}", None][k % 5], 1000 * (k % 7), at(k // 3)) for k in range(900)]
    groups = [rows[k: k + 90] for k in range(0, 900, 90)]
    for start, part in ((0, groups[:6]), (6, groups[6:])):
        if start:
            forget_last_commit(checkpoint)
        write_arrivals(spark, source, part, schema, start=start)
        events = runner.folder_stream(spark, source, schema).select(*streams.RUNNING_COUNT_COLUMNS)
        writer = streams.running_count_writer(out, "user_id", "ingest_time", ["timestamp_millis", "event_id"], full_every=4)
        runner.start(events, checkpoint, foreach_batch=writer, trigger={"availableNow": True}).awaitTermination()
    found = runner.read_routes(spark, out).select(*streams.RUNNING_COUNT_COLUMNS, "running_count")
    expected = streams.stream_running_count(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
