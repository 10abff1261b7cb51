"""Stream jobs that publish messages to a topic, and what a reader of the topic finds.

The messages suit any message sink; here they go to topics kept in files (see
``riverbed.sinks.topics``), which take each message once, also when a job is
stopped while it writes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.payloads import utf8_text
from riverbed.plans.streams import REPLAY_STRETCH, message_rate_stream, relay_rows, token_count_stream
from riverbed.session import job, work_dir
from riverbed.sinks.topics import publish_batch, read_topic, start_publishing, topic_messages
from riverbed.sources.arrivals import arrivals_stream, run_to_end
from riverbed.streaming import runner

# How long after an order its copies may still arrive.
COPIES_WITHIN = timedelta(days=1)


def publish_token_counts(messages: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish 'token=count' whenever a window's count has grown, without a key and at the window's start."""
    counts = token_count_stream(messages)
    return start_publishing(topic_messages(counts, "line", timestamp="window_start"), topic, checkpoint, "update", trigger)


def publish_uppercase_relay(messages: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every decodable value in upper case; ``streams.start_uppercase_relay`` also keeps the others."""
    return start_publishing(topic_messages(relay_rows(messages).where("valid"), "upper"), topic, checkpoint, trigger=trigger)


def publish_message_rate(messages: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each window's label once the window has closed."""
    return start_publishing(topic_messages(message_rate_stream(messages), "label", timestamp="window_start"), topic, checkpoint, trigger=trigger)


def start_order_confirmations(orders: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish one confirmation per order, keyed by user, each user's in order of ``created_at``.

    Copies of an order are dropped if they arrive within ``COPIES_WITHIN``;
    the ids of older orders leave the state.
    """
    once = orders.withWatermark("created_at", f"{COPIES_WITHIN.total_seconds():.0f} seconds").dropDuplicatesWithinWatermark(["order_id"])
    value = F.to_json(F.struct("order_id", "amount", F.unix_micros("created_at").alias("created_at")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(topic_messages(batch, value, "user_id", "created_at"), topic, batch_id)

    return runner.start(once, checkpoint, foreach_batch=publish, trigger=trigger)


def order_confirmations(spark: SparkSession, topic: str) -> DataFrame:
    """The confirmations in a topic, with their place in it."""
    order = F.from_json(utf8_text("value"), "order_id string, amount double, created_at long")
    rows = read_topic(spark, topic).select("partition", "offset", utf8_text("key").alias("user_id"), order.alias("o"))
    return rows.select("partition", "offset", "o.order_id", "user_id", "o.amount", F.timestamp_micros("o.created_at").alias("created_at"))


@job
def stream_order_confirmations_query(spark: SparkSession, root: str) -> DataFrame:
    """One confirmation per order, published from a stream of the stored orders and read back from the topic."""
    base = work_dir(spark, "order-confirmations")
    orders = arrivals_stream(spark, root, "shop_orders", ["order_id", "user_id", "amount"], "created_at", REPLAY_STRETCH)
    run_to_end(start_order_confirmations(orders, f"{base}/topic", f"{base}/checkpoint"))
    return order_confirmations(spark, f"{base}/topic")
