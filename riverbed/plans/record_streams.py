"""Stream jobs over shop events and sensor messages: routing to topics, rejected
readings, alert counts and revenue with late rows.

``start_*`` functions run on any streaming source and restart from their
checkpoint. Results that depend on which rows came too late are evaluated
over the stored rows by ``riverbed.streaming.replay``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.payloads import utf8_bytes, utf8_text
from riverbed.functions.records import number_from_text
from riverbed.operators.windows import windowed_aggregate
from riverbed.plans.records import (
    CATEGORY_REVENUE_PER_HOUR_SQL,
    COMPLETED,
    SENSOR_ALERT_COUNTS_SQL,
    bad_temperatures,
    category_revenue_per_hour,
    completed_orders,
    invalid_lines,
    parse_shop_events,
    parse_temperatures,
    sensor_alert_counts,
)
from riverbed.plans.sql_parts import DUCK_EPOCH
from riverbed.plans.streams import start_sensor_alert_counts
from riverbed.session import job, work_dir
from riverbed.sources.tables import read_table
from riverbed.streaming import runner
from riverbed.streaming.replay import split_late_windowed

# --- shop events to topics -------------------------------------------------------------------


def routed_events(lines: DataFrame) -> DataFrame:
    """Each line as one message: completed orders, other events, and dead letters for all that is not one JSON object."""
    parsed = parse_shop_events(lines, keep=("line",))
    topic = F.when(~F.col("valid"), "dead-letters").when(F.col("event_type") == COMPLETED, "completed-orders").otherwise("other-events")
    return parsed.select(topic.alias("topic"), utf8_bytes("line").alias("value"))


def start_event_router(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message to the folder of its topic, each exactly once."""
    return runner.start(routed_events(lines), checkpoint, path=output, partition_by=["topic"], trigger=trigger)


@job
def stream_event_router_query(spark: SparkSession, root: str) -> DataFrame:
    """Shop events routed to topics on a stream, as a reader of the topics finds them."""
    base = work_dir(spark, "event-router")
    lines = runner.table_stream(spark, root, "shop_event_lines", ["line"])
    start_event_router(lines, f"{base}/topics", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return runner.read_batches(spark, f"{base}/topics", "value binary, topic string").select("topic", "value")


STREAM_EVENT_ROUTER_SQL = """
SELECT CASE WHEN coalesce(try(json_type(line)), '') <> 'OBJECT' THEN 'dead-letters'
            WHEN try(json_type(line, '$.event_type')) = 'VARCHAR' AND try(json_extract_string(line, '$.event_type')) = 'ORDER_COMPLETED'
            THEN 'completed-orders' ELSE 'other-events' END AS topic,
       encode(line) AS value
FROM shop_event_lines
"""

# --- readings that no job can use ---------------------------------------------------------------

REJECTED_COLUMNS = ["message_id", "topic", "sensor_id", "publish_time", "data"]


def rejected_readings(messages: DataFrame) -> DataFrame:
    """Messages of both sensor topics that hold no usable reading, unchanged."""
    ours = messages.where(F.col("topic").isin("temperature", "sensor-readings"))
    parsed = parse_temperatures(ours, keep=("message_id", "topic", "sensor_id", "publish_time"))
    plain = number_from_text(utf8_text("data"), finite=True).isNotNull()
    readable = F.when(F.col("topic") == "temperature", F.col("good")).otherwise(plain)
    return parsed.where(~readable).select(*REJECTED_COLUMNS)


def start_rejected_readings(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected messages with their raw bytes, each exactly once."""
    return runner.start(rejected_readings(messages), checkpoint, path=output, trigger=trigger)


@job
def stream_rejected_readings_query(spark: SparkSession, root: str) -> DataFrame:
    """Sensor messages that hold no usable reading, collected on a stream for repair."""
    base = work_dir(spark, "rejected-readings")
    messages = runner.table_stream(spark, root, "sensor_messages", REJECTED_COLUMNS)
    start_rejected_readings(messages, f"{base}/out", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return runner.read_batches(spark, f"{base}/out", messages.schema)


# --- window results with late rows ----------------------------------------------------------------

LATENESS = timedelta(minutes=5)


def stream_sensor_alert_counts(messages: DataFrame) -> DataFrame:
    """Alerts per sensor and five minutes over messages that were not too late."""
    marked = split_late_windowed(messages, "arrival_time", "publish_time", timedelta(minutes=5), LATENESS)
    return sensor_alert_counts(marked.where(~F.col("late")))


def start_sensor_alerts(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Alert counts that wait for late messages, in ``alerts``, and bad readings with their raw bytes, in ``bad``.

    Each has its own query and restarts from its own checkpoint.
    """
    return [start_sensor_alert_counts(messages, f"{output}/alerts", f"{checkpoint}/alerts", trigger, LATENESS),
            runner.start(bad_temperatures(messages), f"{checkpoint}/bad", path=f"{output}/bad", trigger=trigger)]


@job
def stream_sensor_alert_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_sensor_alert_counts(
        read_table(spark, root, "temperature_stream", ["message_id", "sensor_id", "data", "publish_time", "arrival_time"]))


def stream_category_revenue_per_hour(lines: DataFrame) -> DataFrame:
    """Final completed orders and revenue per category and hour of event time, without lines that came too late."""
    marked = split_late_windowed(lines, "received_at", "event_time", timedelta(hours=1), LATENESS)
    return category_revenue_per_hour(marked.where(~F.col("late")).select(F.col("event_time").alias("received_at"), "line"))


@job
def stream_category_revenue_per_hour_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_category_revenue_per_hour(read_table(spark, root, "shop_event_stream", ["event_time", "received_at", "line"]))


def start_category_revenue_per_hour(lines: DataFrame, output: str, checkpoint: str, early: str = "60 seconds",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Totals so far per category and hour, updated every ``early`` and again by late lines.

    ``start_invalid_events`` sets aside the lines that are not one JSON object.
    """
    timed = lines.withWatermark("event_time", f"{int(LATENESS.total_seconds())} seconds")
    orders = completed_orders(parse_shop_events(timed, keep=("event_time",)), keep=("event_time",))
    totals = windowed_aggregate(orders.where(F.col("order_total").isNotNull()), "product_category", "event_time", timedelta(hours=1),
                                [F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")])
    return runner.start(totals, checkpoint, output_mode="update", foreach_batch=runner.batch_writer(output),
                        trigger=trigger or {"processingTime": early})


def start_invalid_events(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every line that is not one JSON object, as it came, for repair."""
    return runner.start(invalid_lines(lines, keep=("event_time",)), checkpoint, path=output, trigger=trigger)


def _in_time(table: str, arrival: str, event_time: str, seconds: int) -> str:
    return f"""
SELECT * FROM (SELECT *, max({event_time}) OVER (ORDER BY {arrival} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
               FROM {table})
WHERE {event_time} IS NOT NULL
  AND (mark IS NULL OR time_bucket(INTERVAL {seconds} SECOND, {event_time}, {DUCK_EPOCH}) + INTERVAL {seconds + 300} SECOND > mark)
"""


STREAM_SENSOR_ALERT_COUNTS_SQL = f"""
WITH sensor_messages AS (SELECT *, 'temperature' AS topic FROM ({_in_time("temperature_stream", "arrival_time", "publish_time", 300)}))
SELECT * FROM ({SENSOR_ALERT_COUNTS_SQL})
"""

STREAM_CATEGORY_REVENUE_PER_HOUR_SQL = f"""
WITH shop_event_lines AS (
  SELECT line_id, event_time AS received_at, line FROM ({_in_time("shop_event_stream", "received_at", "event_time", 3600)}))
SELECT * FROM ({CATEGORY_REVENUE_PER_HOUR_SQL})
"""
