"""Record jobs: JSON shop events, the product CSV feed and its lookup, order
enrichment, batched address checks, order counters, JSON dead letters and
sensor readings.

Parsing happens in JVM expressions (Spark's JSON and VARIANT parsers,
regular expressions, casts guarded by validity tests), and every bad input
is routed to a side output with its raw text instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.payloads import utf8_text
from riverbed.functions.records import (
    delimited_fields,
    iso_date_time,
    json_number_field,
    json_object_variant,
    json_string_field,
    number_from_text,
)
from riverbed.operators.aggregate import latest_per_key
from riverbed.operators.joins import bounded_broadcast, lookup_enrich
from riverbed.operators.metrics import counter, metrics_row, observed
from riverbed.operators.routing import json_records
from riverbed.operators.udfs import accept_all, batched_call
from riverbed.operators.windows import windowed_aggregate, windowed_counts
from riverbed.plans.sql_parts import DUCK_EPOCH, DUCK_WHITE_SPACE
from riverbed.session import job
from riverbed.sources.tables import read_table

# Event type of a completed order, matched exactly (case matters).
COMPLETED = "ORDER_COMPLETED"

# --- shop events ---------------------------------------------------------------


def parse_shop_events(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Parse each line as one strict JSON object; ``valid`` is false for anything else.

    A string field is NULL when missing, null or not a JSON string; a number
    field is NULL unless the value is a JSON number (text such as "12.5" is
    not a number).
    """
    obj = json_object_variant("line")
    # The parse is produced by a generator so that it runs once per row: a
    # plain projection would be copied into every filter pushed below it.
    parsed = lines.select(*keep, F.explode(F.array(obj)).alias("__obj"))
    return parsed.select(
        *keep,
        F.col("__obj").isNotNull().alias("valid"),
        json_string_field(F.col("__obj"), "event_type").alias("event_type"),
        json_string_field(F.col("__obj"), "product_category").alias("product_category"),
        json_number_field(F.col("__obj"), "order_total").alias("order_total"),
    )


def completed_orders(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Completed orders right after parsing, projected to category and total."""
    return parsed.where(F.col("valid") & (F.col("event_type") == COMPLETED)).select(
        *keep, "product_category", "order_total"
    )


def invalid_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The lines that are not one JSON object, with their raw text."""
    return lines.where(json_object_variant("line").isNull()).select(*keep, "line")


def run_completed_order_totals(lines: DataFrame, output: str) -> int:
    """Write completed orders (``route=orders``) and invalid lines with their text (``route=invalid``) in one pass.

    Returns the number of invalid lines.
    """
    parsed = parse_shop_events(lines, keep=("line_id", "line"))
    counted, observation = observed(parsed, "shop_event_lines", {"invalid_json_lines": counter(~F.col("valid"))})
    route = F.when(~F.col("valid"), "invalid").when(F.col("event_type") == COMPLETED, "orders")
    routed = counted.select("line_id", "product_category", "order_total", F.when(~F.col("valid"), F.col("line")).alias("line"), route.alias("route"))
    routed.where("route is not null").write.mode("overwrite").partitionBy("route").parquet(output)
    return observation.get["invalid_json_lines"]


@job
def completed_order_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return completed_orders(parse_shop_events(read_table(spark, root, "shop_event_lines", ["line_id", "line"])))


# JSON validity and value types in DuckDB: json_valid() is strict JSON.
_DUCK_SHOP_EVENTS = """
WITH v AS (
  SELECT line_id, received_at, line FROM shop_event_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT line_id, received_at,
       CASE WHEN json_type(line, '$.product_category') = 'VARCHAR' THEN json_extract_string(line, '$.product_category') END AS product_category,
       CASE WHEN json_type(line, '$.order_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(line, '$.order_total') AS DOUBLE) END AS order_total
FROM v
WHERE json_type(line, '$.event_type') = 'VARCHAR' AND json_extract_string(line, '$.event_type') = 'ORDER_COMPLETED'
"""

COMPLETED_ORDER_TOTALS_SQL = f"SELECT line_id, product_category, order_total FROM ({_DUCK_SHOP_EVENTS})"


def category_revenue_per_hour(lines: DataFrame) -> DataFrame:
    """Completed-order count and revenue per category and hour of arrival."""
    orders = completed_orders(parse_shop_events(lines, keep=("received_at",)), keep=("received_at",))
    return windowed_aggregate(
        orders.where(F.col("order_total").isNotNull()), "product_category", "received_at", 3600,
        [F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")],
    )


@job
def category_revenue_per_hour_query(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue_per_hour(read_table(spark, root, "shop_event_lines", ["received_at", "line"]))


CATEGORY_REVENUE_PER_HOUR_SQL = f"""
SELECT product_category,
       time_bucket(INTERVAL 1 HOUR, received_at, {DUCK_EPOCH}) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at, {DUCK_EPOCH}) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders, CAST(sum(CAST(order_total AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM ({_DUCK_SHOP_EVENTS}) WHERE order_total IS NOT NULL
GROUP BY 1, 2, 3
"""

# --- product feed ----------------------------------------------------------------

# Every feed line starting with this prefix is a header, wherever it occurs.
HEADER_PREFIX = "product_id,"


def parse_product_feed(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Skip header lines and parse the rest; ``good`` is false for short or unparsable lines."""
    body = lines.where(~F.col("line").startswith(header_prefix))
    fields = body.select("file_path", "line_no", "line", delimited_fields("line").alias("f"))
    stamp = iso_date_time(F.get(F.col("f"), 2))
    return fields.select(
        "file_path", "line_no", "line",
        ((F.size("f") >= 3) & stamp.isNotNull()).alias("good"),
        F.get(F.col("f"), 0).alias("product_id"),
        F.get(F.col("f"), 1).alias("category"),
        stamp.alias("updated_at"),
    )


def bad_feed_lines(parsed: DataFrame) -> DataFrame:
    """Short or unparsable feed lines with their raw text."""
    return parsed.where(~F.col("good")).select("file_path", "line_no", "line")


def latest_product_versions(lines: DataFrame, on_error: str = "dead_letter") -> DataFrame:
    """Per product the version with the greatest time; ties go to the greatest category.

    Short or unparsable lines are set aside (see ``bad_feed_lines``); with
    ``on_error="fail"`` the first one fails the job instead.
    """
    parsed = parse_product_feed(lines)
    if on_error == "fail":
        parsed = fail_on_bad(parsed, "product feed line")
    good = parsed.where("good")
    latest = latest_per_key(good, "product_id", ["updated_at", "category"], ["category", "updated_at"])
    return latest.select("product_id", "category", "updated_at")


@job
def latest_product_versions_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_product_versions(read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]))


_DUCK_WS = DUCK_WHITE_SPACE
_DUCK_LATEST_PRODUCTS = rf"""
WITH f AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')) AS p
  FROM product_feed_lines WHERE NOT starts_with(line, 'product_id,')
), g AS (
  SELECT p[1] AS product_id, p[2] AS category, p[3] AS t FROM f
  WHERE len(p) >= 3
    AND regexp_full_match(p[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
), h AS (
  SELECT product_id, category,
         CAST(CASE WHEN regexp_matches(t, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ) AS updated_at
  FROM g
)
SELECT product_id, category, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, category DESC) AS rn FROM h
) WHERE rn = 1
"""

LATEST_PRODUCT_VERSIONS_SQL = _DUCK_LATEST_PRODUCTS

# --- order enrichment ----------------------------------------------------------------

# Category given to orders whose product is NULL or not in the feed.
UNKNOWN = "UNKNOWN"


def product_lookup(feed_lines: DataFrame) -> DataFrame:
    """product_id to category of its latest version: one row per listed product."""
    return latest_product_versions(feed_lines).select("product_id", "category")


def stored_lookup(feed_lines: DataFrame) -> DataFrame:
    """The product lookup, built once in the checkpoint folder and broadcast if it measures small."""
    return bounded_broadcast(product_lookup(feed_lines).checkpoint())


def order_category_enrich(orders: DataFrame, feed_lines: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Every order with the category of its product, UNKNOWN when unlisted or NULL."""
    lookup = lookup if lookup is not None else stored_lookup(feed_lines)
    enriched = lookup_enrich(orders.select("order_id", "product_id", "user_id", "amount"), lookup, "product_id",
                             "category", "product_category", default=UNKNOWN)
    return enriched.select("order_id", "product_id", "user_id", "amount", "product_category")


@job
def order_category_enrich_query(spark: SparkSession, root: str) -> DataFrame:
    return order_category_enrich(
        read_table(spark, root, "shop_orders", ["order_id", "product_id", "user_id", "amount"]),
        read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]),
    )


ORDER_CATEGORY_ENRICH_SQL = f"""
WITH lookup AS ({_DUCK_LATEST_PRODUCTS})
SELECT o.order_id, o.product_id, o.user_id, o.amount,
       CASE WHEN l.product_id IS NULL THEN 'UNKNOWN' ELSE l.category END AS product_category
FROM shop_orders o LEFT JOIN lookup l ON o.product_id = l.product_id
"""

# --- batched address check -------------------------------------------------------------


def batched_address_check(orders: DataFrame, check: Callable[[list[dict]], Sequence[bool]] = accept_all,
                          max_batch: int = 50) -> DataFrame:
    """Attach ``address_valid`` from a check called once per batch of at most ``max_batch`` orders."""
    return batched_call(orders.select("order_id", "address"), ["order_id", "address"], check, "address_valid",
                        "boolean", max_batch=max_batch, keep=["order_id", "address"])


@job
def batched_address_check_query(spark: SparkSession, root: str) -> DataFrame:
    return batched_address_check(read_table(spark, root, "shop_orders", ["order_id", "address"]))


BATCHED_ADDRESS_CHECK_SQL = "SELECT order_id, address, true AS address_valid FROM shop_orders"

# --- order counters ---------------------------------------------------------------------

# Orders strictly above this amount count as large.
LARGE_ORDER = 1000.0


def order_counter_columns(amount: str = "amount", threshold: float = LARGE_ORDER) -> dict[str, Column]:
    return {
        "orders_processed": counter(),
        "large_orders": counter(F.coalesce(F.col(amount), F.lit(0.0)) > F.lit(threshold)),
    }


def counted_orders(orders: DataFrame):
    """The orders unchanged as the main output, with both counters attached."""
    return observed(orders, "order_counters", order_counter_columns())


def order_counters(orders: DataFrame) -> DataFrame:
    return metrics_row(orders, order_counter_columns())


@job
def order_counters_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders processed and large orders (amount above 1000) over all orders."""
    return order_counters(read_table(spark, root, "shop_orders", ["amount"]))


ORDER_COUNTERS_SQL = """
SELECT count(*) AS orders_processed, count(*) FILTER (WHERE coalesce(amount, 0) > 1000) AS large_orders FROM shop_orders
"""

# --- JSON dead letters --------------------------------------------------------------------

# Fields of a parsed JSON record.
RECORD_SCHEMA = "id string, payload string"


def json_dead_letters(records: DataFrame) -> DataFrame:
    """Each record tagged 'good' (with id and payload) or 'dead' (with its raw body)."""
    return json_records(records, "body", RECORD_SCHEMA, keep=["line_id"])


def dead_letter_outputs(records: DataFrame):
    """The good records and the dead letters as two outputs of one pass, plus the malformed count."""
    tagged, obs = observed(json_dead_letters(records), "json_records",
                           {"malformed_json_count": counter(F.col("route") == "dead")})
    return tagged.where(F.col("route") == "good"), tagged.where(F.col("route") == "dead"), obs


def run_json_dead_letters(records: DataFrame, output: str) -> dict:
    """Write good records and dead letters to ``route=good`` / ``route=dead`` in one pass."""
    tagged, obs = observed(json_dead_letters(records), "json_records",
                           {"malformed_json_count": counter(F.col("route") == "dead")})
    tagged.write.mode("overwrite").partitionBy("route").parquet(output)
    return obs.get


@job
def json_dead_letters_query(spark: SparkSession, root: str) -> DataFrame:
    return json_dead_letters(read_table(spark, root, "raw_records", ["line_id", "body"]))

# --- sensor readings -------------------------------------------------------------------------

# Temperatures strictly above this value raise an alert.
ALERT_THRESHOLD = 75.0


def parse_temperatures(messages: DataFrame, keep: Sequence[str] = ("message_id", "sensor_id", "publish_time")) -> DataFrame:
    """Temperature messages as ``line``, ``good`` and ``temperature``.

    Good: valid UTF-8 that splits at commas into exactly two fields whose
    second, stripped of white space, is a number (nan and the infinities
    included).
    """
    text = utf8_text("data")
    parts = F.split(text, ",", -1)
    reading = number_from_text(F.get(parts, 1))
    return messages.select(
        *keep,
        "data",
        text.alias("line"),
        F.coalesce((F.size(parts) == 2) & reading.isNotNull(), F.lit(False)).alias("good"),
        reading.alias("temperature"),
    )


def is_alert(temperature: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    """Strictly above the threshold; NaN never is."""
    return F.coalesce((temperature > F.lit(threshold)) & ~F.isnan(temperature), F.lit(False))


def fail_on_bad(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the job on the first row whose ``good`` flag is false."""
    return parsed.where(F.when(F.col("good"), F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed {what}"))))


def temperature_messages(messages: DataFrame) -> DataFrame:
    """The messages of the temperature topic; a stream of that topic alone need not have a ``topic`` column."""
    return messages.where(F.col("topic") == "temperature") if "topic" in messages.columns else messages


def temperature_alerts(messages: DataFrame, on_error: str = "dead_letter") -> DataFrame:
    """Alert messages: message_id and the decoded line, unchanged.

    Bad readings are left out (see ``bad_temperatures``); with
    ``on_error="fail"`` the first bad reading fails the job instead.
    """
    parsed = parse_temperatures(temperature_messages(messages), keep=("message_id",))
    if on_error == "fail":
        parsed = fail_on_bad(parsed, "temperature reading")
    return parsed.where(F.col("good") & is_alert(F.col("temperature"))).select("message_id", "line")


def bad_temperatures(messages: DataFrame) -> DataFrame:
    """Temperature messages that are not readings, with their raw bytes."""
    parsed = parse_temperatures(temperature_messages(messages), keep=("message_id",))
    return parsed.where(~F.col("good")).select("message_id", "data")


def sensor_alert_counts(messages: DataFrame) -> DataFrame:
    """Alerts per sensor and five-minute window of message time."""
    parsed = parse_temperatures(temperature_messages(messages))
    alerts = parsed.where(F.col("good") & is_alert(F.col("temperature")))
    return windowed_counts(alerts, "sensor_id", "publish_time", 300, name="alerts")


@job
def sensor_alert_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return sensor_alert_counts(
        read_table(spark, root, "sensor_messages", ["message_id", "topic", "sensor_id", "data", "publish_time"])
    )


_DUCK_NUMBER = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
_DUCK_TEMPERATURES = rf"""
WITH t AS (
  SELECT message_id, sensor_id, publish_time, try(decode(data)) AS line FROM sensor_messages WHERE topic = 'temperature'
), p AS (
  SELECT *, string_split(line, ',') AS f FROM t WHERE line IS NOT NULL
), r AS (
  SELECT *, regexp_replace(f[2], '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g') AS s FROM p WHERE len(f) = 2
), g AS (
  SELECT *, TRY_CAST(s AS DOUBLE) AS temperature FROM r WHERE regexp_full_match(s, '{_DUCK_NUMBER}')
)
SELECT message_id, sensor_id, publish_time, line FROM g WHERE temperature > 75.0 AND NOT isnan(temperature)
"""

SENSOR_ALERT_COUNTS_SQL = f"""
SELECT sensor_id,
       time_bucket(INTERVAL 300 SECOND, publish_time, {DUCK_EPOCH}) AS window_start,
       time_bucket(INTERVAL 300 SECOND, publish_time, {DUCK_EPOCH}) + INTERVAL 300 SECOND AS window_end,
       count(*) AS alerts
FROM ({_DUCK_TEMPERATURES}) GROUP BY 1, 2, 3
"""

TEMPERATURE_ALERTS_SQL = f"SELECT message_id, line FROM ({_DUCK_TEMPERATURES})"


# --- aggregates over enriched orders and dead letters ---------------------------------------


def order_revenue_per_category(orders: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Orders and revenue per product category after enrichment (UNKNOWN included).

    Revenue sums the non-NULL amounts, refunds included; the hot product
    costs one partial row per task in the aggregation after the join.
    """
    enriched = order_category_enrich(orders, feed_lines)
    return enriched.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
    )


@job
def order_revenue_per_category_query(spark: SparkSession, root: str) -> DataFrame:
    return order_revenue_per_category(
        read_table(spark, root, "shop_orders", ["order_id", "product_id", "user_id", "amount"]),
        read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]),
    )


ORDER_REVENUE_PER_CATEGORY_SQL = f"""
SELECT product_category, count(*) AS orders,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS revenue
FROM ({ORDER_CATEGORY_ENRICH_SQL}) GROUP BY product_category
"""


def dead_letters_per_source(records: DataFrame) -> DataFrame:
    """Records and dead letters per source gateway and hour of arrival, with the dead share."""
    tagged = json_records(records, "body", RECORD_SCHEMA, keep=["source", "received_at"])
    counted = windowed_aggregate(tagged, "source", "received_at", 3600, [
        F.count(F.lit(1)).alias("records"),
        counter(F.col("route") == "dead").alias("dead_letters"),
    ])
    return counted.withColumn("dead_share", F.col("dead_letters") / F.col("records"))


@job
def dead_letters_per_source_query(spark: SparkSession, root: str) -> DataFrame:
    return dead_letters_per_source(read_table(spark, root, "raw_records", ["source", "received_at", "body"]))
