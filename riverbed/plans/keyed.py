"""Keyed jobs: per-row maps, parity routing, grouping, co-grouping, latest and
first row per key, and running counts.

All groupings are declarative aggregates with a partial step before the
shuffle. Running counts are spread over (user, hour) buckets, so a hot user's
rows are never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.aggregate import (
    count_per_element,
    earliest_per_key,
    group_values,
    latest_per_key,
    running_count,
    sum_global,
    sum_per_key,
)
from riverbed.operators.joins import cogroup
from riverbed.operators.routing import map_column, route_by_modulo, route_names, split_routes, write_routes
from riverbed.session import job
from riverbed.sources.tables import read_table

# Running counts are spread over one-hour buckets of event time.
MILLIS_PER_HOUR = 3_600_000

# --- per-row maps ------------------------------------------------------------


def double_values(events: DataFrame) -> DataFrame:
    """2 * value as a 64-bit integer; a true overflow fails the job (ANSI arithmetic)."""
    return map_column(events, "doubled", (F.col("value") * F.lit(2)).cast("bigint"), keep=["event_id", "value"])


@job
def double_values_query(spark: SparkSession, root: str) -> DataFrame:
    return double_values(read_table(spark, root, "user_events", ["event_id", "value"]))


DOUBLE_VALUES_SQL = "SELECT event_id, value, value * 2 AS doubled FROM user_events"


def square_values(events: DataFrame) -> DataFrame:
    """value * value computed exactly as a 38-digit decimal, beyond the 64-bit range."""
    v = F.col("value").cast("decimal(38,0)")
    return map_column(events, "squared", (v * v).cast("decimal(38,0)"), keep=["event_id", "value"])


@job
def square_values_query(spark: SparkSession, root: str) -> DataFrame:
    return square_values(read_table(spark, root, "user_events", ["event_id", "value"]))


SQUARE_VALUES_SQL = """
SELECT event_id, value, CAST(CAST(value AS HUGEINT) * value AS DECIMAL(38, 0)) AS squared FROM user_events
"""

# --- parity routing ------------------------------------------------------------

# Names of the parity outputs, by route index.
PARITY_NAMES = ("even", "odd")


def parity_outputs(events: DataFrame) -> list[DataFrame]:
    """The even and odd outputs; a NULL value goes to neither."""
    return split_routes(events.select("value"), route_by_modulo("value", 2), 2)


def parity_sums(events: DataFrame) -> DataFrame:
    """Per output with at least one value: its name, the value count and the exact sum."""
    even, odd = parity_outputs(events)
    sums = [sum_global(out, "value", "total", "n").select(F.lit(name).alias("parity"), "n", "total")
            for name, out in zip(PARITY_NAMES, (even, odd))]
    return sums[0].unionByName(sums[1])


def parity_sums_single_pass(events: DataFrame) -> DataFrame:
    """The same result as ``parity_sums`` from one aggregation keyed by route."""
    routed = events.where(F.col("value").isNotNull()).select(
        route_names(route_by_modulo("value", 2), PARITY_NAMES).alias("parity"),
        "value",
    )
    return routed.groupBy("parity").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))


def run_parity_routes(events: DataFrame, output: str) -> None:
    """Write the routed rows to one folder per output (``route=even``, ``route=odd``)."""
    write_routes(events, route_by_modulo("value", 2), PARITY_NAMES, output)


@job
def parity_sums_query(spark: SparkSession, root: str) -> DataFrame:
    return parity_sums_single_pass(read_table(spark, root, "user_events", ["value"]))


PARITY_SUMS_SQL = """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, count(*) AS n, sum(value) AS total
FROM user_events WHERE value IS NOT NULL GROUP BY 1
"""

# --- grouping ------------------------------------------------------------------


def group_order_amounts(orders: DataFrame) -> DataFrame:
    """Every amount of each product in one ascending list, NULLs first, with its length."""
    g = group_values(orders, "product_id", "amount", "amounts", count_name="n_orders")
    return g.select("product_id", "n_orders", "amounts")


@job
def group_order_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    return group_order_amounts(read_table(spark, root, "shop_orders", ["product_id", "amount"]))


GROUP_ORDER_AMOUNTS_SQL = """
SELECT product_id, count(*) AS n_orders, list(amount ORDER BY amount ASC NULLS FIRST) AS amounts
FROM shop_orders GROUP BY product_id
"""


def cogroup_user_values_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user in either input with the bag of event values and of order amounts."""
    return cogroup({"event_values": events, "order_amounts": orders}, "user_id",
                   {"event_values": "value", "order_amounts": "amount"})


@job
def cogroup_user_values_orders_query(spark: SparkSession, root: str) -> DataFrame:
    return cogroup_user_values_orders(
        read_table(spark, root, "user_events", ["user_id", "value"]),
        read_table(spark, root, "shop_orders", ["user_id", "amount"]),
    )


COGROUP_USER_VALUES_ORDERS_SQL = """
WITH e AS (SELECT user_id, list(value ORDER BY value ASC NULLS FIRST) AS l FROM user_events GROUP BY user_id),
     o AS (SELECT user_id, list(amount ORDER BY amount ASC NULLS FIRST) AS l FROM shop_orders GROUP BY user_id),
     k AS (SELECT user_id FROM user_events UNION SELECT user_id FROM shop_orders)
SELECT k.user_id, coalesce(e.l, []::BIGINT[]) AS event_values, coalesce(o.l, []::DOUBLE[]) AS order_amounts
FROM k LEFT JOIN e ON k.user_id IS NOT DISTINCT FROM e.user_id
       LEFT JOIN o ON k.user_id IS NOT DISTINCT FROM o.user_id
"""


def user_value_totals(events: DataFrame) -> DataFrame:
    """Rows and exact value sum per user (0 when every value is NULL)."""
    return sum_per_key(events, "user_id", "value", "total", count_name="n_events")


@job
def user_value_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return user_value_totals(read_table(spark, root, "user_events", ["user_id", "value"]))


USER_VALUE_TOTALS_SQL = """
SELECT user_id, count(*) AS n_events, coalesce(sum(value), 0) AS total FROM user_events GROUP BY user_id
"""


def count_per_event_type(events: DataFrame) -> DataFrame:
    """Occurrences of each distinct type value, compared exactly."""
    return count_per_element(events, "type", "n")


@job
def count_per_event_type_query(spark: SparkSession, root: str) -> DataFrame:
    return count_per_event_type(read_table(spark, root, "user_events", ["type"]))


COUNT_PER_EVENT_TYPE_SQL = "SELECT type, count(*) AS n FROM user_events GROUP BY type"

# --- latest, first and running per key ---------------------------------------


def latest_event_per_user(events: DataFrame) -> DataFrame:
    """Each user's event with the greatest time; ties go to the greatest event_id."""
    latest = latest_per_key(events.where(F.col("user_id").isNotNull()), "user_id", ["timestamp_millis", "event_id"],
                            ["event_id", "type", "timestamp_millis", "value"])
    return latest.select("user_id", "event_id", "type", "timestamp_millis", "value")


@job
def latest_event_per_user_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_event_per_user(
        read_table(spark, root, "user_events", ["user_id", "event_id", "type", "timestamp_millis", "value"])
    )


LATEST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, type, timestamp_millis, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_millis DESC, event_id DESC) AS rn
  FROM user_events WHERE user_id IS NOT NULL
) WHERE rn = 1
"""


def running_count_per_user(events: DataFrame) -> DataFrame:
    """Each event with 1 + the number of its user's earlier events (by time, then id)."""
    rows = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "timestamp_millis")
    hour = F.floor(F.col("timestamp_millis") / F.lit(MILLIS_PER_HOUR))
    counted = running_count(rows, "user_id", ["timestamp_millis", "event_id"], hour)
    return counted.select("event_id", "user_id", "timestamp_millis", "running_count")


@job
def running_count_per_user_query(spark: SparkSession, root: str) -> DataFrame:
    return running_count_per_user(read_table(spark, root, "user_events", ["event_id", "user_id", "timestamp_millis"]))


RUNNING_COUNT_PER_USER_SQL = """
SELECT event_id, user_id, timestamp_millis,
       row_number() OVER (PARTITION BY user_id ORDER BY timestamp_millis, event_id) AS running_count
FROM user_events WHERE user_id IS NOT NULL
"""


def first_delivery_per_click(clicks: DataFrame) -> DataFrame:
    """One row per click_id: the delivery with the smallest ingest_time.

    Copies delivered at the same instant should be identical; if they are
    not, the remaining columns (NULLs first) decide, so the choice is stable.
    """
    first = earliest_per_key(clicks, "click_id", ["ingest_time", "user_id", "url", "event_time"],
                             ["user_id", "url", "event_time", "ingest_time"])
    return first.select("click_id", "user_id", "url", "event_time", "ingest_time")


@job
def first_delivery_per_click_query(spark: SparkSession, root: str) -> DataFrame:
    return first_delivery_per_click(
        read_table(spark, root, "clickstream", ["click_id", "user_id", "url", "event_time", "ingest_time"])
    )


FIRST_DELIVERY_PER_CLICK_SQL = """
SELECT click_id, user_id, url, event_time, ingest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id
                               ORDER BY ingest_time, user_id NULLS FIRST, url NULLS FIRST, event_time NULLS FIRST) AS rn
  FROM clickstream
) WHERE rn = 1
"""
