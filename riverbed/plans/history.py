"""Jobs that relate rows over time: the click before an order, a product's
category periods, log records of several lines, returning users, and how
typical a word is of a file.

Looking back in time goes through ``latest_so_far``, which spreads a busy
user, product or log file over stretches of time or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.records import ISO_INSTANT_PATTERN
from riverbed.functions.text import normalize_token, tokenize_whitespace
from riverbed.operators.aggregate import busiest_keys, latest_so_far
from riverbed.operators.routing import flat_map
from riverbed.operators.windows import event_time_from_millis
from riverbed.plans.keyed import FIRST_DELIVERY_PER_CLICK_SQL, first_delivery_per_click
from riverbed.plans.records import parse_product_feed
from riverbed.plans.sql_parts import DUCK_WHITE_SPACE, DUCK_WHITE_SPACE_RUN
from riverbed.plans.text import ERROR_MARKER
from riverbed.session import job
from riverbed.sources.tables import read_table

# Days since the epoch; rows without a time come before all others.
def _day(time: str) -> Column:
    return F.coalesce(F.unix_date(F.col(time).cast("date")), F.lit(-(2**31)))


# --- the last click before an order ------------------------------------------------------


def order_last_click(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every order with the last page its buyer clicked at or before ordering.

    Orders without a buyer or an earlier click keep NULL in the click
    columns. Of clicks at one instant, the greatest click_id counts.
    """
    visits = first_delivery_per_click(clicks).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    # Orders without a buyer are told apart by their own id, so they do not gather in one task.
    placed = orders.dropDuplicates(["order_id"]).select(
        "user_id", F.when(F.col("user_id").isNull(), F.col("order_id")).alias("nobody"), F.col("created_at").alias("at"),
        F.lit(1).alias("is_order"), "order_id", F.lit(None).cast("bigint").alias("click_id"), F.lit(None).cast("string").alias("url"))
    clicked = visits.select(
        "user_id", F.lit(None).cast("string").alias("nobody"), F.col("event_time").alias("at"), F.lit(0).alias("is_order"),
        F.lit(None).cast("string").alias("order_id"), "click_id", "url")
    click = F.when(F.col("is_order") == 0, F.struct("at", "click_id", "url"))
    # Only users with very many rows are put in order day by day.
    busy = busiest_keys(clicks.select("user_id").unionByName(orders.select("user_id")), "user_id").withColumn("busy", F.lit(True))
    rows = placed.unionByName(clicked).join(F.broadcast(busy), "user_id", "left")
    seen = latest_so_far(rows, ["user_id", "nobody"], ["at", "is_order"], F.when(F.col("busy"), _day("at")), click, "click")
    return seen.where(F.col("is_order") == 1).select(
        "order_id", "user_id", F.col("at").alias("created_at"), F.col("click.click_id").alias("click_id"),
        F.col("click.url").alias("url"), F.col("click.at").alias("clicked_at"))


@job
def order_last_click_query(spark: SparkSession, root: str) -> DataFrame:
    return order_last_click(read_table(spark, root, "shop_orders", ["order_id", "user_id", "created_at"]),
                            read_table(spark, root, "clickstream", ["click_id", "user_id", "url", "event_time", "ingest_time"]))


ORDER_LAST_CLICK_SQL = f"""
WITH c AS (SELECT * FROM ({FIRST_DELIVERY_PER_CLICK_SQL}) WHERE event_time IS NOT NULL),
     o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
     m AS (SELECT order_id, max({{'t': event_time, 'id': click_id, 'url': url}}) AS k
           FROM o JOIN c ON o.user_id = c.user_id AND c.event_time <= o.created_at GROUP BY order_id)
SELECT o.*, k.id AS click_id, k.url AS url, k.t AS clicked_at FROM o LEFT JOIN m USING (order_id)
"""

# --- category periods of products ------------------------------------------------------------


def category_periods(feed_lines: DataFrame) -> DataFrame:
    """Per product, the stretches of time with one category; the last has no ``valid_to``."""
    versions = parse_product_feed(feed_lines).where("good").groupBy("product_id", "updated_at").agg(
        F.max("category").alias("category"))
    in_order = Window.partitionBy("product_id").orderBy("updated_at")
    changes = versions.withColumn("previous", F.lag("category").over(in_order)).where(
        F.col("previous").isNull() | (F.col("previous") != F.col("category")))
    return changes.select("product_id", "category", F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(in_order).alias("valid_to"))


def product_category_periods(feed_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Category periods with the orders and revenue made during each; periods without orders stay.

    Bad feed lines are left out here and listed by ``records.bad_feed_lines``.
    """
    no_time, no_text = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    periods = category_periods(feed_lines).select(
        "product_id", F.col("valid_from").alias("at"), F.lit(0).alias("is_order"), "category", "valid_to",
        F.lit(None).cast("double").alias("amount"))
    sold = orders.dropDuplicates(["order_id"]).where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "product_id", F.col("created_at").alias("at"), F.lit(1).alias("is_order"), no_text.alias("category"),
        no_time.alias("valid_to"), "amount")
    period = F.when(F.col("is_order") == 0, F.struct("at", "category", "valid_to"))
    placed = latest_so_far(periods.unionByName(sold), "product_id", ["at", "is_order"], _day("at"), period, "period")
    return placed.where(F.col("period").isNotNull()).groupBy("product_id", "period").agg(
        F.sum("is_order").cast("bigint").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
    ).select("product_id", "period.category", F.col("period.at").alias("valid_from"), "period.valid_to", "orders", "revenue")


@job
def product_category_periods_query(spark: SparkSession, root: str) -> DataFrame:
    return product_category_periods(read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]),
                                    read_table(spark, root, "shop_orders", ["order_id", "product_id", "amount", "created_at"]))


PRODUCT_CATEGORY_PERIODS_SQL = rf"""
WITH f AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^{DUCK_WHITE_SPACE}+|{DUCK_WHITE_SPACE}+$', '', 'g')) AS p
  FROM product_feed_lines WHERE NOT starts_with(line, 'product_id,')
), v AS (
  SELECT p[1] AS product_id, max(p[2]) AS category,
         CAST(CASE WHEN regexp_matches(p[3], '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN p[3] ELSE p[3] || 'Z' END AS TIMESTAMPTZ) AS t
  FROM f WHERE len(p) >= 3
    AND regexp_full_match(p[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
  GROUP BY 1, 3
), c AS (
  SELECT * FROM (SELECT *, lag(category) OVER (PARTITION BY product_id ORDER BY t) AS p FROM v) WHERE p IS DISTINCT FROM category
), w AS (
  SELECT product_id, category, t AS valid_from, lead(t) OVER (PARTITION BY product_id ORDER BY t) AS valid_to FROM c
), o AS (SELECT DISTINCT order_id, product_id, amount, created_at FROM shop_orders)
SELECT w.product_id, category, valid_from, valid_to, count(order_id) AS orders, coalesce(sum(amount), 0) AS revenue
FROM w LEFT JOIN o ON o.product_id = w.product_id AND created_at >= valid_from AND (valid_to IS NULL OR created_at < valid_to)
GROUP BY ALL
"""

# --- log records of several lines ----------------------------------------------------------------

# Lines of one log file that are looked at together.
LINES_PER_STRETCH = 100_000
_WHITE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def log_error_signatures(lines: DataFrame) -> DataFrame:
    """Kinds of error records: how many, their further lines, hosts and time span.

    A line that starts with an instant opens a record, and the lines up to
    the next one belong to it. Errors are of one kind if their opening lines
    are equal apart from the instant and the digits.
    """
    stamp = F.regexp_extract("line", r"^([^\p{IsWhite_Space}\x1c-\x1f]+)", 1)
    instant = F.when(F.regexp_like(stamp, F.lit(ISO_INSTANT_PATTERN)), stamp.try_cast("timestamp"))
    message = F.regexp_replace(F.expr("substring(line, length(stamp) + 1)"), f"^{_WHITE}+", "")
    read = lines.select("file_path", "line_no", "line", stamp.alias("stamp"), instant.alias("instant"))
    read = read.select(
        "file_path", "line_no", "instant", F.regexp_like("line", F.lit(r"[^\p{IsWhite_Space}\x1c-\x1f]")).alias("filled"),
        F.when(F.col("line").contains(ERROR_MARKER), F.regexp_replace(message, "[0-9]+", "#")).alias("signature"))
    opening = F.when(F.col("instant").isNotNull(), F.struct("line_no", "signature"))
    stretch = F.floor(F.col("line_no") / F.lit(LINES_PER_STRETCH))
    assembled = latest_so_far(read, "file_path", ["line_no"], stretch, opening, "record")
    opens = F.col("instant").isNotNull()
    return assembled.where(F.col("record.signature").isNotNull()).groupBy(F.col("record.signature").alias("signature")).agg(
        F.count_if(opens).alias("records"), F.count_if(~opens & F.col("filled")).alias("trace_lines"),
        F.count_distinct(F.get(F.split("file_path", "/", -1), 1)).alias("hosts"),
        F.min("instant").alias("first_seen"), F.max("instant").alias("last_seen"))


@job
def log_error_signatures_query(spark: SparkSession, root: str) -> DataFrame:
    return log_error_signatures(read_table(spark, root, "log_lines", ["file_path", "line_no", "line"]))


LOG_ERROR_SIGNATURES_SQL = rf"""
WITH s AS (
  SELECT *, regexp_extract(line, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}}))({DUCK_WHITE_SPACE}|$)', 1) AS i
  FROM log_lines
), r AS (
  SELECT *, max(CASE WHEN i <> '' THEN line_no END) OVER (PARTITION BY file_path ORDER BY line_no) AS rec FROM s
), o AS (
  SELECT file_path, line_no AS rec, CAST(i AS TIMESTAMPTZ) AS t,
         regexp_replace(regexp_replace(substr(line, length(i) + 1), '^{DUCK_WHITE_SPACE}+', ''), '[0-9]+', '#', 'g') AS signature
  FROM s WHERE i <> '' AND contains(line, 'ERROR')
)
SELECT signature, count(*) FILTER (WHERE i <> '') AS records,
       count(*) FILTER (WHERE i = '' AND NOT regexp_full_match(line, '{DUCK_WHITE_SPACE}*')) AS trace_lines,
       count(DISTINCT split_part(file_path, '/', 2)) AS hosts, min(t) AS first_seen, max(t) AS last_seen
FROM r JOIN o USING (file_path, rec) GROUP BY signature
"""

# --- words typical of a file -------------------------------------------------------------------------


def file_word_weights(lines: DataFrame) -> DataFrame:
    """Each file's words with their share of the file times the log of how rare they are among files."""
    words = flat_map(lines, tokenize_whitespace("line"), "raw", keep=["file_path"]).select(
        "file_path", normalize_token("raw").alias("word")).where(F.col("word") != "")
    counts = words.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    sizes = counts.groupBy("file_path").agg(F.sum("occurrences").alias("size"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select(F.count_distinct("file_path")).scalar()
    weight = F.col("occurrences") / F.col("size") * F.log(all_files / F.col("files"))
    return counts.join(sizes, "file_path").join(spread, "word").select(
        "file_path", "word", "occurrences", "files", weight.alias("weight"))


@job
def file_word_weights_query(spark: SparkSession, root: str) -> DataFrame:
    return file_word_weights(read_table(spark, root, "corpus_lines", ["file_path", "line"]))


FILE_WORD_WEIGHTS_SQL = f"""
WITH w AS (
  SELECT file_path, trim(lower(w), '.,!?') AS word
  FROM (SELECT file_path, unnest(regexp_split_to_array(line, '{DUCK_WHITE_SPACE_RUN}')) AS w FROM corpus_lines)
), c AS (SELECT file_path, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1, 2),
t AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, sum(occurrences) OVER (PARTITION BY file_path) AS size FROM c)
SELECT file_path, word, occurrences, files,
       occurrences / size * ln((SELECT count(DISTINCT file_path) FROM corpus_lines) / files) AS weight
FROM t
"""

# --- returning users ------------------------------------------------------------------------------------


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Per starting week, how many of its users have an event in each later week."""
    weeks = events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.date_trunc("week", event_time_from_millis("timestamp_millis")).alias("week")).distinct()
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = started.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size)


@job
def weekly_user_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return weekly_user_retention(read_table(spark, root, "user_events", ["user_id", "timestamp_millis"]))


WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, (timestamp_millis // 86400000 + 3) // 7 AS week FROM user_events WHERE user_id IS NOT NULL),
     c AS (SELECT user_id, min(week) AS cohort FROM w GROUP BY 1),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT make_timestamptz((cohort * 7 - 3) * 86400000000) AS cohort_week, CAST(week - cohort AS INTEGER) AS weeks_later,
       count(*) AS users, any_value(cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, week
"""
