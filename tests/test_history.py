"""Looking back in time, against comparing every pair of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.aggregate import busiest_keys
from riverbed.plans import history


def clicks_and_orders(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Invented rows over 40 days: "hot" has most of the clicks, and some rows lack a user or a time or come again."""
    def at(seed: int, step: int):
        return F.timestamp_seconds(F.lit(1_770_000_000) + F.pmod(F.hash("id", F.lit(seed)), F.lit(40 * 86_400 // step)) * step)

    def user(share: int):
        return F.when(F.col("id") % share != 0, F.lit("hot")).when(F.col("id") % 7 != 0, F.concat(F.lit("u"), F.col("id") % 30)).when(
            F.col("id") % 2 == 0, F.lit(""))

    clicks = spark.range(15_000).select(
        F.col("id").alias("click_id"), user(5).alias("user_id"), F.when(F.col("id") % 11 != 0, F.concat(F.lit("/"), F.col("id") % 9)).alias("url"),
        F.when(F.col("id") % 13 != 0, at(1, 600)).alias("event_time"), at(2, 1).alias("ingest_time"))
    again = clicks.where("click_id % 10 = 0").withColumn("ingest_time", F.expr("ingest_time + interval 1 hour")).withColumn("url", F.lit("/again"))
    orders = spark.range(600).select(F.concat(F.lit("O"), "id").alias("order_id"), user(2).alias("user_id"), at(3, 600).alias("created_at"))
    strange = orders.where("order_id = 'O1'").select(F.lit("no clicks").alias("order_id"), F.lit("nobody else").alias("user_id"), "created_at")
    return clicks.unionByName(again).repartition(4), orders.unionByName(orders.where("order_id like 'O1%'")).unionByName(strange)


def test_last_click_equals_comparing_all_pairs(spark):
    clicks, orders = clicks_and_orders(spark)
    assert [r.user_id for r in busiest_keys(clicks, "user_id").collect()] == ["hot"]
    first = clicks.where("url is null or url <> '/again'").select("user_id", F.struct(F.col("event_time").alias("clicked_at"), "click_id", "url").alias("c"))
    placed = orders.distinct()
    pairs = placed.join(first, (placed.user_id == first.user_id) & (F.col("c.clicked_at") <= F.col("created_at")), "left")
    expected = pairs.groupBy("order_id", placed.user_id, "created_at").agg(F.max("c").alias("c")).select(
        "order_id", "user_id", "created_at", "c.click_id", "c.url", "c.clicked_at")
    got = history.order_last_click(orders, clicks)
    rows = got.collect()
    assert got.columns == expected.columns and len(rows) == 601 and set(rows) == set(expected.collect())
    for some, others in ((orders.limit(0), clicks), (orders, clicks.limit(0))):
        assert history.order_last_click(some, others).where("click_id is not null").count() == 0


def test_last_click_moves_each_column_once(spark):
    clicks, orders = clicks_and_orders(spark)
    plan = history.order_last_click(orders, clicks)._jdf.queryExecution().executedPlan().toString()
    # A click's columns are its order of delivery too, and what days hand on goes along with the rows.
    assert "min_by" not in plan and "SortMergeJoin" not in plan
