"""Keyed and global aggregations.

Everything here is a declarative aggregate, so Spark plans a partial
(map-side) aggregate before the shuffle and a final one after it: a hot key
costs one partial row per map task, not one task holding all of its rows.

Operators that need an order within a key (``running_count``) split rows
into (key, time bucket) groups: a small per-key table of bucket totals
carries counts from earlier buckets, and each bucket is then processed on
its own. A hot key is thereby spread over all of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_global(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_if_global(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """One row with the number of rows meeting ``condition``; 0 when none do."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias(name))


def count_per_element(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency of each distinct value; NULL is one value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def count_per_key(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key, ignoring the values."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total",
                count_name: str | None = None, empty_as_zero: bool = True) -> DataFrame:
    """Exact keyed sum of a numeric column; 0 when every value is NULL."""
    total = F.sum(value)
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast(df.schema[value].dataType))
    aggs = [total.alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def sum_global(df: DataFrame, value: str, name: str = "total", count_name: str = "n") -> DataFrame:
    """Sum without a default: an input with no values gives no row at all."""
    return (
        df.where(F.col(value).isNotNull())
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias(name))
        .where(F.col(count_name) > 0)
    )


def group_values(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "values",
                 count_name: str | None = None) -> DataFrame:
    """All values of each key in one ascending list, NULLs first, duplicates kept.

    Values are wrapped in a struct so that NULLs survive ``collect_list``.
    The collect runs partially on the map side; one key's list is one row,
    so it must fit in a task's memory.
    """
    collected = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    out = df.groupBy(*_cols(keys)).agg(collected.alias("__vs"))
    out = out.withColumn(name, F.transform("__vs", lambda s: s["v"])).drop("__vs")
    if count_name:
        out = out.withColumn(count_name, F.size(name).cast("bigint"))
    return out


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    ``order`` lists the ordering columns, most significant first; the last
    ones break ties. Planned as a partial aggregate, so each map task sends
    one candidate per key to the shuffle.
    """
    keys = _cols(keys)
    columns = list(columns) if columns else [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, *[F.col("__best")[c].alias(c) for c in columns])


def earliest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key."""
    keys = _cols(keys)
    columns = list(columns) if columns else [c for c in df.columns if c not in keys]
    # The least order tuple holds all columns itself, so they are not moved a second time beside it.
    best = F.min(F.struct(*order)) if set(columns) <= set(order) else F.min_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, *[F.col("__best")[c].alias(c) for c in columns])


def key_struct(keys: Sequence[str]) -> Column:
    """All key columns as one struct.

    Struct equality treats NULL fields as equal, so a plain equi-join on it
    is NULL-safe and keeps hash partitioning on the same expression that
    later windows and aggregations use: no second shuffle.
    """
    return F.struct(*[F.col(k) for k in keys])


def running_count(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], bucket: Column,
                  name: str = "running_count", weight: str | None = None) -> DataFrame:
    """Attach 1, 2, ... n to each key's rows in ``order``, spread over time buckets.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of
    the first ordering column). Rows are summed per (key, bucket); a small
    per-key window over those sums gives each bucket its offset, and the rows
    of a bucket are numbered on their own. With ``weight`` the result is the
    running sum of that column instead (NULL counts as 0).

    Equal rows travel as one row with their number and are spread out again
    at the end, so a burst of copies is not sorted in one task. They are
    gathered per input partition, which bounds how many one row stands for.
    Different rows of one key and bucket are sorted together, on disk if need be.
    """
    keys = _cols(keys)
    amount = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    d = (
        df.withColumn("__part", F.spark_partition_id())
        .groupBy(*df.columns, "__part").agg(F.count(F.lit(1)).alias("__copies"))
        .withColumn("__k", key_struct(keys)).withColumn("__b", bucket).withColumn("__w", amount)
    )
    total = F.sum(F.col("__w") * F.col("__copies"))
    before = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy("__k", "__b").agg(total.alias("__n")).select(
        "__k", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    earlier = Window.partitionBy("__k", "__b").orderBy(*order, "__part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(total.over(earlier), F.lit(0)) + F.col("__off")
    numbered = d.join(offsets, ["__k", "__b"]).withColumn("__start", start)
    copies = numbered.select(*df.columns, "__start", "__w", F.explode(F.sequence(F.lit(1).cast("bigint"), "__copies")).alias("__i"))
    running = F.col("__start") + F.col("__w") * F.col("__i")
    return copies.select(*[c for c in df.columns if c != name], (running.cast("bigint") if weight is None else running).alias(name))


def busiest_keys(df: DataFrame, key: str, rows: int = 10_000) -> DataFrame:
    """The keys that a job should spread over several tasks: those with more than about ``rows`` rows.

    Every key with a five-hundredth of the rows is among them, and there are never
    more than 1,000, so the result can be broadcast whatever the size of
    ``df``. Counting takes one pass over the key column and moves one small
    summary per task.
    """
    top = df.agg(F.call_function("approx_top_k", F.col(key), F.lit(1_000), F.lit(10_000)).alias("top"))
    return top.select(F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") > rows)).select(F.col("item").alias(key))


def latest_so_far(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], bucket: Column, value: Column,
                  name: str) -> DataFrame:
    """Attach the greatest non-NULL ``value`` among each row and the rows of its key before it in ``order``.

    ``value`` is usually a struct that starts with the ordering column, so
    the greatest one is the latest. As in ``running_count``, ``bucket`` must
    be non-decreasing in ``order``: what earlier buckets hand on comes as one
    row per key and bucket, so a hot key is spread over its buckets. A key
    whose rows all have a NULL ``bucket`` is put in order as a whole, which
    moves fewer rows if it has few.
    """
    keys = _cols(keys)
    d = df.withColumn("__b", bucket).withColumn("__v", value)
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = d.where(F.col("__b").isNotNull()).groupBy(*keys, "__b").agg(F.max("__v").alias("__latest")).select(
        *keys, "__b", F.max("__latest").over(before).alias("__v"), F.lit(False).alias("__own")).where(F.col("__v").isNotNull())
    rows = d.withColumn("__own", F.lit(True)).unionByName(handed_on, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "__b").orderBy("__own", *order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.max("__v").over(so_far)).where("__own").drop("__b", "__v", "__own")
