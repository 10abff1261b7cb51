"""How the filters of a corpus act on each other, for every order they can run in.

A document's failed filters are a mask, so a table of counts by mask says all
that any order of the filters does. A document leaves at the first step whose
filter it fails: with the step of each filter in each order as a matrix, and a
second matrix that is 0 where a mask has a filter and infinite where not, the
removal steps are the product of the two in (minimum, plus) arithmetic.
Weighted counts of these steps give what each filter removes, what it would
have removed had no other come before, and its Shapley value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import job
from riverbed.sources.tables import read_table

NEVER = np.int64(1 << 30)
# The mask's bit for a text that a smaller id has too, after the four that a text shows by itself.
REPEATED = 1 << 4
WORD_BREAK = r"[\x20\x09-\x0D]+"


def step_matrix(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters (a row lists its filters by step), and the step, from 1, of each filter in each order."""
    orders = np.array(list(permutations(range(filters))), dtype=np.int64).reshape(-1, filters)
    return orders, np.argsort(orders, axis=1) + 1


def removal_steps(masks: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The step at which each mask (rows) leaves in each order (columns); ``NEVER`` for the mask without a failure."""
    failed = masks[:, None] >> np.arange(steps.shape[1]) & 1
    cost = np.where(failed == 1, 0, NEVER)
    return np.minimum((cost[:, None, :] + steps[None]).min(axis=2), NEVER)


def audit(masks: np.ndarray, weights: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Counts by order (rows) and step (columns).

    ``weights`` has a row for each kind of document to count and a column for
    each mask: all documents, then any others, whose removals are ``lost``.
    """
    orders, steps = step_matrix(filters)
    leaves = removal_steps(masks, steps)
    every = np.arange(len(orders))
    removed = np.zeros((len(weights), len(orders), filters + 1), dtype=np.int64)
    for mask, step in enumerate(leaves):
        at = np.minimum(step, filters + 1) - 1
        removed[:, every, at] += weights[:, mask, None]
    removed = removed[:, :, :filters]
    failing = masks[:, None] >> np.arange(filters) & 1
    total = weights[0] @ failing  # documents that fail each filter
    alone = weights[0] @ (failing * (failing.sum(axis=1) == 1)[:, None])
    value = np.zeros(filters, dtype=np.int64)
    np.add.at(value, orders, removed[0])
    return {"kept": weights[0].sum() - removed[0].cumsum(axis=1), "removed": removed[0], "redundant": total[orders] - removed[0],
            "unique_fails": alone[orders], "lost": removed[1:], "shapley": value[orders]}


def audit_filters(counts: DataFrame, part: str, mask: str, documents: str, lost: Sequence[str], letters: str) -> DataFrame:
    """The audit of every part, from a table of counts by part and mask (bit k is set where filter k fails).

    ``documents`` and the ``lost`` columns hold counts. One row per part, order
    of the filters and step. A part has at most 2^filters rows, so it fits one
    task whatever its number of documents.
    """
    names = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    columns = [documents, *lost]
    per_mask = counts.groupBy(F.col(part).alias("part"), F.col(mask).alias("mask")).agg(*(F.sum(c).cast("long").alias(f"_{c}") for c in columns))
    orders, _ = step_matrix(len(letters))
    labels = pa.array(np.repeat(["".join(letters[f] for f in o) for o in orders], len(letters)).tolist())
    step = pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders)))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(list(rows))
        weights = np.stack([own[f"_{c}"].to_numpy() for c in columns])
        found = audit(own["mask"].to_numpy().astype(np.int64), weights, len(letters))
        found |= dict(zip(lost, found.pop("lost"), strict=True))
        name = pa.array([own["part"][0].as_py()] * len(labels))
        yield pa.RecordBatch.from_arrays([name, labels, step, *(pa.array(found[n].ravel()) for n in names)],
                                         names=["part", "filter_order", "step", *names])

    return per_mask.groupBy("part").applyInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def bits(conditions: Sequence[Column]) -> Column:
    """An integer whose bit k is set where condition k holds."""
    total = F.lit(0)
    for k, condition in enumerate(conditions):
        total = total + F.when(condition, F.lit(1 << k)).otherwise(F.lit(0))
    return total


def text_failures(text: Column) -> list[Column]:
    """Too short, too repetitive, too many capitals, markup characters: failures that a text shows by itself."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < 200, F.size(F.array_distinct(words)) * 100 < F.size(words) * 50, capitals * 100 > F.length(text) * 2,
            text.rlike(r"[#$%&*|]")]


def document_filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over every document, by source.

    A and B ask for 200 words and for half of them to be distinct, C for few
    capitals, D for no markup characters, and E drops a text that a document
    with a smaller id has too. NULL texts count as empty and NULL sources as
    the empty one. Equal documents without an id are all first ones. A document
    is good or toxic if any of its labels says so; without labels it is
    neither. No documents give no rows.

    Equal texts fail the same of the first four filters, so their rows are
    summed up before their smallest id is sought.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
                              bits(text_failures(text)).alias("mask"))
    flagged = judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").na.fill(False, ["good", "toxic"])
    group = ["digest", "part", "good", "toxic"]
    rows = flagged.groupBy("doc_id", *group).agg(F.first("mask").alias("mask"), F.count("*").alias("n"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    equal = rows.groupBy(*group).agg(F.first("mask").alias("mask"), F.sum("n").alias("n"), F.min(named).alias("least"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    smallest = F.min("least.doc_id").over(Window.partitionBy("digest"))
    firsts = F.col("unnamed") + F.when(F.col("least.doc_id") == smallest, F.col("least.n")).otherwise(0)
    split = equal.withColumn("firsts", firsts).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("firsts").alias("n")),
        F.struct((F.col("mask") + REPEATED).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))).alias("c"))
    counts = split.select("part", "c.mask", "c.n", F.when(F.col("good"), F.col("c.n")).otherwise(0).alias("good_lost"),
                          F.when(F.col("toxic"), F.col("c.n")).otherwise(0).alias("toxic_lost")).where("n > 0")
    return audit_filters(counts, "part", "mask", "n", ["good_lost", "toxic_lost"], "ABCDE")


@job
def document_filter_audit_query(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in all 120 orders."""
    return document_filter_audit(read_table(spark, root, "documents", ["doc_id", "text", "source"]),
                                 read_table(spark, root, "labels", ["doc_id", "quality", "toxic"]))
