"""Session settings the jobs rely on, and the shared working folder.

Every job works in UTC instants and relies on ANSI arithmetic, so that an
integer overflow fails the job instead of wrapping. Jobs that must cut
lineage or keep streaming state write under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); it is read from the session and never
invented here.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Largest join side, as measured at run time, that adaptive execution may broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024
# Rows handed to a Python worker at once, in bytes: a batch is held by the executor and by the worker, often several times over.
BATCH_BYTES = 4 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session options every job in this library assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Broadcast only what has been measured: no broadcast from size estimates
    # at planning time; adaptive execution broadcasts a side once its built
    # size is known to be under the bound.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    # Repeated keys are well-formed JSON; the last value wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of input.

    Never fewer than two per core; adaptive execution coalesces partitions
    that turn out small, so erring high only costs scheduling.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def size_shuffles(spark: SparkSession, input_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Set ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``."""
    n = shuffle_partitions_for(input_bytes, spark.sparkContext.defaultParallelism, target_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return n


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would not
    survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts "
            "need a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/riverbed/{name}-{uuid.uuid4().hex[:12]}"


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Mark a function of (spark, table folder) as a job: it runs with the settings of ``prepare``."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        prepare(spark)
        return fn(spark, root)

    return run
