"""Data metrics: named counters and distributions, collected with the data.

``observed`` attaches the metrics to a DataFrame that keeps flowing to its
sink, so they cost no extra pass; Spark fills the ``Observation`` when the
first action on that DataFrame finishes. ``metrics_row`` computes the same
aggregates as a one-row DataFrame when the metrics themselves are the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def counter(condition: Column | None = None) -> Column:
    """Rows meeting ``condition`` (all rows without one); NULL counts as false."""
    if condition is None:
        return F.count(F.lit(1))
    return F.count_if(F.coalesce(condition, F.lit(False)))


def distribution(value: Column, prefix: str) -> dict[str, Column]:
    """count, sum, min, max and mean of a numeric expression."""
    return {
        f"{prefix}_count": F.count(value),
        f"{prefix}_sum": F.coalesce(F.sum(value), F.lit(0)).cast("bigint"),
        f"{prefix}_min": F.min(value).cast("bigint"),
        f"{prefix}_max": F.max(value).cast("bigint"),
        f"{prefix}_mean": F.avg(value).cast("double"),
    }


def observed(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """The same rows with the metrics attached; read them from the Observation after an action."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(n) for n, c in metrics.items()]), obs


def observed_stream(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> DataFrame:
    """Named metrics on a streaming DataFrame, reported per micro-batch in the query progress."""
    return df.observe(name, *[c.alias(n) for n, c in metrics.items()])


def metrics_row(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """The metrics as a one-row DataFrame."""
    return df.agg(*[c.alias(n) for n, c in metrics.items()])
