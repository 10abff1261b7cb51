"""Co-grouping and lookup enrichment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import BROADCAST_BYTES


def cogroup(inputs: Mapping[str, DataFrame], key: str, values: Mapping[str, str]) -> DataFrame:
    """Full outer co-grouping of any number of inputs in one shuffle.

    ``inputs`` maps an output list name to a DataFrame; ``values`` maps the
    same name to the value column to collect. The result has one row per key
    present in any input (NULL is a key of its own) and one ascending list
    per input, NULLs first and duplicates kept; an input without rows for a
    key contributes an empty list. Nothing is paired, so there is no cross
    product however many rows share a key.
    """
    tagged = None
    names = list(inputs)
    for i, name in enumerate(names):
        part = inputs[name].select(
            F.col(key).alias("__k"),
            F.lit(i).alias("__tag"),
            *[
                (F.col(values[n]) if n == name else F.lit(None)).cast(inputs[n].schema[values[n]].dataType).alias(f"__v{j}")
                for j, n in enumerate(names)
            ],
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [
        F.sort_array(F.collect_list(F.when(F.col("__tag") == j, F.struct(F.col(f"__v{j}").alias("v"))))).alias(f"__l{j}")
        for j in range(len(names))
    ]
    out = tagged.groupBy("__k").agg(*aggs)
    return out.select(
        F.col("__k").alias(key),
        *[F.transform(f"__l{j}", lambda s: s["v"]).alias(n) for j, n in enumerate(names)],
    )


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored ``df`` for broadcast only when its content measures at most ``max_bytes``.

    Values are measured as text, plus 16 bytes each for their place in a hash
    table. Beyond the bound the DataFrame is returned unmarked and joins
    shuffle both sides.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0).cast("bigint"))
    size = df.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= max_bytes else df


def lookup_enrich(facts: DataFrame, lookup: DataFrame, key: str, value: str, name: str,
                  default: str | Column = "UNKNOWN", lookup_key: str | None = None) -> DataFrame:
    """Left lookup of one value per key, with a default for a miss.

    The lookup must hold at most one row per key, so the row count of
    ``facts`` is unchanged. A NULL key or a key absent from the lookup gets
    ``default``; a present key keeps its value even when that value is empty
    or NULL. An existing column called ``name`` is replaced.

    Pass a lookup from ``bounded_broadcast``: while it is small, the facts
    are not shuffled. Otherwise Spark splits a hot key's partition.
    """
    lookup_key = lookup_key or key
    dim = lookup.select(
        F.col(lookup_key).alias("__lk"), F.col(value).alias("__lv"), F.lit(True).alias("__hit")
    )
    default_col = default if isinstance(default, Column) else F.lit(default)
    joined = facts.join(dim, facts[key] == dim["__lk"], "left")
    enriched = F.when(F.col("__hit"), F.col("__lv")).otherwise(default_col)
    keep = [c for c in facts.columns if c != name]
    return joined.select(*keep, enriched.alias(name))
