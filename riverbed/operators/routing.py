"""Projections, filters and routing of rows to several outputs.

A route is a column; outputs are filters on it, or one write partitioned by
it, so every output comes from the same single pass over the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.functions.records import json_values_as_written


def map_column(df: DataFrame, name: str, expr: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """One output row per input row with a computed column."""
    base = [F.col(c) for c in keep] if keep is not None else [F.col(c) for c in df.columns if c != name]
    return df.select(*base, expr.alias(name))


def flat_map(df: DataFrame, array_expr: Column, name: str, keep: Sequence[str] = (), position: str | None = None,
             base: int = 0) -> DataFrame:
    """Zero or more output rows per input row from an array expression.

    ``keep`` carries columns such as the event time along; ``position``
    adds the element index (``base``-based).
    """
    if position:
        return df.select(*keep, F.posexplode(array_expr).alias("__pos", name)).select(
            *keep, (F.col("__pos") + F.lit(base)).cast("int").alias(position), name
        )
    return df.select(*keep, F.explode(array_expr).alias(name))


def key_by(df: DataFrame, key: Column | str, name: str = "key", value_columns: Sequence[str] | None = None) -> DataFrame:
    """Pair each row with a key column and its record as a struct."""
    k = F.col(key) if isinstance(key, str) else key
    cols = value_columns or df.columns
    return df.select(k.alias(name), F.struct(*cols).alias("value"))


def route_by_modulo(value: Column | str, n: int) -> Column:
    """Route index 0..n-1 as the non-negative remainder; NULL for a NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.pmod(v, F.lit(n))


def split_routes(df: DataFrame, route: Column, n: int) -> list[DataFrame]:
    """n outputs of one input: every row goes to exactly the output its route names.

    A route outside 0..n-1 fails the job; a NULL route sends the row nowhere.
    """
    checked = F.when(
        route.isNull() | route.between(0, n - 1), route
    ).otherwise(F.raise_error(F.concat(F.lit("route out of range: "), route.cast("string"))))
    routed = df.withColumn("__route", checked)
    return [routed.where(F.col("__route") == i).drop("__route") for i in range(n)]


def route_names(route: Column, names: Sequence[str]) -> Column:
    """The name of each route index; NULL for a NULL route or one without a name."""
    label = None
    for i, n in enumerate(names):
        label = F.when(route == i, F.lit(n)) if label is None else label.when(route == i, F.lit(n))
    return label


def write_routes(df: DataFrame, route: Column, names: Sequence[str], path: str, fmt: str = "parquet") -> None:
    """Write every output to its own folder ``<path>/route=<name>`` in one pass."""
    labels = route_names(route, names)
    (
        df.withColumn("route", labels)
        .where(F.col("route").isNotNull())
        .write.mode("overwrite")
        .partitionBy("route")
        .format(fmt)
        .save(path)
    )


def json_records(df: DataFrame, body: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse JSON text into a record and tag each row 'good' or 'dead'.

    A row is dead when its text is NULL, empty or not a JSON object, or when
    the parser flags it as corrupt; the raw text is kept for dead rows.
    Parsing is Spark's JSON reader: single-quoted strings are accepted, text
    after the object is ignored, and a number, boolean, object or array read
    into a string field gives its JSON text as written.
    """
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(schema)
    with_corrupt = StructType(list(schema.fields)).add("__corrupt", "string")
    parsed = F.from_json(F.col(body), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__corrupt"})
    out = df.select(*keep, F.col(body).alias("__body"), parsed.alias("__rec"))
    dead = F.col("__rec").isNull() | F.col("__rec.__corrupt").isNotNull()
    texts = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    if texts:
        out = out.withColumn("__written", json_values_as_written(F.when(~dead, F.col("__body")), texts))

    def value(name: str) -> Column:
        read = F.col(f"__rec.`{name}`")
        return F.when(read.isNotNull(), F.coalesce(F.col(f"__written.`{name}`"), read)) if name in texts else read

    return out.select(
        *keep,
        F.when(dead, F.lit("dead")).otherwise(F.lit("good")).alias("route"),
        *[F.when(~dead, value(f.name)).alias(f.name) for f in schema.fields],
        F.when(dead, F.col("__body")).alias("raw"),
    )


def dead_letter_split(tagged: DataFrame, route: str = "route") -> tuple[DataFrame, DataFrame]:
    """The good records and the dead letters of a tagged parse, as two outputs."""
    return tagged.where(F.col(route) == "good"), tagged.where(F.col(route) == "dead")


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop NULL and empty strings; blank strings such as ' ' are kept."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def filter_longer_than(df: DataFrame, column: str, length: int = 3) -> DataFrame:
    """Keep strings longer than ``length`` code points."""
    return df.where(F.length(column) > length)


def filter_rows(df: DataFrame, predicate: Column | Callable[[DataFrame], Column]) -> DataFrame:
    """Keep rows meeting a predicate; NULL counts as false."""
    cond = predicate(df) if callable(predicate) else predicate
    return df.where(F.coalesce(cond, F.lit(False)))
