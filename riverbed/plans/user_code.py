"""Jobs that run user-supplied Python: a per-row mapper and predicate, a
generator with one-time setup, and a keyed reduce with a user function.

The user functions here are the library's own examples; the operators in
``riverbed.operators.udfs`` take any callable of the same shape. All of them
run on Arrow batches inside Spark tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.udfs import filter_rows_by, generate, keyed_reduce, map_rows
from riverbed.plans.records import parse_product_feed
from riverbed.session import job
from riverbed.sources.tables import read_table

# --- mapper and predicate ----------------------------------------------------------


def canonical_event_type(raw: str | None) -> str | None:
    """Map a raw event type to its canonical form: trimmed, lower-case, NULL when empty."""
    if raw is None:
        return None
    t = raw.strip().lower()
    return t or None


def positive_value(value: int | None) -> bool:
    """Keep events with a positive amount."""
    return value is not None and value > 0


def user_function_map(events: DataFrame, mapper: Callable = canonical_event_type,
                      predicate: Callable = positive_value) -> DataFrame:
    """Apply a user mapper to ``type`` (as ``event_type``) and keep rows the user predicate accepts on ``value``."""
    mapped = map_rows(events.select("event_id", "user_id", "type", "value"), "type", mapper, "event_type", "string")
    kept = filter_rows_by(mapped, "value", predicate)
    return kept.select("event_id", "user_id", "type", "event_type", "value")


@job
def user_function_map_query(spark: SparkSession, root: str) -> DataFrame:
    return user_function_map(read_table(spark, root, "user_events", ["event_id", "user_id", "type", "value"]))


# --- generator with one-time setup ----------------------------------------------------

FIELD_SCHEMA = "line_id bigint, field string, value string"


def json_field_generator() -> Callable[[dict], Iterable[dict]]:
    """Setup, run once per task: build a strict JSON decoder; return the per-row generator.

    The generator emits one row per top-level field of a record whose body is
    a JSON object, with the field's value as compact JSON text, and nothing
    for any other body.
    """
    decoder = json.JSONDecoder()

    def fields(row: dict) -> Iterable[dict]:
        body = row.get("body")
        if not body:
            return
        try:
            obj, end = decoder.raw_decode(body.strip())
        except ValueError:
            return
        if not isinstance(obj, dict) or end != len(body.strip()):
            return
        for k, v in obj.items():
            yield {"line_id": row["line_id"], "field": k, "value": json.dumps(v, separators=(",", ":"), ensure_ascii=False)}

    return fields


def user_function_generate(records: DataFrame) -> DataFrame:
    """Flatten JSON records into (line_id, field, value) rows with a user generator."""
    return generate(records.select("line_id", "body"), json_field_generator, FIELD_SCHEMA)


@job
def user_function_generate_query(spark: SparkSession, root: str) -> DataFrame:
    return user_function_generate(read_table(spark, root, "raw_records", ["line_id", "body"]))


# --- keyed reduce with a user function ------------------------------------------------------

VERSION_SCHEMA = "product_id string, updated_at timestamp, category string"


def later_version(a: tuple, b: tuple) -> tuple:
    """Of two (updated_at, category) versions, the later; ties go to the greater category."""
    return a if a >= b else b


def custom_keyed_reduce(feed_lines: DataFrame, fn: Callable[[tuple, tuple], tuple] = later_version) -> DataFrame:
    """Reduce each product's feed versions with a user function (by default: latest version wins)."""
    good = parse_product_feed(feed_lines).where("good").select("product_id", "updated_at", "category")
    return keyed_reduce(good, "product_id", ["updated_at", "category"], fn, VERSION_SCHEMA).select(
        "product_id", "category", "updated_at"
    )


@job
def custom_keyed_reduce_query(spark: SparkSession, root: str) -> DataFrame:
    return custom_keyed_reduce(read_table(spark, root, "product_feed_lines", ["file_path", "line_no", "line"]))


def count_words_with(lines: DataFrame, fn: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Word counts through the user-reduce path, for checking it against the built-in count."""
    from riverbed.functions.text import tokenize_whitespace

    words = lines.select(F.explode(tokenize_whitespace("line")).alias("word"), F.lit(1).cast("bigint").alias("n"))
    return keyed_reduce(words, "word", ["n"], fn, "word string, n bigint")
