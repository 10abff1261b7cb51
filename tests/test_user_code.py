"""User-function jobs against brute-force Python over the same rows."""

from __future__ import annotations

import json
import os

from riverbed.plans import records, text, user_code
from tests.compare import assert_same_rows, spark_pdf


def test_map_and_predicate_match_python(spark):
    rows = [(1, "u1", "Click", 5), (2, "u1", " view", 0), (3, None, "", 7), (4, "u2", None, None), (5, "u2", "VIEW", -2),
            (6, "u3", "purchase", 4_000_000_000_000)]
    df = spark.createDataFrame(rows, "event_id long, user_id string, type string, value long")
    got = sorted(tuple(r) for r in user_code.user_function_map(df).collect())
    want = sorted((e, u, t, user_code.canonical_event_type(t), v) for e, u, t, v in rows if user_code.positive_value(v))
    assert got == want


def test_generator_matches_python(spark):
    # Made-up record bodies.
    bodies = ['{"id": "r1", "payload": "status=ok"}', '{"id": 5, "payload": {"a": [1, 2]}}', "not json", "",
              None, "[1]", '{"id": "x"} trailing', "{}", '{"ü": "straße"}']
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    got = sorted(tuple(r) for r in user_code.user_function_generate(df).collect())
    want = []
    for i, b in enumerate(bodies):
        try:
            obj = json.loads(b) if b else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            want += [(i, k, json.dumps(v, separators=(",", ":"), ensure_ascii=False)) for k, v in obj.items()]
    assert got == sorted(want)


def test_keyed_reduce_equals_builtin_latest(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = spark.read.parquet(f"{root}/product_feed_lines.parquet")
    assert_same_rows(spark_pdf(user_code.custom_keyed_reduce(feed)), spark_pdf(records.latest_product_versions(feed)))


def test_keyed_reduce_sum_equals_word_count(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{root}/corpus_lines.parquet").select("line")
    via_reduce = user_code.count_words_with(lines, lambda a, b: (a[0] + b[0],)).withColumnRenamed("n", "count")
    assert_same_rows(spark_pdf(via_reduce), spark_pdf(text.word_count(lines)))


def test_dead_letters_per_source_matches_row_level_result(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{root}/raw_records.parquet")
    got = {(r.source, r.window_start): (r.records, r.dead_letters) for r in records.dead_letters_per_source(raw).collect()}
    rows = records.json_records(raw, "body", records.RECORD_SCHEMA, keep=["source", "received_at"]).toPandas()
    rows["hour"] = rows["received_at"].dt.floor("h")
    want = {}
    for (src, hour), g in rows.groupby(["source", "hour"], dropna=False):
        want[(src, hour.to_pydatetime())] = (len(g), int((g["route"] == "dead").sum()))
    assert got == want
