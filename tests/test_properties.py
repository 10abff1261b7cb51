"""Property tests: the laws the jobs promise, on generated small inputs."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbed.functions.text import tokenize_ascii, tokenize_whitespace
from riverbed.operators import routing, windows
from riverbed.plans import records

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text drawn from characters that matter to the parsers and tokenizers.
TEXT = st.text(alphabet=st.sampled_from(list('ab{}[]":,\' \t  \x1c\n1-.ßé😀nul')), max_size=30)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), max_size=25))
def test_every_record_is_good_or_dead_once(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    tagged = records.json_dead_letters(df).collect()
    assert sorted(r.line_id for r in tagged) == list(range(len(bodies)))
    for r in tagged:
        assert (r.route == "dead") == (r.raw is not None or bodies[r.line_id] is None or bodies[r.line_id] == "")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), max_size=40))
def test_routes_are_disjoint_and_complete(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    even, odd = routing.split_routes(df, routing.route_by_modulo("v", 2), 2)
    got_even, got_odd = sorted(r.v for r in even.collect()), sorted(r.v for r in odd.collect())
    assert got_even == sorted(v for v in values if v is not None and v % 2 == 0)
    assert got_odd == sorted(v for v in values if v is not None and v % 2 != 0)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["P1", "P2", "p1", "P9", ""])), max_size=30),
       st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3", " P1 "]), st.sampled_from(["A", "B", ""]),
                          st.integers(0, 3)), max_size=10))
def test_lookup_keeps_every_order(spark, products, versions):
    orders = spark.createDataFrame([(f"O{i}", p, "u", 1.0) for i, p in enumerate(products)],
                                   "order_id string, product_id string, user_id string, amount double")
    feed = spark.createDataFrame(
        [("f", i, f"{p},{c},2026-01-0{d + 1}T00:00:00Z") for i, (p, c, d) in enumerate(versions)],
        "file_path string, line_no long, line string")
    enriched = records.order_category_enrich(orders, feed).collect()
    assert sorted(r.order_id for r in enriched) == sorted(f"O{i}" for i in range(len(products)))
    listed = {p.strip() for p, _, _ in versions}
    for r in enriched:
        assert (r.product_category == "UNKNOWN") == (r.product_id not in listed)


def python_sessions(points: list[tuple[str, float]], gap: float) -> list[tuple[str, float, int]]:
    """Gaps-and-islands over (key, seconds) pairs: (key, first time, rows) per session."""
    out = []
    for key in {k for k, _ in points}:
        times = sorted(t for k, t in points if k == key)
        start, n = times[0], 1
        for prev, t in zip(times, times[1:]):
            if t - prev >= gap:
                out.append((key, start, n))
                start, n = t, 0
            n += 1
        out.append((key, start, n))
    return sorted(out)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000)), min_size=1, max_size=40))
def test_sessions_equal_gaps_and_islands(spark, points):
    base = datetime(2026, 2, 1)
    df = spark.createDataFrame([(k, base + timedelta(seconds=s)) for k, s in points], "k string, t timestamp")
    got = sorted((r.k, (r.window_start - base).total_seconds(), r.event_count)
                 for r in windows.session_counts(df, "k", "t", 1800).collect())
    assert got == python_sessions([(k, float(s)) for k, s in points], 1800)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=10))
def test_tokenizers_equal_python_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select("line", tokenize_whitespace("line").alias("w"), tokenize_ascii("line").alias("a")).collect()
    for r in rows:
        assert r.w == r.line.split()
        assert r.a == [p for p in re.split(r"[ \t\n\x0b\f\r]+", r.line) if p]
