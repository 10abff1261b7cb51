"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from riverbed.llm.lexical_search import Shard, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in documents if terms(text)]
    number, total = len(counted), sum(c.total() for _, c in counted)
    holding, wanted, found = Counter(t for _, c in counted for t in c), {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, c in counted:
            damping = 50 + 50 * c.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * damping))
                        for t in own if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


def test_search_equals_scoring_everything(spark):
    rng = random.Random(8)
    letters = [c + d for c in "abcdefghé" for d in "stuvwÉ"]  # words invented for this test

    def text(count: int) -> str:
        return "".join(rng.choice(letters[: rng.choice([6, 20, len(letters)])]) + rng.choice([" ", "  ", ".\n", "_"]) for _ in range(count))

    documents = [(i, text(rng.randint(0, 80))) for i in range(400)]
    documents += [(400 + i, "AS bt. as") for i in range(30)] + [(7, "as bt"), (7, "as bt"), (None, "as bt as"), (1000, None), (1001, ""), (1002, " ._")]
    items = [(i, text(rng.randint(1, 60))) for i in range(12)] + [(20, "As"), (20, "bt as"), (21, None), (22, ""), (None, "at?"), (23, "unheard"), (24, "as")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = [tuple(r) for r in search(docs, "doc_id", "text", queries, "item_id", "text", top=20).collect()]
    assert sorted(found, key=str) == sorted(plain_search(documents, items, 20), key=str)
    assert search(docs.limit(0), "doc_id", "text", queries, "item_id", "text").count() == 0
    assert search(docs, "doc_id", "text", queries.limit(0), "item_id", "text").count() == 0


def test_best_documents_carry_over_from_shard_to_shard():
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 5000, 90)
    wanted, everything = np.arange(0, 90, 2), []  # more terms than one step of the masks holds
    scores, keys = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in range(4):
        found = [rng.integers(0, 90, rng.integers(0, 40)) for _ in range(300)]
        shard = Shard(np.arange(300) * 4 + part, found, [len(f) + 1 for f in found], weights, 1200, 25_000)
        everything += zip((-shard.scores(np.arange(300), wanted)).tolist(), shard.keys.tolist(), strict=True)
        scores, keys = shard.best(wanted, scores, keys, 25)
    assert list(zip((-scores).tolist(), keys.tolist(), strict=True)) == sorted(e for e in everything if e[0] < 0)[:25]
