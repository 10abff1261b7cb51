"""The filter audit against running the filters one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from riverbed.llm.filter_audit import document_filter_audit

# Documents invented for this test, each failing some of the filters.
LONG = " ".join(f"w{k}" for k in range(220))
TEXTS = [None, "", LONG, LONG, f"{LONG} #", LONG.upper(), "same " * 250, "Same " * 250, "SHORT AND LOUD", "a|b", LONG, "\x0b \t"]


def failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
              "D": bool(re.search(r"[#$%&*|]", text))}
    return {name for name, failed in checks.items() if failed}


def plain_audit(documents: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    first, good, toxic, rows = {}, set(), set(), {}
    for doc, text, _ in documents:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, quality, is_toxic in labels:
        good |= {doc} if quality == 1 else set()
        toxic |= {doc} if is_toxic == 1 else set()
    for doc, text, source in documents:
        repeated = doc is not None and first[text or ""] < doc
        rows.setdefault(source or "", []).append((failures(text or "") | ({"E"} if repeated else set()), doc is not None and doc in good, doc is not None and doc in toxic))
    found = {}
    for part, own in rows.items():
        value, here = Counter(), {}
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                redundant = sum(name in r[0] for r in gone)
                left, gone = [r for r in left if name not in r[0]], gone + removed
                value[name] += len(removed)
                here["".join(order), step] = (len(left), len(removed), redundant, sum(r[0] == {name} for r in own), sum(r[1] for r in removed), sum(r[2] for r in removed))
        found |= {(part, order, step): (*counts, value[order[step - 1]]) for (order, step), counts in here.items()}
    return found


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    documents = [(rng.choice([None, *range(60)]), rng.choice(TEXTS), rng.choice(["web", "books", "", None])) for _ in range(150)]
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d in [*range(0, 60, 2), 4, 4, None]]
    docs = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, source string, mask int, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = document_filter_audit(docs, marks)
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert rows == plain_audit(documents, labels)
    assert document_filter_audit(docs.limit(0), marks).count() == 0
    unlabelled = document_filter_audit(docs, marks.limit(0)).collect()
    assert len(unlabelled) == len(rows) and not any(r.good_lost or r.toxic_lost for r in unlabelled)
