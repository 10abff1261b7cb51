"""The corpus pipeline over stored documents, with rows and columns added that are easily lost."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F
from riverbed.llm.language_id import identify_languages, languages_of
from riverbed.session import BATCH_BYTES, prepare


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    found = identify_languages(docs, "text", languages_of(docs)).select("lang_pred", "score", "accepted")
    assert [tuple(r) for r in found.collect()] == [("und", 0.0, False)] * 2


def test_python_workers_get_long_texts_in_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    texts = prepare(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    found = texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in found) == 3000 and max(r.size for r in found) < 2 * BATCH_BYTES
