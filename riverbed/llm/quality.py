"""Text quality from supervised subword embeddings.

Every hashed word and byte n-gram has a small learned vector. A text is the
average of its vectors, and a softmax layer turns that into the probability of
each class. Vectors and layer are trained by stochastic gradient descent on a
bounded sample of labelled texts. As the layer is linear, a trained model is
one number per bucket, and scoring a text is averaging these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import hash_fold, label_sample, release_memory, text_bytes, text_slices
from riverbed.llm.grams import byte_grams, word_hashes
from riverbed.session import job
from riverbed.sources.tables import read_table

BUCKET_BITS = 17
GRAM_SIZES = (3, 4)
DIMENSIONS = 8
# Labelled texts of each class that the model is trained on, about.
SAMPLE_PER_CLASS = 1500
EPOCHS = 12
REPEATED = np.uint64(0x5851F42D4C957F2D)  # stands for a word that follows itself
LEARNING_RATE = 0.5
# Text scored at once; numpy needs some hundred bytes for each.
SLICE = 1 << 18


@dataclass
class QualityModel:
    """Log-odds of the good class: the mean of the text's buckets, plus ``bias``."""

    odds: np.ndarray
    bias: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and n-gram, and the text each is from."""
    data, offsets = text_bytes(texts)
    words, before = word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(before))
    parts = [(words, owner)]
    # Pairs of equal words share one bucket, whatever the word: repetition is a sign of its own.
    again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    parts.append((np.full(len(again), REPEATED), again))
    parts += [byte_grams(data, offsets, size) for size in GRAM_SIZES]
    return np.concatenate([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for h, _ in parts]), np.concatenate([o for _, o in parts])


def train(texts: list[str], good: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Learn from texts and whether each is good; with one class only, every text gets that class's share."""
    share = (good.sum() + 1) / (len(good) + 2)
    bias = float(np.log(share / (1 - share)))
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), bias)
    rows = []
    for text in texts:
        buckets, times = np.unique(subwords(pa.array([text], pa.string()))[0], return_counts=True)
        rows.append((buckets, (times / max(1, times.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = epochs * len(rows)
    for step, k in enumerate(k for _ in range(epochs) for k in rng.permutation(len(rows))):
        buckets, weights = rows[k]
        if not len(buckets):
            continue
        rate = LEARNING_RATE * (1 - step / steps)
        mean = weights @ vectors[buckets]
        logits = mean @ layer + offset
        chance = np.exp(logits - logits.max())
        wrong = chance / chance.sum()
        wrong[int(good[k])] -= 1
        back = layer @ wrong
        layer -= rate * np.outer(mean, wrong)
        offset -= rate * 0.1 * wrong
        # A text's buckets share one error; scaled to the largest share, frequent subwords learn at the full rate.
        vectors[buckets] -= rate * np.outer(weights / weights.max(), back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(offset[1] - offset[0]))


def score_quality(df: DataFrame, text: str, model: QualityModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is good, to ``columns`` (all, if not given) of every row.

    NULL and empty texts have no subwords and get the score of the bias alone.
    A column already called ``score`` is replaced.
    """
    kept = [c for c in (columns or df.columns) if c.lower() != "score"]
    source = df.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])))
    schema = source.select(*(F.col(f"`{c}`") for c in kept), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE):
            buckets, owner = subwords(batch.column(text))
            total = np.bincount(owner, weights=model.odds[buckets], minlength=batch.num_rows)
            odds = total / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1) + model.bias
            score = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)], names=schema.names)
        release_memory()

    return source.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """True for the third of the keys whose labels are never learned from."""
    return hash_fold(key, 3) == 1


def quality_of(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the labelled documents (doc_id, text; doc_id, quality) that are not held out; of several labels the lowest counts."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").cast("string").alias("quality"))
    samples = label_sample(known, "doc_id", "text", "quality", SAMPLE_PER_CLASS, documents.select("doc_id", "text"))
    pairs = [(text, label == "1") for label, texts in sorted(samples.items()) for text in texts]
    return train([t for t, _ in pairs], np.array([g for _, g in pairs], dtype=bool))


@job
def document_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    model = quality_of(documents, read_table(spark, root, "labels", ["doc_id", "quality"]))
    found = score_quality(documents, "text", model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
