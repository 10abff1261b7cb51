"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its hashed byte n-grams, scaled to length one.
Spherical k-means finds a few centroids for every language in a bounded sample
of labelled texts. A text gets the language of the centroid with the largest
cosine; if even that is far less than the centroid's own texts have, the text
is in none of the languages and is rejected. The cosine of short texts is
smaller, about as the root of their number of distinct n-grams, and so is what
they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import hash_fold, label_sample, release_memory, text_bytes, text_slices
from riverbed.llm.grams import byte_grams
from riverbed.session import job
from riverbed.sources.tables import read_table

BUCKETS = 1 << 13
GRAM_SIZES = (2, 3)
# Labelled texts that the centroids of one language are learned from, about.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
# A text is rejected below this share of the smallest cosine that a centroid's own texts have.
REJECTION = 0.3
UNDETERMINED = "und"
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    rarity: np.ndarray
    least: np.ndarray  # smallest accepted cosine for each centroid, for a text with one distinct n-gram


def gram_vectors(texts: pa.Array) -> np.ndarray:
    """How often each bucket's n-grams occur in each text, damped by a logarithm."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    # Digits, signs and spaces between letters all count as one space.
    data = LETTERS[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    data, offsets = data[keep], np.append(0, np.cumsum(keep))[offsets]
    counts = np.zeros(len(texts) * BUCKETS, dtype=np.int64)
    for size in GRAM_SIZES:
        grams, owner = byte_grams(data, offsets, size)
        counts += np.bincount(owner * BUCKETS + (grams >> np.uint64(51)).astype(np.int64), minlength=len(counts))
    return np.log1p(counts.reshape(len(texts), BUCKETS).astype(np.float32))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_languages(samples: dict[str, list[str]], centroids: int = CENTROIDS, rounds: int = 8) -> LanguageModel:
    """Centroids of every language in ``samples`` (language to texts); without any, every text is ``und`` and rejected."""
    if not any(samples.values()):
        return LanguageModel([], np.zeros((1, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), np.array([np.inf], np.float32))
    vectors = {lang: gram_vectors(pa.array(texts, pa.string())) for lang, texts in sorted(samples.items())}
    total = sum(map(len, vectors.values()))
    rarity = np.log1p(total / (1 + sum((v > 0).sum(axis=0) for v in vectors.values()))).astype(np.float32)
    languages, found, allowed = [], [], []
    for lang, rows in vectors.items():
        breadth = np.sqrt(np.maximum(1, (rows > 0).sum(axis=1)))
        rows = unit(rows * rarity)
        # Farthest-first starts, so that centroids begin apart.
        centres = rows[:1]
        while len(centres) < min(centroids, len(rows)):
            centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
        for _ in range(rounds):
            near = (rows @ centres.T).argmax(axis=1)
            centres = unit(np.vstack([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))]))
        best = rows @ centres.T
        for k, centre in enumerate(centres):
            own = best.argmax(axis=1) == k
            languages.append(lang)
            found.append(centre)
            allowed.append(REJECTION * (best[own, k] / breadth[own]).min(initial=1.0))
    return LanguageModel(languages, np.array(found, dtype=np.float32), rarity, np.array(allowed, dtype=np.float32))


def identify_languages(df: DataFrame, text: str, model: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to ``columns`` (all, if not given) of every row.

    A text that is NULL or has no letter is ``und`` with score 0 and not
    accepted. Columns that already have these names are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    kept = [c for c in (columns or df.columns) if c.lower() not in added]
    source = df.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])))
    schema = source.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, most_rows=128):
            texts = batch.column(text)
            vectors = gram_vectors(texts)
            breadth = np.sqrt((vectors > 0).sum(axis=1))
            cosines = unit(vectors * model.rarity) @ model.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            accepted = lettered & (score >= model.least[best] * breadth)
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        release_memory()

    return source.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """True for the quarter of the keys that no language is learned from."""
    return hash_fold(key, 4) == 2


def languages_of(documents: DataFrame) -> LanguageModel:
    """Learn from the labelled documents (doc_id, text, lang) that are not held out."""
    known = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return learn_languages(label_sample(known, "doc_id", "text", "lang", SAMPLE_PER_LANGUAGE))


@job
def document_languages_query(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    found = identify_languages(documents, "text", languages_of(documents), ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
