"""Encoding and decoding with a merge-type SentencePiece vocabulary.

``encode_pieces`` gives every row its ids and the text those ids spell, as the
sentencepiece library would. Words are merged by ``merges``: the best-scoring
adjacent pair of symbols first. Each Arrow batch's new words are also encoded
by the library, and a difference fails the job, so a vocabulary of another
kind cannot give wrong ids silently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import free_name, text_slices
from riverbed.llm.merges import MergeTable, WordCache, merge_words, ramps
from riverbed.session import job
from riverbed.sources.tables import read_table

SPACE = "▁"  # how pieces write a space


class PieceCoder:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        scores = np.array([self.library.get_score(i) for i in range(size)])
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in range(size) if is_byte[i]}
        usable = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        if any(SPACE in p.strip(SPACE) or (p.endswith(SPACE) and p.strip(SPACE)) for p in usable):
            raise ValueError("a piece of this vocabulary runs on into the next word")
        if len(self.byte_ids) < 256:
            raise ValueError("this vocabulary has no pieces for single bytes")
        # Symbols: ids of the vocabulary, then one for each character outside it.
        self.size = size
        self.symbol = np.arange(0x110000, dtype=np.int32) + size
        for p, i in usable.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        rank = dict(zip(range(size), np.unique(-scores, return_inverse=True)[1].tolist(), strict=True))

        def known(part: str) -> int | None:
            return usable.get(part, int(self.symbol[ord(part)]) if len(part) == 1 else None)

        pairs = [(known(p[:k]), known(p[k:]), rank[i], i) for p, i in usable.items() for k in range(1, len(p))]
        self.table = MergeTable(*np.array([x for x in pairs if None not in x], dtype=np.int64).reshape(-1, 4).T)
        self.space = int(self.symbol[ord(SPACE)])
        self.newline_alone = not any("\n" in p for p in usable)
        spelled = [b"" if special[i] else bytes([int(p[3:5], 16)]) if is_byte[i] else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(pieces)]
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.widths = np.fromiter(map(len, spelled), np.int64, size)
        self.places = np.cumsum(self.widths) - self.widths
        self.words = WordCache(self.encode_words)

    def split(self, text: str) -> list[str]:
        """Words whose pieces never run into the next; each has a space before it unless it starts with a newline."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if not self.newline_alone:
            return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] if w[0] == " " else w for w in re.findall(" +[^ \n]*|\n[^ \n]*", " " + text)]
        return text.replace("\n", " \n").split(" ")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has, checked against the library."""
        written = [SPACE + w.replace(" ", SPACE) for w in words]  # the library, too, puts a space before every text
        symbols = self.symbol[np.frombuffer("".join(written).encode("utf-32-le"), dtype=np.uint32)]
        flat, counts = merge_words(self.table, symbols, np.fromiter(map(len, written), np.int64, len(written)))
        flat, counts = self._spell_bytes(flat, counts)
        expected = self.library.encode(words, num_threads=1)
        if "" in words:  # a lone space between others
            expected[words.index("")] = [self.space]
        if (np.fromiter(map(len, expected), np.int64, len(words)) != counts).any() or (np.fromiter(chain.from_iterable(expected), np.int32) != flat).any():
            raise ValueError("the sentencepiece library encodes some words otherwise; this is no merge-type vocabulary")
        if self.newline_alone:  # these have no space before them
            led = np.fromiter((w[:1] == "\n" for w in words), bool, len(words))
            flat, counts = np.delete(flat, (np.cumsum(counts) - counts)[led]), counts - led
        return flat, counts

    def _spell_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their bytes."""
        outside = np.flatnonzero(symbols >= self.size)
        spelled = [[self.byte_ids[b] for b in chr(s).encode()] for s in (symbols[outside] - self.size).tolist()]
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[outside] = list(map(len, spelled))
        out = np.repeat(symbols, widths)
        out[ramps((np.cumsum(widths) - widths)[outside], widths[outside])] = list(chain.from_iterable(spelled))
        return out, np.diff(np.append(0, np.cumsum(widths)[np.cumsum(counts) - 1])) if len(counts) else counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.words.ids([self.split(t) for t in texts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that ids spell, without the space that encoding puts before each; ``counts`` says how many each has."""
        widths = self.widths[ids]
        data = self.letters[ramps(self.places[ids], widths)]
        ends = np.append(0, np.cumsum(widths))[np.append(0, np.cumsum(counts))]
        led = ends[:-1][(ends[1:] > ends[:-1])]
        led = led[data[led] == 32]
        data = np.delete(data, led)
        ends -= np.searchsorted(led, ends, side="left")
        raw = data.tobytes()
        try:
            raw.decode()
        except UnicodeDecodeError:  # ids that no text has
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in pairwise(ends.tolist())], pa.string())
        return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw))


@cache
def coder(model: bytes) -> PieceCoder:
    """One coder for each vocabulary and Python process, so its word cache serves all its tasks."""
    return PieceCoder(model)


def encode_pieces(df: DataFrame, text: str, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the ids of each text (no begin or end ids) and the text that they decode to.

    NULL counts as an empty text, which has no ids. Other columns pass
    through; one already called ``ids`` or ``decoded`` is replaced.
    """
    kept = df.drop(ids, decoded) if text not in (ids, decoded) else df
    schema = kept.schema
    work = free_name(kept.columns, "text")
    source = kept.select(*(F.col(f"`{c}`") for c in kept.columns), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(work))
    out = source.drop(work).select(*(F.col(f"`{f.name}`") for f in schema if f.name not in (ids, decoded)),
                                   F.array().cast("array<int>").alias(ids), F.lit("").alias(decoded)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        this = coder(model)
        for batch in text_slices(batches, work):
            found = this.encode(batch.column(work).to_pylist())
            counts, flat = np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)
            ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            arrays = [batch.column(f.name) for f in out.fields[:-2]]
            arrays += [pa.ListArray.from_arrays(ends, pa.array(flat)), this.decode(flat, counts)]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return source.mapInArrow(run, out)


def hex_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Number of ids, and digests of ids and decoded text, of every document."""
    coded = encode_pieces(documents.select("doc_id", "text"), "text", model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        hex_digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                        hex_digest(F.col("decoded")).alias("decoded_sha256"))


@job
def piece_digests_query(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document under the piece vocabulary, as digests for comparing runs."""
    from riverbed.llm.columns import tokenizer_file

    return piece_digests(read_table(spark, root, "documents", ["doc_id", "text"]), read_file(spark, tokenizer_file("piece_bpe_32k.model")))
