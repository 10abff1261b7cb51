"""Token counts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riverbed.llm.columns import tokenizer_file
from riverbed.llm.token_counts import PRE_TOKEN, SETTLED, TokenCounter, document_token_counts, every_other, surviving, surviving_long

# Texts invented for these tests; some are deliberately odd.
ODD = [None, "", " ", "a", " \n\n a  ", "x" * 700, "ab" * 400, "don't WE'LL 12² ½", "é ß İ", "日本語 テスト 😀😀", "\x1c\x1d a\x85b​ c",
       "one<|endoftext|><|endoftext|> two <|endof", "ⴰⴱ 𞤀"]


@pytest.fixture(scope="module")
def definition() -> str:
    return open(tokenizer_file("byte_bpe_50k.json")).read()


def test_counts_equal_the_library(spark, definition):
    rng = random.Random(11)
    texts = ODD + ["".join(rng.choice([" ", "\n", "the", "é", "ing", ".", "Q", "  ", "7", "aaa"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    library = Tokenizer.from_str(definition)
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(0, None, 5), (None, "a b", 5)], "doc_id long, text string, n_tokens int")
    found = document_token_counts(df, definition, limit=3).collect()
    assert len(found) == df.count()
    for doc_id, n_bytes, n_tokens, over in found:
        text = "a b" if doc_id is None else texts[doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (n_bytes, n_tokens, over) == (len(text.encode()), expected, expected > 3), text
    assert document_token_counts(df.limit(0), definition).count() == 0


def test_long_sequences_merge_like_short_ones(definition):
    counter, rng = TokenCounter(definition), random.Random(12)
    words = ["".join(rng.choice("abcdeth ") for _ in range(rng.randint(1, 90))).encode() for _ in range(200)] + [b"aaaaaaa", b"xx", b"y"]
    data = counter.symbols[np.frombuffer(b"".join(words), np.uint8)]
    counts = surviving(counter.table, data, np.array(list(map(len, words))))
    alone = [surviving_long(counter.table, counter.symbols[np.frombuffer(w, np.uint8)]) for w in words]
    assert counts.tolist() == alone


def test_overlapping_pairs_merge_from_the_left():
    assert every_other(np.array([1, 1, 1, 0, 1, 1, 0, 0, 1], dtype=bool)).tolist() == [True, False, True, False, True, False, False, False, True]


def test_settled_characters_split_like_the_library(definition):
    settled = [c for c in map(chr, range(0xD800)) if SETTLED.fullmatch(c)]
    text = "".join(f"x{c} {c}1{c}" for c in settled)
    library = TokenCounter(definition).splitter
    assert PRE_TOKEN.findall(text) == [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(open(tokenizer_file("word_bpe_49k.json")).read())
