"""Ids of a byte-level BPE vocabulary with word ends, for whole columns of text.

Gives what the tokenizers library gives for a JSON file whose normaliser joins
characters (NFC), drops white space and lower-cases, and whose words end in a
marked symbol. Distinct words are merged together (``merges``) and remembered
by their hashes, which the library cannot do; words with characters beyond the
Latin blocks go to the library itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

from riverbed.llm.grams import mixed, run_hashes, word_starts
from riverbed.llm.merges import BLOCK_LETTERS, LONG_WORD, MergeTable, merge_words, ramps

# Characters whose lower case and composition do not depend on their neighbours.
SIMPLE = regex.compile(r"[\x00-ɏ]*")
# Signs that end a word after a letter. An apostrophe may belong to what follows it.
IS_SIGN = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"])
IS_LETTER = np.isin(np.arange(256), [b for b in range(128) if chr(b).isalpha()])
# Ids of remembered words and the words themselves, at most, in one process: some 40 MB.
MOST_IDS, MOST_WORDS = 1 << 22, 1 << 20
# Letters of a text encoded at once.
PART_LETTERS = 1 << 20


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class HashedWords:
    """Ids of the words of one Python process, by the words' hashes. When full, words that came only once are forgotten.

    A new word has the 64-bit hash of another one in a full memory about once
    in 10^13 new words. Long words are encoded each time.
    """

    def __init__(self, encode: Callable[[str], tuple[np.ndarray, np.ndarray]], most_ids: int = MOST_IDS, most_words: int = MOST_WORDS):
        self.encode, self.most_ids, self.most_words = encode, most_ids, most_words
        self._hold(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))

    def _hold(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Know these words and no others; hashes rise, ids are end to end."""
        self.hashes, self.counts, self.ids = hashes, counts, ids
        self.places = (np.cumsum(counts) - counts).astype(np.int32)
        self.again = np.zeros(len(hashes), dtype=bool)  # words that were needed when they were known already

    def _forget(self) -> None:
        kept = self.again
        if 2 * kept.sum() > self.most_words or 2 * self.counts[kept].sum() > self.most_ids:
            kept = np.zeros(len(kept), dtype=bool)
        self._hold(self.hashes[kept], self.counts[kept], self.ids[ramps(self.places[kept], self.counts[kept])])

    def _learn(self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in blocks, so that few or many new ones take the same memory."""
        ends, start, found = np.cumsum(lengths + 1), 0, []
        while start < len(begins):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_LETTERS, side="right")))
            own = lengths[start:stop]
            letters = np.full(int(own.sum()) + len(own), 10, dtype=np.uint8)  # a newline ends a word
            letters[ramps(np.cumsum(own + 1) - own - 1, own)] = data[ramps(begins[start:stop], own)]
            found.append(self.encode(letters[:-1].tobytes().decode()))
            start = stop
        return np.concatenate([f for f, _ in found]).astype(np.int32), np.concatenate([c for _, c in found]).astype(np.int32)

    def find(self, data: np.ndarray, inside: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        if not len(begins):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.ids) > self.most_ids or len(self.hashes) > self.most_words:
            self._forget()
        lengths = np.add.reduceat(inside, begins, dtype=np.int64)
        hashes = run_hashes(data, inside, begins)
        long = np.flatnonzero(lengths > LONG_WORD)
        hashes[long] = mixed(hashes[long] + long.astype(np.uint64))  # each on its own, as only short words are told apart by hash
        hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        self.again[at[known]] = True
        places, counts, ids = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), self.ids
        places[known], counts[known] = self.places[at[known]], self.counts[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            learnt, sizes = self._learn(data, begins[first[new]], lengths[first[new]])
            places[new], counts[new] = len(ids) + np.cumsum(sizes) - sizes, sizes
            ids = np.append(ids, learnt)
            short = lengths[first[new]] <= LONG_WORD
            kept, where = new[short], at[new[short]]
            self.hashes = np.insert(self.hashes, where, hashes[kept])
            self.counts = np.insert(self.counts, where, counts[kept])
            self.again = np.insert(self.again, where, False)
            if short.all():
                self.places, self.ids = np.insert(self.places, where, places[kept]), ids
            else:
                own = ramps(places[kept], counts[kept])
                self.places = np.insert(self.places, where, len(self.ids) + np.cumsum(counts[kept]) - counts[kept])
                self.ids = np.append(self.ids, ids[own])
        counts = counts[word]
        return ids[ramps(places[word], counts)], counts


class WordPieceCoder:
    """Encoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        model = parsed["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pattern = regex.compile(rf"\n|{pattern}")
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], dtype=np.int32)
        self.last = np.array([vocabulary[c + end] for c in letters], dtype=np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(np.array([vocabulary[a] for a, _ in pairs]), np.array([vocabulary[b] for _, b in pairs]),
                                np.arange(len(pairs)), np.array([vocabulary[a + b] for a, b in pairs]))
        self.markers = [t["content"] for t in parsed["added_tokens"]]
        self.words = HashedWords(self.encode_words)

    def encode_words(self, together: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has. Words come with newlines between them."""
        words, other = [], []
        if not SIMPLE.fullmatch(together):
            words = together.split("\n")
            other = [k for k, w in enumerate(words) if not SIMPLE.fullmatch(w)]
            left = words.copy()
            for k in other:
                left[k] = ""
            together = "\n".join(left)
        size = together.count("\n") + 1
        parts = self.pattern.findall(together.lower())
        breaks = np.fromiter((p == "\n" for p in parts), bool, len(parts))  # a newline ends a word
        inside = [p.encode() for p in parts if p != "\n"]
        real = np.frombuffer(b"".join(inside), dtype=np.uint8)
        lengths = np.fromiter(map(len, inside), np.int64, len(inside))
        symbols = self.inner[real]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[real[ends]]
        flat, counts = merge_words(self.table, symbols, lengths)
        word = np.cumsum(breaks)[~breaks]
        per_word = np.bincount(word, weights=counts, minlength=size).astype(np.int64)
        if not other:
            return flat, per_word
        found = self.library.encode_batch([words[k] for k in other], add_special_tokens=False)
        pieces = np.split(flat, np.cumsum(per_word)[:-1])
        for k, e in zip(other, found, strict=True):
            pieces[k], per_word[k] = np.array(e.ids, dtype=np.int32), len(e.ids)
        return np.fromiter(chain.from_iterable(p.tolist() for p in pieces), np.int32), per_word

    def _encode(self, texts: list[str], simple: bool) -> list[np.ndarray]:
        coded = [(t.lower() if simple else t).encode() for t in texts]
        data, offsets = np.frombuffer(b"".join(coded), dtype=np.uint8), np.cumsum([0, *map(len, coded)])
        inside, starts = word_starts(data, offsets)
        if simple:  # a word is then the same with and without a comma after it
            starts[1:] |= IS_LETTER[data[:-1]] & IS_SIGN[data[1:]]
        ids, counts = self.words.find(data, inside, np.flatnonzero(starts))
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(starts))[offsets]]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the vocabulary's markers count wherever a text holds them, as in the library."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
        groups: dict[bool, list[int]] = {True: [], False: []}
        for k, text in enumerate(texts):
            if any(m in text for m in self.markers):
                found[k] = np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.int32)
            elif len(text) > 2 * PART_LETTERS and (cut := text.find(" ", PART_LETTERS)) >= 0:
                parts = []
                while cut >= 0:
                    parts.append(text[:cut])
                    text = text[cut:]
                    cut = text.find(" ", PART_LETTERS)
                found[k] = np.concatenate([self.encode([p])[0] for p in [*parts, text]])
            else:
                groups[bool(SIMPLE.fullmatch(text))].append(k)
        for simple, own in groups.items():
            for k, ids in zip(own, self._encode([texts[k] for k in own], simple) if own else [], strict=True):
                found[k] = ids
        return found


@cache
def coder(definition: str) -> WordPieceCoder:
    """One coder for each vocabulary and Python process, so its word cache serves all its tasks."""
    return WordPieceCoder(definition)
