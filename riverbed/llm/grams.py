"""Hashes of words and character n-grams for many texts at once.

Texts come as their UTF-8 bytes end to end with the offsets of each text (see
``columns.text_bytes``). All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
# Space, tab, newline, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * MIX) ^ (np.arange(1, 257, dtype=np.uint64) * BASE >> np.uint64(7))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = values ^ (values >> np.uint64(32))
    values *= BASE
    values ^= values >> np.uint64(29)
    values *= MIX
    values ^= values >> np.uint64(32)
    return values


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the bytes inside words, and of those that begin one."""
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    return inside, starts


def run_hashes(data: np.ndarray, inside: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the inside bytes from each beginning to the next."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data))
    place[begins[0]:] -= np.repeat(begins, np.diff(np.append(begins, len(data))))
    powers = np.full(int(place.max()) + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    terms = BYTE_VALUES[data] * powers[place]
    terms[~inside] = 0
    return mixed(np.add.reduceat(terms, begins))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each text and in all."""
    inside, starts = word_starts(data, offsets)
    return run_hashes(data, inside, np.flatnonzero(starts)), np.append(0, np.cumsum(starts))[offsets]


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` bytes inside a text, and the text each is from."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    packed = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        packed = (packed << np.uint64(8)) | data[k: k + count]
    whole = owner[:count] == owner[size - 1:]
    return ((packed[whole] + np.uint64(size)) * MIX), owner[:count][whole]
