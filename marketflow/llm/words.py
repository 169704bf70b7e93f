"""Hashed words and word sequences of UTF-8 text, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_REMEMBERED = 1_000_000


class WordHashes(dict):
    """64-bit hash of each word, remembered between documents."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; of the whole when there are
    fewer, and nothing when there are none."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    n = len(hashes) - length + 1
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * MIX + hashes[i:i + n]
    return scramble(out)
