"""Words and windows of texts as 64-bit hashes, for use inside tasks.

Texts come as UTF-8 bytes: ``bytes.split`` cuts at exactly the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return) and
``bytes.lower`` changes only A to Z.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word, computed once while it stays in memory."""

    LIMIT = 300_000  # words remembered; the memory is then emptied

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = WordHashes()


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another seed gives another random order."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found = found * _STEP + words[i : i + count]
    return mix(found)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``size`` from a start."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, length), -1)
    return np.cumsum(change[:-1]) > 0
