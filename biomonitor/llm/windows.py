"""Hashes of words and of runs of consecutive words, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_KNOWN_WORDS = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordCodes(dict):
    """Word -> 64-bit hash, kept for words that recur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive codes."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.full(count, np.uint64(size))
    for offset in range(size):
        hashes = hashes * MULTIPLIER + codes[offset:offset + count]
    return mix(hashes)
