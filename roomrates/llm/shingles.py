"""Hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 1_000_000
# Odd multipliers that mix 64-bit hashes, from the finaliser of the SplitMix64 generator.
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """A 64-bit hash of each distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """The hash of every word; words end at blanks and at the characters 9 to 13."""
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of ``length`` words that starts at each word."""
    if len(words) < length:
        return words[:0]
    count = len(words) - length + 1
    out = mix(words[:count])
    for offset in range(1, length):
        out = mix(out * np.uint64(3) + words[offset : offset + count])
    return out


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct runs of ``length`` words in ascending order; a shorter text is one run, an empty one has none."""
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words
