"""Words of texts: lower-cased A-Z, cut at ASCII white space, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """Hashes of the words met so far; starts anew when it holds ``most``.

    Long words aren't kept, so it takes 50 MB at most.
    """

    most, longest = 250_000, 64

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def words_of(text: bytes) -> list[bytes]:
    """Words between bytes 0x20 and 0x09-0x0D, with A-Z lower-cased."""
    return text.lower().split()


def hash_words(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values; each salt gives another function."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
