"""Words of a text as 64-bit hashes, with vectorised word sequences (shingles)."""

from __future__ import annotations

import numpy as np
import xxhash

PUNCTUATION = "\"'`´‘’“”„«»‹›()[]{}<>.,;:!?¡¿…*_~|/\\#$%&@+=^-–—"
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers each word's hash; forgets everything once it holds `limit` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def form(self, word: str) -> str:
        """The form of a word that is hashed: lower case, without punctuation around it."""
        return word.lower().strip(PUNCTUATION)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        form = self.form(word)
        value = self[word] = xxhash.xxh3_64_intdigest(form.encode("utf-8", "surrogatepass")) | 1 if form else 0
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words in order; words of punctuation alone are left out."""
        words = (text or "").split()
        found = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return found[found != 0]


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words; of the whole text if it is shorter, none if it is empty."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = total * MIX + hashes[at : at + count]
    return mix(total)
