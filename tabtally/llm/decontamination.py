"""Documents that hold passages of a benchmark, found by SimHash windows as long as the items.

Where a document shares a run of five words with an item, windows of the item's length are laid
around that run and given a 128-bit SimHash. Fingerprints are looked up by 32 blocks of four bits:
any two within 31 differing bits agree in a block, so none within that radius is missed. What is
found is compared exactly, by the weighted Jaccard similarity of the runs of five words.

Defined results: null or empty texts and items match nothing; items of fewer than five words match
as one run; repeated items each match; of several windows for an item the most similar, first one is
reported. The benchmark is taken in blocks of bounded size, each sent to every task in turn.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.words import WordHashes, mix, shingles
from tabtally.sources.tables import read_table

WORDS = WordHashes()
SHINGLE, SIMILARITY = 5, 0.8
BITS, BLOCKS, RADIUS = 128, 32, 31
MATCHES = "array<struct<item_id:long,start:int,similarity:double>>"
ITEMS_AT_ONCE = 20_000


def fingerprint(runs: np.ndarray) -> np.ndarray:
    """The SimHash of a window's runs, as BLOCKS four-bit numbers; a repeated run counts each time."""
    bits = np.unpackbits(np.stack([runs, mix(runs + np.uint64(1))], axis=1).view(np.uint8), axis=1)
    packed = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(runs))
    return np.stack([packed >> 4, packed & 15], axis=1).ravel()


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of runs."""
    (x, n), (y, m) = (np.unique(runs, return_counts=True) for runs in (left, right))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (len(left) + len(right) - shared))


class PassageIndex:
    """Items by the runs that they hold, and their fingerprints by length, block and value."""

    def __init__(self, items: list[tuple[int, str | None]]):
        found = [(item_id, hashes) for item_id, text in items if len(hashes := WORDS.of(text))]
        self.ids = [item_id for item_id, _ in found]
        self.lengths = [len(hashes) for _, hashes in found]
        self.runs = [shingles(hashes, SHINGLE) for _, hashes in found]
        self.prints = [fingerprint(runs) for runs in self.runs]
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, runs in enumerate(self.runs):
            for block, value in enumerate(self.prints[i].tolist()):
                self.blocks[self.lengths[i], block, value].append(i)
            for at, run in enumerate(runs.tolist()):
                self.places[min(SHINGLE, self.lengths[i])][run].append((self.lengths[i], at))
        self.blocks = dict(self.blocks)
        self.places = {size: dict(places) for size, places in self.places.items()}
        self.known = {size: np.zeros(1 << 20, bool) for size in self.places}
        for size, places in self.places.items():
            self.known[size][np.fromiter(places, np.uint64) >> np.uint64(44)] = True

    def near(self, length: int, window: np.ndarray) -> set[int]:
        """Items of this length within RADIUS bits of the window's fingerprint."""
        own = fingerprint(window)
        met = {i for block, value in enumerate(own.tolist()) for i in self.blocks.get((length, block, value), ())}
        return {i for i in met if int(np.bitwise_count(own ^ self.prints[i]).sum()) <= RADIUS}

    def matches(self, text: str | None) -> list[dict]:
        """The text's best window for each item that reaches SIMILARITY."""
        hashes = WORDS.of(text)
        best: dict[int, tuple[float, int]] = {}
        for size, places in self.places.items():
            if len(hashes) < size:
                continue
            runs = shingles(hashes, size)
            windows = set()
            for at in np.flatnonzero(self.known[size][runs >> np.uint64(44)]).tolist():
                for length, place in places.get(int(runs[at]), ()):
                    last = max(0, len(hashes) - length)
                    # At the similarity asked for, edits shift a run by at most a fifth of the item.
                    shift = length // 5
                    windows.update((length, min(max(at - place + x, 0), last)) for x in range(-shift, shift + 1))
            for length, start in sorted(windows):
                window = runs[start : start + length - size + 1]
                for i in self.near(length, window):
                    if (score := similarity(window, self.runs[i])) >= SIMILARITY and score > best.get(i, (0.0, 0))[0]:
                        best[i] = score, start
        return [{"item_id": self.ids[i], "start": start, "similarity": score} for i, (score, start) in sorted(best.items())]


def benchmark_matches(benchmark: DataFrame, text: Column) -> Column:
    """`item_id, start, similarity` of each benchmark item (`item_id, text`) that a text holds.

    `start` counts the words before the passage; words of punctuation alone do not count.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = 1 + items.count() // ITEMS_AT_ONCE

    def look_up(part: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = items.sparkSession.sparkContext.broadcast([tuple(row) for row in rows])
        built: list[PassageIndex] = []

        @F.pandas_udf(MATCHES)
        def found(texts: pd.Series) -> pd.Series:
            if not built:
                built.append(PassageIndex(index.value))
            return pd.Series([built[0].matches(text) for text in texts], dtype=object)

        return found(text)

    return reduce(F.concat, map(look_up, range(parts)))


def find_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage's item and place."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return documents.select("doc_id", F.inline(benchmark_matches(benchmark, F.col("text"))))
