"""Passages that repeat across documents, removed everywhere but in their first document.

Every run of 13 words is hashed to 64 bits. The hashes travel packed, dealt out by value to shards of
bounded size; a shard finds each run's smallest doc_id and tells each block of documents, with a bit per
run, which of its runs came earlier. Each document then drops the words that such runs cover.

Defined results: a null or empty text has no words; a run that repeats only within one document, or
within rows of one doc_id, stays; rows without a doc_id come after all others; repeated rows get the
same answer each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.words import shingles
from tabtally.sources.tables import read_table

RUN = 13
RUNS_PER_SHARD = 2_000_000
ROWS_AT_ONCE = 512
LAST = (1 << 63) - 1


class ExactWords(dict):
    """Remembers the hash of each word, taken byte by byte as it stands."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = ExactWords()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, which is all that splitting bytes goes by."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def runs_of(words: list[bytes]) -> np.ndarray:
    """A hash for each run of RUN words."""
    return shingles(np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words)), RUN) if len(words) >= RUN else np.empty(0, np.uint64)


def covered(repeats: np.ndarray, count: int) -> np.ndarray:
    """Which of `count` words lie in a run that repeats."""
    edges = np.zeros(count + 1, np.int64)
    starts = np.flatnonzero(repeats)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + RUN, -1)
    return np.cumsum(edges[:-1]) > 0


def find_repeats(documents: DataFrame, shards: int) -> DataFrame:
    """`place, digest, shards, repeats`: for documents (`place, digest, text`) with runs that start in an
    earlier place, the shards of such runs and, for each, a bit for every run of the text there, in order."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at : at + ROWS_AT_ONCE]
                runs = [runs_of(words_of(text)) for text in rows["text"]]
                owner, runs = np.repeat(np.arange(len(runs)), [len(x) for x in runs]), np.concatenate(runs)
                shard = (runs % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                ends = np.searchsorted(shard[order], np.arange(shards + 1))
                found = []
                for number, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                    if a < b:
                        who, counts = np.unique(owner[order[a:b]], return_counts=True)
                        found.append((block, number, runs[order[a:b]].tobytes(), rows["place"].to_numpy()[who], rows["digest"].to_numpy()[who], counts))
                yield pd.DataFrame(found, columns=["block", "shard", "runs", "places", "digests", "counts"])
                block += 1

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(group["runs"]), np.uint64)
        places, digests, counts = (np.concatenate(list(group[name])) for name in ("places", "digests", "counts"))
        order = np.argsort(runs)
        first = np.flatnonzero(np.diff(runs[order], prepend=~runs[order[:1]]))
        own = np.repeat(places, counts)
        earliest = np.empty(len(runs), np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(own[order], first), np.diff(first, append=len(runs)))
        repeats, starts = own > earliest, np.cumsum(counts) - counts
        some = np.add.reduceat(repeats, starts, dtype=np.int64) > 0
        held, found, at = group["places"].map(len).to_numpy(), [], 0
        for block, many in zip(group["block"], held, strict=True):
            if len(own := at + np.flatnonzero(some[at : at + many])):
                bits = [np.packbits(repeats[starts[i] : starts[i] + counts[i]]).tobytes() for i in own]
                found.append((block, group["shard"].iloc[0], places[own], digests[own], bits))
            at += many
        return pd.DataFrame(found, columns=["block", "shard", "places", "digests", "repeats"])

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        texts: dict[tuple[int, int], tuple[list[int], list[bytes]]] = {}
        for shard, *columns in group[["shard", "places", "digests", "repeats"]].itertuples(index=False):
            for place, digest, bits in zip(*columns, strict=True):
                shards, repeats = texts.setdefault((place, digest), ([], []))
                if shards[-1:] != [shard]:  # else a repeated row
                    shards.append(shard)
                    repeats.append(bits)
        return pd.DataFrame([(*key, *found) for key, found in texts.items()], columns=["place", "digest", "shards", "repeats"])

    dealt = documents.mapInPandas(deal, "block long, shard int, runs binary, places array<long>, digests array<long>, counts array<long>")
    compared = dealt.groupBy("shard").applyInPandas(compare, "block long, shard int, places array<long>, digests array<long>, repeats array<binary>")
    every = compared.groupBy("block").applyInPandas(gather, "place long, digest long, shards array<int>, repeats array<binary>")
    return every.dropDuplicates(["place", "digest"])  # rows that repeat in other blocks


def drop_repeats(documents: DataFrame) -> DataFrame:
    """`doc_id, n_words, n_removed, kept`: the words left of each text, joined by single spaces."""
    documents = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64("text").alias("digest"))
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + characters // 6 // RUNS_PER_SHARD
    repeats = find_repeats(documents.select("place", "digest", "text"), shards)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found, bits in batch[["doc_id", "text", "shards", "repeats"]].itertuples(index=False):
                words = words_of(text)
                gone = np.zeros(len(words), bool)
                if found is not None and len(found):
                    shard = runs_of(words) % np.uint64(shards)
                    repeated = np.zeros(len(shard), bool)
                    for number, part in zip(found, bits, strict=True):
                        own = np.flatnonzero(shard == number)
                        repeated[own] = np.unpackbits(np.frombuffer(part, np.uint8), count=len(own))
                    gone = covered(repeated, len(words))
                kept = [word for word, drop in zip(words, gone.tolist(), strict=True) if not drop] if gone.any() else words
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return documents.join(repeats, ["place", "digest"], "left").select("doc_id", "text", "shards", "repeats").mapInPandas(
        keep, "doc_id long, n_words long, n_removed long, kept string"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    left = drop_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
