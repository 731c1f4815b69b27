"""Alignment of two tokenizers over a corpus: which tokens of one overlap which of the other.

Both tokenizers cut the same bytes, so each stretch between two neighbouring cuts of either links one
token of side A with one of side B. Counting an id pair's links over the whole corpus goes out of core:

1. Tasks align blocks of documents and sort each block's links by B id, then A id. The links go to
   shards by B id, one compressed run for each block and shard: its pairs with their totals, and
   which documents hold them.
2. The runs' totals are merged by a heap, a bounded number of runs at a time, until each shard has
   one run of counts. In that order a B id's pairs are neighbours, which gives its highest count.
3. Each shard's counts meet the runs again, in bounded groups, and each run returns what its links
   add to its documents. A last step adds this up for each block.

A pair that every document holds costs one entry per run. A shard's counts are bounded by the two
vocabularies, not by the corpus.

Defined results: texts that are null, empty or not restored exactly by both tokenizers have no tokens:
zeros, and an empty digest. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabtally.llm.byte_tokens import shared_encoder
from tabtally.session import new_folder
from tabtally.sources.tables import read_table

SHARDS = 64
#: Bytes of text in a block, pairs in a compressed chunk of a run, and runs that one task merges or counts.
BLOCK, CHUNK, RUNS = 2_000_000, 8192, 256
STATS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length in compressed chunks, each after its own size."""
    out = []
    for start in range(0, len(columns[0]), CHUNK):
        data = zstandard.compress(b"".join(column[start : start + CHUNK].tobytes() for column in columns), 1)
        out += [struct.pack("<II", len(data), min(CHUNK, len(columns[0]) - start)), data]
    return b"".join(out)


def chunks(data: bytes, *kinds: str) -> Iterator[list[np.ndarray]]:
    """The chunks that `packed` wrote, as columns of these types."""
    at = 0
    while at < len(data):
        size, rows = struct.unpack_from("<II", data, at)
        plain, start, columns = zstandard.decompress(data[at + 8 : at + 8 + size]), 0, []
        for kind in kinds:
            columns.append(np.frombuffer(plain, kind, rows, start))
            start += rows * np.dtype(kind).itemsize
        yield columns
        at += 8 + size


def unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    found = list(chunks(data, *kinds))
    return [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.empty(0, kind) for kind in kinds]


class Aligner:
    """Aligns texts word by word, since neither side's tokens reach across the space before a word.

    Remembers each word's alignment, and forgets all beyond `limit` words or eight times as many links.
    """

    def __init__(self, path_a: str, path_b: str, limit: int = 500_000):
        self.a, self.b, self.limit = shared_encoder(path_a, special=False), SentencePieceProcessor(model_file=path_b), limit
        self.bytes_a = [self.a.bytes_of.get(at, b"") for at in range(max(self.a.bytes_of) + 1)]
        names = [self.b.id_to_piece(at) for at in range(len(self.b))]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(at) else name.replace("▁", " ").encode() for at, name in enumerate(names)]
        self.apart = not any("▁" in name.lstrip("▁") for name in names)
        self.long_a, self.long_b = (np.array([*map(len, table)], np.int64) for table in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.shown = np.array([f"{at}{mark}".encode() for mark in ",|;" for at in range(self.size)], object)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {"": 0}  # code 0 stands for words without tokens of their own
        self.digested = [b""]
        self.numbers = np.zeros((1, 5), np.int64)  # of each word: tokens of A and B, groups, links, start of its links
        self.links, self.used = np.empty(1 << 16, np.uint64), 0

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both sides' ids of a space and a text; none unless both sides restore it."""
        data, a, b = b" " + text.encode("utf-8", "surrogatepass"), self.a.encode(f" {text}"), self.b.encode(text, num_threads=1)
        same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side all words' ids, end to end, and where each word's stop."""
        if len(words) > 1 and (found := self.encode(" ".join(words)))[0]:
            ends = np.cumsum([len(word.encode("utf-8", "surrogatepass")) + 1 for word in words])
            sides = [(np.array(ids, np.int64), table) for ids, table in zip(found, (self.long_a, self.long_b), strict=True)]
            return [(ids, np.searchsorted(np.cumsum(table[ids]), ends, side="right")) for ids, table in sides]
        both = [*map(self.encode, words)]
        return [(np.array([x for pair in both for x in pair[side]], np.int64), np.cumsum([len(pair[side]) for pair in both])) for side in (0, 1)]

    def learn(self, words: list[str]) -> None:
        """Remember words, or a whole text, that no white space around them could join."""
        (a, stop_a), (b, stop_b) = self.encode_words(words)
        ends_a, ends_b = np.cumsum(self.long_a[a]), np.cumsum(self.long_b[b])
        joint = np.isin(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.flatnonzero(joint), np.flatnonzero(np.isin(ends_b, ends_a, assume_unique=True))
        ends = np.union1d(ends_a, ends_b)
        with_a, with_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = (b[with_b] << 48 | a[with_a] << 32).astype(np.uint64)

        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        line = np.empty(len(a) + len(b), np.int64)  # ids in the order of the digest, each with the mark after it
        line[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + joint * self.size
        closes = np.zeros(len(b), np.int64)
        closes[last_b] = 2 * self.size
        line[np.arange(len(b)) + np.append(last_a, 0)[group_b] + 1] = b + closes
        shown, stops = self.shown[line].tolist(), (stop_a + stop_b).tolist()
        self.digested += [b"".join(shown[start:stop]) for start, stop in zip([0, *stops], stops, strict=False)]

        stop_groups, stop_links = np.searchsorted(last_a, stop_a), np.searchsorted(with_a, stop_a)
        counts = [np.diff(stop, prepend=0) for stop in (stop_a, stop_b, stop_groups, stop_links)]
        self.numbers = np.concatenate([self.numbers, np.stack([*counts, self.used + stop_links - counts[3]], axis=1)])
        self.codes.update(zip(words, range(len(self.digested) - len(words), len(self.digested)), strict=True))
        while self.used + len(links) > len(self.links):
            self.links = np.concatenate([self.links, self.links])
        self.links[self.used : self.used + len(links)] = links
        self.used += len(links)

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray]:
        """Each text's numbers of tokens, groups and links and its digest; its links as B id, A id, text number."""
        if max(len(self.codes), self.used // 8) > self.limit:
            self.forget()
        parts = [(text.split(" ") if self.apart else [text]) if text else [] for text in texts]
        words = list(chain.from_iterable(parts))
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(codes < 0)):
            unknown = [words[at] for at in new.tolist()]
            distinct = list(dict.fromkeys(unknown))
            joined = [word for word in distinct if self.apart and (word[0].isspace() or word[-1].isspace())]
            self.codes.update(dict.fromkeys(joined, 0))
            if clean := [word for word in distinct if word not in self.codes]:
                self.learn(clean)
            codes[new] = [*map(self.codes.__getitem__, unknown)]
        codes = np.split(codes, np.cumsum([*map(len, parts)])[:-1])
        for at, own in enumerate(codes):
            if not self.numbers[own, 0].all():  # a word that is joined or not restored: the whole text decides
                self.learn([texts[at]])
                codes[at] = np.array([len(self.digested) - 1])
        text_of = np.repeat(np.arange(len(texts)), [*map(len, codes)])
        numbers = self.numbers[np.concatenate(codes)]
        sums = np.zeros((len(texts), 4), np.int64)
        np.add.at(sums, text_of, numbers[:, :4])
        counts = numbers[:, 3]
        shift = numbers[:, 4] - np.cumsum(counts) + counts
        links = self.links[np.repeat(shift, counts) + np.arange(counts.sum())] | np.repeat(text_of, counts).astype(np.uint64)
        digests = [hashlib.sha256(b"".join(map(self.digested.__getitem__, own.tolist()))[:-1]).hexdigest() if n_a else "" for own, n_a in zip(codes, sums[:, 0], strict=True)]
        return [(*own, digest) for own, digest in zip(sums.tolist(), digests, strict=True)], links


@cache
def shared_aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def runs_of(links: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A block's links as sorted runs: shard, pairs with totals, and each pair's documents with their links."""
    held, times = np.unique(links, return_counts=True)
    pairs, documents = (held >> np.uint64(32)).astype("<u4"), (held & np.uint64(0xFFFFFFFF)).astype("<u4")
    shard = (pairs >> np.uint32(16)) % np.uint32(SHARDS)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(SHARDS + 1))
    for at, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if low < high:
            own = order[low:high]
            distinct, first = np.unique(pairs[own], return_index=True)
            totals = np.add.reduceat(times[own], first)
            nth = np.repeat(np.arange(len(distinct)), np.diff(first, append=len(own)))
            yield at, packed(distinct, totals.astype("<i8")), packed(nth.astype("<u4"), documents[own], times[own].astype("<u4"))


def merged(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs and totals of many runs. A heap says which run's next chunk is due."""
    streams = [chunks(run, "<u4", "<i8") for run in runs]
    heap = [(int(chunk[0][0]), at, chunk) for at, stream in enumerate(streams) if (chunk := next(stream, None))]
    heapq.heapify(heap)
    done, waiting, kept = [], [], 0
    while heap:
        _, at, chunk = heap[0]
        waiting.append(chunk)
        if following := next(streams[at], None):
            heapq.heapreplace(heap, (int(following[0][0]), at, following))
        else:
            heapq.heappop(heap)
        if heap and sum(len(pairs) for pairs, _ in waiting) < 2 * kept + 64 * CHUNK:
            continue
        pairs, totals = (np.concatenate(column) for column in zip(*waiting, strict=True))
        pairs, where = np.unique(pairs, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, where, totals)
        ready = np.searchsorted(pairs, heap[0][0]) if heap else len(pairs)  # no later chunk holds a smaller pair
        done.append((pairs[:ready], sums[:ready]))
        waiting, kept = [(pairs[ready:], sums[ready:])], len(pairs) - ready
    return tuple(np.concatenate(column) for column in zip(*done, strict=True)) if done else (np.empty(0, "<u4"), np.empty(0, "<i8"))


def corpus_counts(runs: DataFrame, blocks: int) -> DataFrame:
    """One run of corpus-wide counts for each shard."""

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": frame["shard"][:1], "part": frame["part"][:1], "pairs": [packed(*merged(frame["pairs"].tolist()))]})

    parts = max(1, -(-blocks // RUNS))
    level = runs.select("shard", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("long").alias("part"), "pairs")
    while True:
        level = level.groupBy("shard", "part").applyInPandas(merge, "shard int, part long, pairs binary")
        if parts == 1:
            return level.drop("part")
        parts = -(-parts // RUNS)
        level = level.withColumn("part", F.col("part") % parts)


def returned(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the links of each run add to its documents: best links, and the sum of counts."""
    if runs.empty:
        return pd.DataFrame({"block": [], "added": []})
    pairs, totals = unpacked(counts["pairs"].iloc[0], "<u4", "<i8")
    sides = pairs >> np.uint32(16)
    first = np.flatnonzero(np.diff(sides, prepend=np.uint32(0xFFFFFFFF)))
    best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(pairs)))
    added = []
    for own, postings in zip(runs["pairs"], runs["documents"], strict=True):
        at = np.searchsorted(pairs, unpacked(own, "<u4", "<i8")[0])
        nth, documents, times = unpacked(postings, "<u4", "<u4", "<u4")
        held, where = np.unique(documents, return_inverse=True)
        hits, sums = np.zeros(len(held), np.int64), np.zeros(len(held), np.int64)
        np.add.at(hits, where, times * best[at][nth])
        np.add.at(sums, where, times * totals[at][nth])
        added.append(packed(held, hits, sums))
    return pd.DataFrame({"block": runs["block"], "added": added})


def total(rows: pd.DataFrame, added: pd.DataFrame) -> pd.DataFrame:
    """A block's documents with what all shards returned for them."""
    sums = np.zeros((2, len(rows)), np.int64)
    rows = rows.sort_values("nth")
    for data in added["added"]:
        documents, *values = unpacked(data, "<u4", "<i8", "<i8")
        sums[:, documents] += values
    return rows.assign(n_best=sums[0], count_sum=sums[1])[[column.split()[0] for column in RESULT.split(", ")]]


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of `path_a` (byte-level BPE) and `path_b` (SentencePiece) overlap in each `doc_id, text` row.

    `n_best` are the links whose id pair is their B id's most frequent one in the corpus, ties included;
    `count_sum` adds up the corpus-wide counts of the links' pairs.
    """
    schema = f"kind string, block long, nth int, {STATS}, shard int, pairs binary, documents binary"
    names = [column.split()[0] for column in schema.split(", ")]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block = shared_aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        waiting, size = [], 0

        def finished() -> pd.DataFrame:
            found, links = aligner.align([text for _, text in waiting])
            rows = [("document", block, nth, doc_id, *own, None, None, None) for nth, ((doc_id, _), own) in enumerate(zip(waiting, found, strict=True))]
            rows += [("run", block, None, None, None, None, None, None, None, *run) for run in runs_of(links)]
            whole = dict.fromkeys(("nth", "doc_id", "n_a", "n_b", "n_groups", "n_links", "shard"), "Int64")
            return pd.DataFrame(rows, columns=names).astype(whole)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                waiting.append((None if pd.isna(doc_id) else int(doc_id), text))
                size += len(text or "") + 100
                if size >= BLOCK:
                    yield finished()
                    waiting, size, block = [], 0, block + 1
        if waiting:
            yield finished()

    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "alignment")
    documents.select("doc_id", "text").mapInPandas(align, schema).write.partitionBy("kind").parquet(folder)
    aligned = spark.read.schema(schema).parquet(folder)
    runs, rows = aligned.where("kind = 'run'"), aligned.where("kind = 'document'").select("block", "nth", *(column.split()[0] for column in STATS.split(", ")))
    blocks = rows.where("nth = 0").count()
    parts = max(1, -(-blocks // RUNS))
    counts = corpus_counts(runs, blocks).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = runs.select("shard", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"), "block", "pairs", "documents")
    added = dealt.groupBy("shard", "part").cogroup(counts.groupBy("shard", "part")).applyInPandas(returned, "block long, added binary")
    return rows.groupBy("block").cogroup(added.groupBy("block")).applyInPandas(total, RESULT)


def align_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary, both in `folder`, cut each document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
