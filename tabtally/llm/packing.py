"""Packing of documents into token sequences of bounded length, in the order of the table.

Each task lays its documents' tokens end to end and chooses where sequences end by dynamic
programming: over the ends of documents, sentences and words it minimises the padding plus a
penalty for each document that is cut. A monotone queue gives each end's best predecessor in
constant time. What is left at a task's end is split into powers of two, which need no padding.

Defined results: a null or empty text is one end-of-document token; repeated rows are packed as
often as they occur; a word longer than a sequence is cut inside. Sequences hold documents of one
task, so no rows move between tasks; the input's split into tasks decides the order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabtally.sources.tables import read_table

ROOM = 4096
STEP = 24
SENTENCE_COST, WORD_COST = 4, 12
#: A document with a longer word than this may also be cut at its multiples.
LONG_WORD = 128
# Characters that Python's split() takes for white space and tokenizers do not.
CONTROLS = "\x1c\x1d\x1e\x1f"
#: Lower-case Latin letters and the marks after them, which tokenizers encode apart from each other.
PARTS = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of texts. Remembers each word's ids if the tokenizer encodes words apart."""

    def __init__(self, path: str, words: int = 1_000_000):
        self.tokenizer, self.limit = Tokenizer.from_file(path), words
        encode, suffix = self.plain, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.apart = bool(suffix) and encode("Ab,; cd\n ef.") == [*encode("ab"), *encode(",;"), *encode("cd"), *encode("ef"), *encode(".")]
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.last = np.array([self.apart and (name or "").endswith(suffix) for name in names])
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.counts, self.closes = (np.empty(1 << 14, kind) for kind in (np.int64, np.int64, bool))
        self.store([""], self.ids[:0], np.zeros(1, np.int64))

    def plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Encode new words, many at once, from their letters and end marks, which many words share."""
        split = {word: match.groups() for word in words if (match := PARTS.fullmatch(word.lower()))}
        parts = [part for part in dict.fromkeys(chain.from_iterable(split.values())) if part and part not in self.codes]
        if parts:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
            self.store(parts, ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        whole = [word for word in split if word not in self.codes]
        ids, counts = self.joined(np.array([self.codes[part] for word in whole for part in split[word]], np.int64))
        self.store(whole, ids, counts.reshape(-1, 2).sum(axis=1))
        for word in words if len(split) < len(words) else ():
            if word not in self.codes:
                found = np.array(self.plain(word), np.uint32)
                self.store([word], found, np.array([len(found)]))

    def joined(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered words, end to end, and how many each has."""
        counts = self.counts[codes]
        shift = self.starts[codes] - np.cumsum(counts) + counts
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())], counts

    def store(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember words whose ids lie end to end."""
        first, last, used = len(self.codes), len(self.codes) + len(words), self.used + len(ids)
        while used > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids])
        while last > len(self.starts):
            self.starts, self.counts, self.closes = (np.concatenate([x, x]) for x in (self.starts, self.counts, self.closes))
        self.ids[self.used : used] = ids
        self.starts[first:last], self.counts[first:last] = self.used + np.cumsum(counts) - counts, counts
        self.closes[first:last] = [word.endswith((".", "!", "?", "…", "。")) for word in words]
        self.codes.update(zip(words, range(first, last), strict=True))
        self.used = used

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's ids, where its words end among them, and which of those ends close a sentence."""
        text = text or ""
        if not self.apart or any(control in text for control in CONTROLS):
            ids = np.array(self.plain(text), np.uint32)
            return ids, np.arange(1, len(ids) + 1), np.zeros(len(ids), bool)
        words = text.split()
        if len(self.codes) > self.limit:
            self.forget()
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(codes < 0)):
            unknown = [words[i] for i in new.tolist()]
            self.learn(list(dict.fromkeys(unknown)))
            codes[new] = [self.codes[word] for word in unknown]
        ids, counts = self.joined(codes)
        return ids, np.cumsum(counts), self.closes[codes]


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that words learned once stay known."""
    return Encoder(path)


def places(length: int, ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document of `length` tokens may be cut, and each cut's cost; its own end costs nothing.

    Of every STEP tokens the last sentence end counts, else the last word end.
    """
    inside = ends < length
    ends, closes = ends[inside], closes[inside]
    if len(ends):
        first = np.flatnonzero(np.diff(ends // STEP, prepend=-1))
        best = np.maximum.reduceat(ends + (closes.astype(np.int64) << 40), first)
        ends, costs = best & ((1 << 40) - 1), np.where(best >> 40, SENTENCE_COST, WORD_COST)
    else:
        costs = np.empty(0, np.int64)
    at = np.append(ends, length)
    if np.diff(at, prepend=0).max() > LONG_WORD:
        more = np.setdiff1d(np.arange(LONG_WORD, length, LONG_WORD), at)
        order = np.argsort(at := np.concatenate([ends, more, [length]]))
        return at[order], np.concatenate([costs, np.full(len(more), 4 * WORD_COST), [0]])[order]
    return at, np.append(costs, 0)


def best_ends(at: list[int], costs: list[int], room: int) -> list[int]:
    """Ends of sequences, from at[0], with the least padding plus costs.

    `at` ascends by at most `room` a step. The last end is the cheapest within `room` of at[-1].
    """
    reach, back = [at[0]] * len(at), [0] * len(at)  # reach: cost so far plus position, which padding leaves comparable
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > room:
            queue.popleft()
        back[j] = queue[0]
        reach[j] = here = reach[queue[0]] + room + costs[j]
        while queue and reach[queue[-1]] >= here:
            queue.pop()
        queue.append(j)
    j = min((j for j in range(len(at) - 1, 0, -1) if at[-1] - at[j] < room), key=lambda j: reach[j] - at[j])
    chosen = []
    while j:
        chosen.append(at[j])
        j = back[j]
    return chosen[::-1]


def powers(length: int) -> list[int]:
    """The powers of two that add up to `length`, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def pieces(documents: Iterator[tuple[int, str | None]], encoder: Encoder, end_id: int, room: int, first_id: int, with_ids: bool = False,
           windows: int = 48) -> Iterator[list[tuple]]:
    """Lists of pieces, planned over about `windows` sequences at a time."""
    waiting: deque[tuple[int | None, np.ndarray, int]] = deque()  # document, ids, position of its first id
    at, costs, end, sequence = [0], [0], 0, first_id

    def cut_at(ends: list[int], start: int) -> Iterator[tuple]:
        nonlocal sequence
        for stop in ends:
            offset = 0
            while start + offset < stop:
                doc_id, ids, begins = waiting[0]
                low = start + offset - begins
                part = ids[low : low + stop - start - offset]
                data = part.tobytes()
                yield (doc_id, low, len(part), zlib.crc32(data), len(ids), sequence, offset, *([data] if with_ids else []))
                offset += len(part)
                if low + len(part) == len(ids):
                    waiting.popleft()
            start, sequence = stop, sequence + 1

    for doc_id, text in documents:
        ids, ends, closes = encoder.encode(text)
        ids = np.append(ids, np.uint32(end_id))
        where, price = places(len(ids), ends, closes)
        waiting.append((doc_id, ids, end))
        at.extend((where + end).tolist())
        costs.extend(price.tolist())
        end += len(ids)
        if end - at[0] > windows * room:
            chosen = best_ends(at, costs, room)
            yield list(cut_at(chosen, at[0]))
            left = at.index(chosen[-1])
            at, costs = at[left:], costs[left:]
    while end - at[0] > room:
        chosen = best_ends(at, costs, room)
        yield list(cut_at(chosen, at[0]))
        left = at.index(chosen[-1])
        at, costs = at[left:], costs[left:]
    yield list(cut_at((at[0] + np.cumsum(powers(end - at[0]))).tolist(), at[0]))


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2, room: int = ROOM, with_ids: bool = True) -> DataFrame:
    """Pieces of `doc_id, text` rows in sequences of at most `room` tokens.

    Sequences are to be padded to `room`, but for those whose length is a power of two. With
    `with_ids`, column `ids` holds each piece's ids as little-endian unsigned 32-bit integers.
    """
    schema = PIECES + (", ids binary" if with_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((None if pd.isna(doc_id) else int(doc_id), text) for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True))
        first_id = TaskContext.get().partitionId() << 33
        for found in pieces(rows, shared_encoder(tokenizer), end_id, room, first_id, with_ids):
            yield pd.DataFrame(found, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(packed, schema)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies among sequences of at most 4,096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), path, with_ids=False)
