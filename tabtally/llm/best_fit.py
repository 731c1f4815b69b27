"""Packing of documents into as few token sequences as possible.

A first pass encodes the documents and cuts those longer than a sequence. How many pieces there are
of each length then decides the plan: two numbers for each length from 1 to the room, whatever the
size of the corpus. Pieces above a third of the room stand at most two to a sequence, so each is
matched with the largest other one that fits. Smaller pieces fill the gaps, longest first, each
where the least room is left. Last, each piece looks up its place by its rank among those as long.

Defined results: a null or empty text is one end-of-document token; repeated rows are packed as
often as they occur; a null `doc_id` stays null.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtally.llm.byte_tokens import shared_encoder
from tabtally.session import new_folder
from tabtally.sources.tables import read_table

ROOM = 2048
RUN = ["length", "rank", "pieces", "sequence", "each", "offset"]


def cuts(length: int, room: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than the room."""
    first = length % room or room if length > room else length
    return [(0, first), *((start, room) for start in range(first, length, room))]


def plan(counts: dict[int, int], room: int) -> np.ndarray:
    """Runs of equally long pieces and their places, as rows of RUN, in order of length and rank.

    Of the pieces of `length`, those from `rank` on go to sequences from `sequence` on, `each` to
    one, the first of them at `offset`.
    """
    left, placed, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence, how many sequences
    sequences = 0

    def put(length: int, pieces: int, first: int, each: int, gap: int) -> None:
        runs.append((length, placed[length], pieces, first, each, room - gap))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted((length for length in left if 3 * length > room), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, room - length) and left[x] > (x == length)), 0)
            pairs = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
            put(length, pairs * (1 + (partner == length)), sequences, 1 + (partner == length), room)
            if 0 < partner < length:
                put(partner, pairs, sequences, 1, room - length)
            gaps[room - length - partner].append((sequences, pairs))
            sequences += pairs
    for length in sorted((length for length in left if 3 * length <= room), reverse=True):
        for gap in range(length, room):
            each = gap // length
            while left[length] and gaps[gap]:
                first, many = gaps[gap].pop()
                full = min(many, left[length] // each)
                if full:
                    put(length, full * each, first, each, gap)
                    gaps[gap - each * length].append((first, full))
                if full < many and (rest := min(left[length], each)):
                    put(length, rest, first + full, rest, gap)
                    gaps[gap - rest * length].append((first + full, 1))
                    full += 1
                if full < many:
                    gaps[gap].append((first + full, many - full))
        if left[length]:
            each = room // length
            full, rest = divmod(left[length], each)
            for many, own in ((full, each), (1, rest)):
                if many and own:
                    put(length, many * own, sequences, own, room)
                    gaps[room - own * length].append((sequences, many))
                    sequences += many
    return np.array(sorted(runs), np.int64).reshape(-1, len(RUN))


def encoded_pieces(documents: DataFrame, tokenizer: str, end_id: int, room: int, with_ids: bool) -> DataFrame:
    """Pieces of documents, each numbered (`nth`) among those of its task (`part`) that are as long."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids binary" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), [0] * (room + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoder.encode(text or ""), end_id], "<u4")
                for piece, (start, length) in enumerate(cuts(len(ids), room)):
                    data = ids[start : start + length].tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(data), part, seen[length], *([data] if with_ids else [])))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(encoded, schema)


def pack_tightly(documents: DataFrame, tokenizer: str, end_id: int = 0, room: int = ROOM, with_ids: bool = True) -> DataFrame:
    """Pieces of `doc_id, text` rows in as few sequences of at most `room` tokens as the matching finds.

    With `with_ids`, column `ids` holds each piece's ids as little-endian unsigned 32-bit integers.
    """
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "pieces")
    encoded_pieces(documents, tokenizer, end_id, room, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_part = pieces.groupBy("part", "length").count()
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `room` rows
    runs = plan(counts, room)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        _, first, _, sequence, each, offset = runs[at].T
        row, column = np.divmod(rank.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": sequence + row, "offset": offset + column * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *(["ids"] if with_ids else []))


def pack_documents_tightly(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies among sequences of at most 2,048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tightly(read_table(spark, data_dir, "documents"), path, with_ids=False)
