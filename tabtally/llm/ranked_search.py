"""Ranked lexical search: the best documents for each item of a query set, scored in whole numbers.

Only the items' terms can score, so a document is kept as a bag of those terms and their numbers of
occurrences. With its length measure m, the bag decides its score for every item: documents equal in
both form a class. Classes are scored once, in blocks against all items, and only the classes that
win are expanded to their documents.

Items are taken in parts of bounded size, each searched over all documents, so that what tasks hold
of the items doesn't grow with their number.

Defined results: null texts have no terms; rows that share an item id are one item; repeated documents
rank once for each row; a null `doc_id` ranks last among equal scores. Items that no document matches have no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtally.session import new_folder
from tabtally.sources.tables import read_table

TOP = 50
#: Bytes of item text in a part, and cells of the table that holds a block's scores by term.
PART, CELLS = 4_000_000, 1 << 22
#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A to Z count as a to z.
FOLD = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
LAST = (1 << 63) - 1
HITS = "item int, score long, first long, members long, hash long, m long"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """`doc_id`, number of terms `n`, and `bag`: ids of the vocabulary's terms in the text, then how often each occurs."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms(text)
                count = Counter(map(vocabulary.get, words))
                count.pop(None, None)
                held = np.array(sorted(count.items()), "<i4").reshape(-1, 2)
                lengths.append(len(words))
                found.append(held.T.tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": lengths, "bag": found})

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), "text")
    return rows.mapInPandas(counted, "doc_id long, n long, bag binary")


def joined(held: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and occurrences of each entry of these bags."""
    pairs = [np.frombuffer(bag, "<i4").reshape(2, -1) for bag in held]
    row = np.repeat(np.arange(len(pairs)), [pair.shape[1] for pair in pairs])
    both = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    return row, both[0].astype(np.int64), both[1].astype(np.int64)


def holders(classes: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of a vocabulary of this size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            row, term, _ = joined(batch["bag"])
            np.add.at(total, term, batch["members"].to_numpy()[row])
        yield pd.DataFrame({"term": np.flatnonzero(total), "documents": total[total > 0]})

    found = np.zeros(size, np.int64)
    for row in classes.select("bag", "members").mapInPandas(count, "term int, documents long").groupBy("term").sum("documents").collect():
        found[row[0]] = row[1]
    return found


def best(rows: list[np.ndarray], top: int) -> np.ndarray:
    """Of rows `item, score, first, ...` the best `top` of each item."""
    every = np.concatenate(rows)
    every = every[np.lexsort((every[:, 2], -every[:, 1], every[:, 0]))]
    starts = np.flatnonzero(np.diff(every[:, 0], prepend=-1))
    rank = np.arange(len(every)) - np.repeat(starts, np.diff(starts, append=len(every)))
    return every[rank < top]


def leading_classes(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """Each task's best classes for each item, given the ids of its terms."""
    names = [column.split()[0] for column in HITS.split(", ")]
    block = max(16, CELLS // max(len(weights), len(items), 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, least = np.empty((0, len(names)), np.int64), np.ones(len(items), np.int64)
        for batch in batches:
            for start in range(0, len(batch), block):
                part = batch.iloc[start : start + block]
                (row, term, times), m = joined(part["bag"]), part["m"].to_numpy()
                by_term = np.zeros((len(weights), len(part)), np.int64)
                by_term[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m[row]))
                scores = np.stack([by_term[own].sum(axis=0) for own in items])
                item, at = np.nonzero(scores >= least[:, None])
                rest = part[["first", "members", "hash", "m"]].to_numpy()[at]
                kept = best([kept, np.column_stack([item, scores[item, at], rest])], top)
                full = np.bincount(kept[:, 0], minlength=len(items)) == top
                last = np.searchsorted(kept[:, 0], np.arange(len(items)), side="right") - 1
                least[full] = kept[last[full], 1]
        yield pd.DataFrame(kept, columns=names)

    return classes.mapInPandas(score, HITS)


def search_part(documents: DataFrame, items: dict[int | None, set[bytes]], top: int) -> DataFrame:
    """The best documents for items of bounded size."""
    spark = documents.sparkSession
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*items.values())))}
    folder = new_folder(spark, "search")
    bags(documents, vocabulary).write.parquet(f"{folder}/bags")
    held = spark.read.parquet(f"{folder}/bags")
    count, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.lit(100 - 50) + F.call_function("div", F.lit(50 * count) * F.col("n"), F.lit(max(length, 1)))
    held = held.where("octet_length(bag) > 0").withColumn("m", m).withColumn("hash", F.xxhash64("m", "bag"))
    held.groupBy("hash", "m", "bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("members")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    df = holders(classes, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * many + 1))) for many in df.tolist()], np.int64)
    own = [np.array([vocabulary[term] for term in found], np.int64) for found in items.values()]

    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    leading_classes(classes, own, weights, top).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).write.parquet(f"{folder}/leading")
    leading = spark.read.parquet(f"{folder}/leading")
    # At most `top` hashes an item, and a part's items are bounded. Equal hashes are told apart by the bag itself.
    hashes = F.broadcast(leading.where("members > 1").select("hash").distinct())
    same = Window.partitionBy("hash", "m", "bag").orderBy("doc_id")
    members = held.join(hashes, "hash").withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= top)
    members = members.withColumn("first", F.min("doc_id").over(same)).select("hash", "m", "first", "doc_id")
    several = leading.where("members > 1").join(members, ["hash", "m", "first"]).select("item", "score", "doc_id")
    found = leading.where("members = 1").select("item", "score", F.col("first").alias("doc_id")).unionByName(several)

    names = spark.createDataFrame([*enumerate(items)], "item int, item_id long")
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")


def search(documents: DataFrame, benchmark: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` highest-scoring `doc_id, text` rows for each `item_id, text` row, ranked from 1."""
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "ranked")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART + 1
    for part in range(parts):
        items: dict[int | None, set[bytes]] = {}
        for item_id, text in benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text").toLocalIterator():
            items.setdefault(item_id, set()).update(terms(text))
        found = {item_id: own for item_id, own in items.items() if own}
        if found:
            search_part(documents, found, top).write.mode("append").parquet(folder)
    return spark.read.schema("item_id long, rank int, doc_id long, score long").parquet(folder) if size else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
