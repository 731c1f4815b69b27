"""Nearest neighbours by shifted Hilbert curves.

Vectors are projected to a few directions, shifted, and numbered along a Hilbert curve, several times
over with other directions. Each curve is cut into ranges of about equally many vectors. A query
meets the ranges around its own place on every curve; what it meets is ranked by the exact distance.

How many ranges to visit is measured, not guessed: for a bounded sample of queries the true
neighbours are found by brute force, and the reach is what brings the wanted share of them into some
curve's window. Vectors without structure need wide windows, clustered ones narrow windows.

Equal vectors are indexed once, with their smallest ids, which are all that any answer can hold.

Defined results: vectors that are null, all zero, or hold null or non-finite components take no part,
nor do vectors of another length than most; of several vectors under one id the smallest counts; with
fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtally.session import new_folder
from tabtally.sources.tables import read_table

CURVES, DIRECTIONS, BITS = 3, 8, 7
RANGE = 4096
SAMPLE, TRIAL_QUERIES = 20_000, 100
QUERIES_AT_ONCE = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of whole coordinates below 2 ** bits."""
    x = cells.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            high = (axis & bit) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:], strict=False):
        axis ^= before
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


class Curves:
    """CURVES numberings of vectors, each cut into `count` ranges with equally many sample vectors."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.middle = sample.mean(axis=0)
        self.turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIRECTIONS] for _ in range(CURVES)]
        self.spreads = [np.maximum(((sample - self.middle) @ turn).std(axis=0), 1e-12) for turn in self.turns]
        self.shifts = rng.uniform(-0.5, 0.5, (CURVES, min(size, DIRECTIONS)))
        self.edges = [np.quantile(self.keys(sample, c), np.arange(1, count) / count, method="nearest") for c in range(CURVES)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        places = (vectors - self.middle) @ self.turns[curve] / self.spreads[curve] + self.shifts[curve]
        return hilbert_keys(np.clip((places + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1), BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's range on each curve."""
        return np.stack([np.searchsorted(self.edges[c], self.keys(vectors, c)) for c in range(CURVES)], axis=1)


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k nearest points, or all if fewer, and their distances, not in order."""
    rough = (points**2).sum(axis=1) - 2 * queries @ points.T
    chosen = np.argpartition(rough, k - 1, axis=1)[:, :k] if k < len(points) else np.tile(np.arange(len(points)), (len(queries), 1))
    return chosen, np.sqrt(((queries[:, None] - points[chosen]) ** 2).sum(axis=2))


def reach_for(vectors: DataFrame, trials: np.ndarray, curves: Curves, k: int, recall: float) -> int:
    """How many ranges to each side reach `recall` of the trial queries' true neighbours."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"]).astype(np.float64)
                chosen, far = nearest(trials, points, k + 1)
                apart = np.abs(curves.ranges(points)[chosen] - curves.ranges(trials)[:, None]).min(axis=2)
                yield pd.DataFrame({"trial": np.repeat(np.arange(len(trials)), chosen.shape[1]), "distance": far.ravel(), "apart": apart.ravel()})

    met = vectors.select("vector").mapInPandas(best, "trial int, distance double, apart int")
    order = F.row_number().over(Window.partitionBy("trial").orderBy("distance"))
    rows = met.withColumn("place", order).where((F.col("place") <= k + 1) & (F.col("distance") > 0)).select("apart").toPandas()
    return int(np.quantile(rows["apart"], recall, method="higher")) if len(rows) else 0


def search(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97) -> DataFrame:
    """`query_id, rank, vec_id, score`: the k nearest vectors to each query, by Euclidean distance.

    `vectors` has `vec_id, vector`; `is_query` picks the ids to search for.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows.write.parquet(folder := new_folder(spark, "vectors"))
    rows = spark.read.parquet(folder)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return empty
    rows = rows.where(F.size("vector") == sizes[0]["size"])
    few = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(folder := new_folder(spark, "distinct-vectors"))
    points = spark.read.parquet(folder).withColumn("first", F.col("ids")[0])
    asked = rows.where(is_query).join(points.select("vector", "first"), "vector").select(F.col("vec_id").alias("query_id"), "first", "vector")

    count = points.count()
    sample = np.stack(points.orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("vector").toPandas()["vector"]).astype(np.float64)
    parts = 1 + count // RANGE
    curves = Curves(sample, parts)
    reach = reach_for(points, sample[:TRIAL_QUERIES], curves, k, recall)
    queries = asked.groupBy("first").agg(F.any_value("vector").alias("vector"))
    groups = 1 + queries.count() // QUERIES_AT_ONCE

    def placed(spread: int, copies: bool):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                own = curves.ranges(np.stack(batch["vector"]).astype(np.float64))
                for curve in range(CURVES):
                    for step in range(-spread, spread + 1):
                        at = own[:, curve] + step
                        kept = batch[(at >= 0) & (at < parts)].assign(curve=curve, range=at[(at >= 0) & (at < parts)])
                        for group in range(groups) if copies else [None]:
                            yield kept.assign(part=kept["first"] % groups if group is None else group)
        return place

    fields = "first long, vector array<float>, curve int, range int, part int"
    left = queries.select("first", F.col("vector").cast("array<float>")).mapInPandas(placed(reach, False), fields)
    right = points.select("first", F.col("vector").cast("array<float>")).mapInPandas(placed(0, True), fields)

    def meet(own: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(met):
            return pd.DataFrame({"first": [], "other": [], "score": []})
        asked, there = (np.stack(x["vector"]).astype(np.float64) for x in (own, met))
        found = []
        for at in range(0, len(asked), 256):
            chosen, far = nearest(asked[at : at + 256], there, k + 1)
            found.append(pd.DataFrame({"first": np.repeat(own["first"].to_numpy()[at : at + 256], chosen.shape[1]), "other": met["first"].to_numpy()[chosen.ravel()], "score": far.ravel()}))
        return pd.concat(found)

    keys = ["curve", "range", "part"]
    met = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(meet, "first long, other long, score double")
    near = met.groupBy("first", "other").agg(F.min("score").alias("score"))
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy("score", "other"))).where(F.col("place") <= k + 1)
    found = near.join(points.select(F.col("first").alias("other"), "ids"), "other").select("first", "score", F.explode("ids").alias("vec_id"))
    answers = asked.select("query_id", "first").join(found, "first").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings to each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search(vectors, F.col("vec_id") % 100 == 0)
