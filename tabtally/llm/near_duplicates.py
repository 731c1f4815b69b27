"""Near-duplicate groups by DartMinHash signatures.

A text is a weighted set: its runs of five words, each weighing how often it occurs. Darts are thrown
at every element's weight by hashing alone, so equal regions of two sets catch equal darts. Each of
the signature's coordinates keeps its earliest dart; two signatures agree in a coordinate with the
probability of the sets' weighted Jaccard similarity. Documents that share a band of coordinates are
sorted by the next band and streamed: each meets the recent ones and those that stand for earlier
clusters, and is paired once with every cluster that its signature resembles, never with all members.
Pairs are then compared exactly, and those that are similar enough are linked into groups.

That joins most of what belongs together at little cost. Whatever shares a band but is still in different
groups is then compared member by member, in blocks over several tasks: the most similar pairs of two
groups first, further ones until a pair links the groups or none is left.

Defined results: texts with the same words are one group; a text without any word is a group of its
own; rows that share a doc_id count as one document, which joins the copies of each of its texts and
is compared by the smallest; rows without a doc_id are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.words import WordHashes, mix, shingles
from tabtally.session import materialize, new_folder
from tabtally.sources.tables import read_table

WORDS = WordHashes()
SHINGLE, SIMILARITY = 5, 0.8
BANDS, BAND_SIZE = 24, 5
#: Share of equal coordinates from which two documents may be, and almost surely are, similar.
MAYBE, SURE = 0.68, 0.86
RECENT = 256
#: Of the clusters that a document resembles, it is first compared with this many.
BEST = 2
#: Documents of a band that one task compares with as many others.
BLOCK = 1024
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def weighted_set(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words and how often each occurs."""
    return np.unique(shingles(hashes, SHINGLE), return_counts=True)


def unit_cells(elements: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each element's weight cut into unit cells: a hash per cell and how much of it is covered."""
    counts = np.ceil(weights).astype(np.int64)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(elements, counts) + place.astype(np.uint64) * GOLDEN), np.minimum(np.repeat(weights, counts) - place, 1.0)


def throw_darts(cells: np.ndarray, covered: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells, times and hashes of the darts that hit a covered part of a cell by its time `until`.

    Each cell gets one dart per unit of time on average, always the same ones.
    """
    which, times, darts, found = np.arange(len(cells)), np.zeros(len(cells)), cells, []
    while len(darts):
        darts = mix(darts + GOLDEN)
        times = times - np.log(((darts >> np.uint64(11)) + np.uint64(1)) / 2.0**53)
        early = times <= until[which]
        which, times, darts = which[early], times[early], darts[early]
        landed = mix(darts ^ GOLDEN)
        hit = (landed >> np.uint64(11)) / 2.0**53 < covered[which]
        found.append((which[hit], times[hit], landed[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def dart_minhash(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """A signature of `size` darts, at most 2,048, for each set of weighted elements; none may be empty.

    Darts are thrown until nearly every coordinate has one; sets with a gap are thrown at for longer.
    """
    parts = [unit_cells(elements, weights) for elements, weights in sets]
    signatures = np.zeros((len(sets), size), np.uint64)
    until = np.array([(np.log(size) + 2) * size / weights.sum() for _, weights in sets])
    left = np.arange(len(sets))
    while len(left):
        owner = np.repeat(left, [len(parts[i][0]) for i in left])
        which, times, darts = throw_darts(*(np.concatenate([parts[i][k] for i in left]) for k in (0, 1)), until[owner])
        place = owner[which] * size + ((darts & np.uint64(2047)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        late_first = np.argsort(-times)
        signatures.ravel()[place[late_first]] = darts[late_first]  # of equal places the last, earliest, dart stays
        filled = np.zeros(len(sets) * size, bool)
        filled[place] = True
        left = left[~filled.reshape(-1, size)[left].all(axis=1)]
        until *= 2
    return signatures


def band_keys(signature: np.ndarray) -> np.ndarray:
    total = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_SIZE).T:
        total = mix(total * GOLDEN + column)
    return total.view(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """`doc_id, content, signature, bands`: a digest of the words, a byte per coordinate, and the keys
    to meet similar documents under."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                rows = [(doc_id, hashes) for doc_id, text in batch[["doc_id", "text"]][at : at + 128].itertuples(index=False) if len(hashes := WORDS.of(text))]
                signed = dart_minhash([weighted_set(hashes) for _, hashes in rows], BANDS * BAND_SIZE)
                yield pd.DataFrame({
                    "doc_id": pd.Series([doc_id for doc_id, _ in rows], dtype="int64"),
                    "content": pd.Series([xxhash.xxh3_128_digest(hashes.tobytes()) for _, hashes in rows], dtype=object),
                    "signature": pd.Series([(signature >> np.uint64(40)).astype(np.uint8).tobytes() for signature in signed], dtype=object),
                    "bands": pd.Series([band_keys(signature) for signature in signed], dtype=object),
                })

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        sign, "doc_id long, content binary, signature binary, bands array<long>"
    )


class Cluster:
    """Documents of one band so far: the last RECENT ones, and one for each earlier cluster."""

    def __init__(self) -> None:
        self.ids, self.names = np.zeros(2 * RECENT, np.int64), np.zeros(2 * RECENT, np.int64)
        self.signatures, self.used = np.zeros((2 * RECENT, BANDS * BAND_SIZE), np.uint8), 0

    def meet(self, doc_id: int, signature: np.ndarray) -> list[int]:
        """The most similar document of each cluster that this one may belong to; then add it."""
        n = self.used
        alike = (self.signatures[:n] == signature).mean(axis=1)
        near = np.flatnonzero(alike >= MAYBE)
        near = near[np.argsort(-alike[near], kind="stable")]
        _, best = np.unique(self.names[near], return_index=True)
        chosen = near[best]
        sure = self.names[chosen[alike[chosen] >= SURE]]
        name = sure.min() if len(sure) else doc_id
        if len(sure) > 1:
            self.names[:n][np.isin(self.names[:n], sure)] = name
        found = self.ids[chosen[np.argsort(-alike[chosen], kind="stable")[:BEST]]].tolist()
        if n == len(self.ids):
            self.forget()
        self.ids[self.used], self.names[self.used], self.signatures[self.used] = doc_id, name, signature
        self.used += 1
        return found

    def forget(self) -> None:
        """Keep the first document of each earlier cluster, and the recent ones."""
        old = self.used - RECENT
        _, firsts = np.unique(self.names[:old], return_index=True)
        kept = np.concatenate([firsts, np.arange(old, self.used)])
        room = max(len(self.ids), 2 * len(kept)) - len(kept)
        self.ids, self.names, self.signatures = (np.concatenate([x[kept], np.zeros((room, *x.shape[1:]), x.dtype)]) for x in (self.ids, self.names, self.signatures))
        self.used = len(kept)


def shared_bands(signed: DataFrame) -> DataFrame:
    """`doc_id, band, next, signature` for each band that a document shares with another."""
    bands = signed.select("doc_id", F.posexplode("bands").alias("at", "band"), F.col("bands")).select(
        "doc_id", "band", F.col("bands")[(F.col("at") + 1) % BANDS].alias("next"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    return bands.join(shared, "band").join(signed.select("doc_id", "signature"), "doc_id")


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Distinct `a, b` pairs of documents that share a band and whose signatures are alike, a few for each cluster."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band = met = None
        for batch in batches:
            pairs = []
            for own, doc_id, signature in batch[["band", "doc_id", "signature"]].itertuples(index=False):
                if own != band:
                    band, met = own, Cluster()
                pairs.extend((doc_id, other) for other in met.meet(doc_id, np.frombuffer(signature, np.uint8)) if other != doc_id)
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    # Ranges over both keys let several tasks share a band that very many documents have in common.
    dealt = rows.repartitionByRange("band", "next").sortWithinPartitions("band", "next", "doc_id")
    return dealt.mapInPandas(stream, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def strangers(blocks: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Outer documents of a block, each with the other ones whose signatures are like its own and whose groups differ."""
    groups, outer = blocks["group"].to_numpy(), blocks["outer"].to_numpy()
    signatures = np.frombuffer(b"".join(blocks["signature"]), np.uint8).reshape(-1, BANDS * BAND_SIZE)
    left, right = np.flatnonzero(outer), np.flatnonzero(~outer)
    step = max(1, (1 << 23) // (signatures.shape[1] * max(1, len(right))))
    for at in range(0, len(left), step):
        some = left[at : at + step]
        alike = (signatures[some][:, None] == signatures[right]).sum(axis=2) >= MAYBE * signatures.shape[1]
        alike &= groups[some][:, None] != groups[right]
        yield from ((one, right[own]) for one, own in zip(some, alike, strict=True) if own.any())


def with_strangers(blocks: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block that have a stranger in it."""
    kept = np.zeros(len(blocks), bool)
    for one, others in strangers(blocks):
        kept[one] = kept[others] = True
    return blocks[kept]


def joining_links(blocks: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs of a block's documents that join its groups, as few as will do."""
    ids, groups = blocks["doc_id"].to_numpy(), blocks["group"].to_numpy().copy()
    sizes = blocks["cells"].map(len).to_numpy() // 5
    cells = np.zeros((sizes.sum(), 8), np.uint8)
    cells[:, :5] = np.frombuffer(b"".join(blocks["cells"]), np.uint8).reshape(-1, 5)
    distinct, codes = np.unique(cells.view("<u8").ravel(), return_inverse=True)
    own, held, links = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(distinct), bool), []
    for one, others in strangers(blocks):
        others = others[groups[others] != groups[one]]
        if len(others):
            held[own[one]] = True
            shared = np.add.reduceat(held[np.concatenate([own[x] for x in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            held[own[one]] = False
            for other in others[shared >= SIMILARITY * (sizes[one] + sizes[others] - shared)]:
                if groups[other] != groups[one]:
                    links.append(sorted((ids[one], ids[other])))
                    groups[groups == groups[other]] = groups[one]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


PLACE = ["band", "block", "outer_block"]


def each_block(rows: DataFrame, found: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What `found` returns for the rows of each PLACE, many small ones to a task."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the block that the next batch may continue
        for batch in batches:
            blocks = batch if last is None else pd.concat([last, batch], ignore_index=True)
            places = blocks[PLACE].to_numpy()
            starts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist()]
            last = blocks[starts[-1] :]
            whole = [found(blocks[i:j].reset_index(drop=True)) for i, j in zip(starts, starts[1:], strict=False)]
            if whole:
                yield pd.concat(whole)
        if last is not None:
            yield found(last.reset_index(drop=True))

    return rows.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInPandas(meet, schema)


def links_between_groups(rows: DataFrame, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """`a, b` links that join groups (`id, group`) whose documents share a band.

    Documents outside a band's largest group meet all of the band, block by block: first by signature, then
    those that have a stranger by their sets.
    """
    placed = rows.join(groups.toDF("doc_id", "group"), "doc_id", "left").select("band", "doc_id", "signature", F.coalesce("group", "doc_id").alias("group"))
    sizes = placed.groupBy("band", "group").count().groupBy("band").agg(F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("total"))
    mixed = sizes.where("total > main.count").select(
        "band", F.col("main.group").alias("main"), F.expr(f"total div {BLOCK}").alias("blocks"), F.expr(f"(total - main.count) div {BLOCK}").alias("outer_blocks"))
    own = lambda last: F.pmod(F.xxhash64("doc_id"), F.col(last) + 1)
    place = lambda block, outer_block, outer: F.struct(block.alias("block"), outer_block.alias("outer_block"), F.lit(outer).alias("outer"))
    every = F.transform(F.sequence(F.lit(0).cast("long"), "outer_blocks"), lambda x: place(own("blocks"), x, False))
    outer = F.transform(F.sequence(F.lit(0).cast("long"), "blocks"), lambda x: place(x, own("outer_blocks"), True))
    dealt = placed.join(mixed, "band").select(
        "band", "doc_id", "group", "signature", F.inline(F.when(F.col("group") == F.col("main"), every).otherwise(F.concat(every, outer)))
    )
    schema = "band long, doc_id long, group long, signature binary, block long, outer_block long, outer boolean"
    left = materialize(each_block(dealt, with_strangers, schema))
    return each_block(left.join(cell_sets(documents, left.select("doc_id").distinct()), "doc_id"), joining_links, "a long, b long").distinct()


def cell_sets(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """`doc_id, cells`: the weighted sets of these documents' texts as sorted 40-bit hashes of unit cells."""

    @F.pandas_udf("binary")
    def cells(column: pd.Series) -> pd.Series:
        found = (weighted_set(WORDS.of(text)) for text in column)
        return pd.Series([np.unique(unit_cells(*x)[0] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for x in found], dtype=object)

    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").join(needed, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    texts.select("doc_id", cells("text").alias("cells")).write.parquet(folder := new_folder(spark, "sets"))
    return spark.read.parquet(folder)


def similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The `a, b` pairs whose texts' weighted sets have a Jaccard similarity of at least SIMILARITY."""

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, "V5"), np.frombuffer(y, "V5")
            shared = len(set(x.tolist()).intersection(y.tolist()))
            found.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    sets = cell_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return (
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .where(close("left", "right")).select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """`id, group` of every linked id: the smallest id that links lead to.

    Each id points to its smallest neighbour, and links between ids become links between what they
    point to, until none is left. The number of rounds grows with the logarithm of a group's size.
    """
    edges = links.select(F.inline(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()
    groups = None
    while True:
        nearest = materialize(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if groups is None:
            groups = nearest.toDF("id", "group")
        else:
            groups = groups.join(nearest.toDF("group", "to"), "group", "left").select("id", F.coalesce("to", "group").alias("group"))
        edges = materialize(
            edges.join(nearest, "a").select(F.col("b"), F.col("to").alias("x")).join(nearest.toDF("b", "y"), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
        )
        if edges.isEmpty():
            return groups


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """`doc_id, group_id, links`: group_id is the group's smallest doc_id.

    `links` counts the similar texts that a document's text was matched with; copies of a text are
    gathered before the comparison and not counted.
    """
    spark = documents.sparkSession
    signatures(documents).write.parquet(folder := new_folder(spark, "signatures"))
    signed = spark.read.parquet(folder)
    firsts = signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = materialize(signed.select("doc_id", "content").join(firsts, "content").select("doc_id", "first").distinct())
    distinct = signed.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = materialize(shared_bands(distinct))
    links = materialize(similar(candidate_pairs(rows), documents))
    same = copies.where("doc_id <> first").toDF("a", "b")
    late = materialize(links_between_groups(rows, components(same.union(links)), documents))
    links = links.union(late)
    groups = components(same.union(links))
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    every = documents.select("doc_id").where("doc_id is not null").distinct()
    return every.join(groups.toDF("doc_id", "group"), "doc_id", "left").join(ends, "doc_id", "left").select(
        "doc_id", F.coalesce("group", "doc_id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
