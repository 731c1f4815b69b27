"""Text quality by a generalised additive model with pairwise interactions.

Each text is measured (length, repetition, capitals, digits, symbols, ...). Shallow trees, boosted in
turn over one measure after another, build a lookup table per measure, then tables for the pairs of
measures that explain most of what is left. A score is the sum of a few table entries, so each
measure's part in it can be read off.

Defined results: a null or empty text is measured as all zeros and scored like any other; with no
usable labels every score is 0.5; repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.labels import in_fold, labelled_sample
from tabtally.sources.tables import read_table

MEASURES = ("words", "word length", "distinct words", "commonest word", "repeated word", "capitals", "digits", "symbols", "exclamations",
            "bars", "words without letters", "words per line", "repeated lines")
SPACE, LETTER, CAPITAL, DIGIT, SYMBOL = range(5)
CLASSES = np.array([SPACE if (c := chr(i)).isspace() or not c.isprintable() else CAPITAL if c.isupper() else LETTER if c.isalpha() else DIGIT if c.isdigit()
                    else SYMBOL for i in range(0x250)], np.uint8)


def measures(text: str | None) -> np.ndarray:
    """The text's MEASURES; shares lie between 0 and 1."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(MEASURES), np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(CLASSES[np.minimum(codes, 0x24F)], minlength=5)
    shown, letters = max(1, len(codes) - kinds[SPACE]), max(1, kinds[LETTER] + kinds[CAPITAL])
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return np.array([
        np.log1p(len(words)), shown / len(words), len(counts) / len(words), max(counts.values()) / len(words),
        sum(map(str.__eq__, words, words[1:])) / len(words), kinds[CAPITAL] / letters, kinds[DIGIT] / shown, kinds[SYMBOL] / shown,
        text.count("!") / shown, text.count("|") / shown, sum(n for word, n in counts.items() if not any(map(str.isalnum, word))) / len(words),
        np.log1p(len(words) / len(lines)), 1 - len(set(lines)) / len(lines),
    ], np.float32)


@dataclass
class AdditiveModel:
    """`base` + a table entry per measure + one per chosen pair of measures, in log-odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, values.T, strict=True)]

    def rough(self, bins: np.ndarray, measure: int) -> np.ndarray:
        """The bins that pairs use: up to `coarse` per measure."""
        return bins * self.coarse // (len(self.edges[measure]) + 1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = self.base + sum(table[own] for table, own in zip(self.tables, bins, strict=True))
        for (a, b), table in self.pairs.items():
            total = total + table[self.rough(bins[a], a), self.rough(bins[b], b)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def cut(slope: np.ndarray, weight: np.ndarray, depth: int, calm: float = 5.0) -> np.ndarray:
    """A regression tree over ordered bins: each bin's value, from up to 2 ** depth leaves."""
    flat = np.full(len(slope), slope.sum() / (weight.sum() + calm))
    if depth == 0 or len(slope) < 2:
        return flat
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_weight + calm) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + calm)
    at = int(gain.argmax()) + 1
    return np.concatenate([cut(slope[:at], weight[:at], depth - 1, calm), cut(slope[at:], weight[at:], depth - 1, calm)])


def quarter(slope: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> tuple[np.ndarray, float]:
    """The best tree with one cut per axis over a grid: its values and its gain."""
    sums = []
    for grid in (slope, weight):
        corner = grid.cumsum(0).cumsum(1)
        a, up, across, every = corner[:-1, :-1], corner[:-1, -1:], corner[-1:, :-1], corner[-1, -1]
        sums.append(np.stack([a, up - a, across - a, every - up - across + a]))
    gain = (sums[0] ** 2 / (sums[1] + calm)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaves = sums[0][:, i, j] / (sums[1][:, i, j] + calm)
    values = np.empty(slope.shape)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaves
    return values, float(gain[i, j])


def train(values: np.ndarray, labels: np.ndarray, *, rounds: int = 150, pairs: int = 6, bins: int = 32, rate: float = 0.15) -> AdditiveModel:
    """Boost every measure's table in turn, `rounds` times, then the tables of the `pairs` best pairs."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.empty(0) for column in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(x) + 1) for x in edges])
    if not len(labels):
        return model
    own = model.bins(values)
    total = np.full(len(labels), model.base)
    slopes = lambda: (labels - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for table, at in zip(model.tables, own, strict=True):
            slope, weight = slopes()
            step = rate * cut(np.bincount(at, slope, len(table)), np.bincount(at, weight, len(table)), 2)
            table += step
            total += step[at]
    side = model.coarse
    cells = {(a, b): model.rough(own[a], a) * side + model.rough(own[b], b) for a, b in combinations(range(len(edges)), 2)}
    grid = lambda cell, x: np.bincount(cell, x, side * side).reshape(side, side)
    slope, weight = slopes()
    best = sorted(cells, key=lambda pair: -quarter(grid(cells[pair], slope), grid(cells[pair], weight))[1])[:pairs]
    model.pairs = {pair: np.zeros((side, side)) for pair in best}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            slope, weight = slopes()
            step = rate * quarter(grid(cells[pair], slope), grid(cells[pair], weight))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 12_000) -> AdditiveModel:
    """Train on at most `sample` labelled documents (`doc_id, text` and `doc_id, quality`)."""

    @F.pandas_udf("array<float>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(text) for text in texts], dtype=object)

    rows = labelled_sample(documents, labels, "quality", sample).select(measured("text").alias("values"), "label").toPandas()
    return train(np.stack([*rows["values"], np.zeros(len(MEASURES), np.float32)])[:-1], rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([measures(text) for text in texts])) if len(texts) else [], dtype=float)

    return score(text)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = in_fold("doc_id", 5, 0)
    model = fit_quality(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
