"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct lower-case words and the openings of its longer words, hashed
into a fixed number of slots. The machine adds a weight per term and, for every pair of terms, the
product of their factor vectors, so it also learns combinations (an insult next to a group's name)
that say more than their parts.

Defined results: a null or empty text has no terms and gets the model's base score; with no
usable labels every score is 0.5; repeated rows are scored alike; columns beside the text pass
through untouched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.labels import in_fold, labelled_sample
from tabtally.sources.tables import read_table

WORD = re.compile(r"\w+")
SLOT_BITS = 18
OPENING = 5
#: Texts whose factor vectors are in memory at the same time.
AT_ONCE = 256


class TermSlots(dict):
    """Remembers the slots of each word: the word's own and that of its opening."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 300_000:
            self.clear()
        forms = [word] if len(word) <= OPENING else [word, "^" + word[:OPENING]]
        slots = self[word] = tuple(xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) >> (64 - SLOT_BITS) for x in forms)
        return slots


TERMS = TermSlots()


def term_slots(text: str | None) -> np.ndarray:
    """The distinct slots of a text's terms, in ascending order."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found.update(TERMS[word])
    return np.array(sorted(found), np.int32)


@dataclass
class FactorizationMachine:
    """`base` + the sum of `weights` + the sum over pairs of the products of `factors`."""

    base: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds per document; document i holds slots[starts[i]:starts[i + 1]]."""
        total = sums(self.weights[slots], starts)
        chosen = self.factors[slots]
        pairs = sums(chosen, starts) ** 2 - sums(chosen**2, starts)
        return self.base + total + 0.5 * pairs.sum(axis=1)

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of the label per text; only terms that the model knows are kept in memory."""
        known = (self.weights != 0) | self.factors.any(axis=1)
        found = [np.empty(0)]
        for at in range(0, len(texts), AT_ONCE):
            terms = [(slots := term_slots(text))[known[slots]] for text in texts[at : at + AT_ONCE]]
            found.append(squash(self.margins(*packed(terms))))
        return np.concatenate(found)


def packed(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in documents])]).astype(np.int64)
    return np.concatenate([*documents, np.empty(0, np.int32)]).astype(np.int32), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each document's rows; 0 for a document without any."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[starts[1:]] - running[starts[:-1]]


def squash(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def train(documents: list[np.ndarray], labels: np.ndarray, *, factors: int = 4, passes: int = 40, rate: float = 0.1,
          evidence: float = 0.3, least_documents: int = 5, batch: int = 256, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with per-slot step sizes.

    A slot takes part if it is in `least_documents` documents. It has a weight of its own only if their
    labels stray from the base rate by more than chance; in pairs it may tell even if they don't. `evidence` is the number of documents whose errors a weight
    must explain to stay off 0, so ordinary words do not add up to a verdict on a long text.
    """
    slots, starts = packed(documents)
    size = 1 << SLOT_BITS
    counts = np.bincount(slots, minlength=size)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    stray = np.abs(np.bincount(slots, np.repeat(labels - share, np.diff(starts)), size))
    chosen = np.flatnonzero(counts >= least_documents)
    telling = (stray > np.maximum(3, 4 * np.sqrt(counts * share * (1 - share))))[chosen]
    small = np.full(size, -1)
    small[chosen] = np.arange(len(chosen))
    documents = [(x := small[slots])[x >= 0] for slots in documents]
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), factors)))
    seen_weights, seen_factors = np.full(len(chosen), 1e-6), np.full((len(chosen), factors), 1e-2)
    sparsity = evidence / max(len(documents), 1)
    for _ in range(passes):
        order = rng.permutation(len(documents))
        for rows in (order[at : at + batch] for at in range(0, len(order), batch)):
            descend(model, [documents[i] for i in rows], labels[rows], telling, seen_weights, seen_factors, rate, sparsity)
    weights, vectors = np.zeros(size, np.float32), np.zeros((size, factors), np.float32)
    weights[chosen], vectors[chosen] = model.weights, model.factors
    return FactorizationMachine(model.base, weights, vectors)


def descend(model: FactorizationMachine, documents: list[np.ndarray], labels: np.ndarray, telling: np.ndarray, seen_weights: np.ndarray,
            seen_factors: np.ndarray, rate: float, sparsity: float) -> None:
    """One step down the slope of the log loss over a batch, then towards 0 by `sparsity`; only `telling` slots get weights."""
    slots, starts = packed(documents)
    error = squash(model.margins(slots, starts)) - labels
    model.base -= 0.02 * error.mean()
    if not len(slots):
        return
    owner = np.repeat(np.arange(len(documents)), np.diff(starts))
    used, where = np.unique(slots, return_inverse=True)
    own = model.factors[slots]
    pull = error[owner, None] * (sums(own, starts)[owner] - own)
    slope = np.bincount(where, error[owner]) * telling[used] / len(documents)
    slopes = np.stack([np.bincount(where, column) for column in pull.T], axis=1) / len(documents)
    for values, seen, down, pace in ((model.weights, seen_weights, slope, rate), (model.factors, seen_factors, slopes, rate / 4)):
        seen[used] += down**2
        step = pace / np.sqrt(seen[used])
        moved = values[used] - step * down
        values[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 12_000) -> FactorizationMachine:
    """Train on at most `sample` labelled documents (`doc_id, text` and `doc_id, toxic`)."""

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([term_slots(text).tobytes() for text in texts], dtype=object)

    rows = labelled_sample(documents, labels, "toxic", sample).select(slots("text").alias("slots"), "label").toPandas()
    return train([np.frombuffer(x, np.int32) for x in rows["slots"]], rows["label"].to_numpy(float))


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out third."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = in_fold("doc_id", 3, 1)
    model = fit_toxicity(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
