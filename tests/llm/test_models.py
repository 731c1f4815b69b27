"""Toxicity, quality and packing on invented texts."""

import os
import random

import numpy as np
import pytest

from tabtally.llm import packing, quality, toxicity

WORDS = "river stone window garden letter market silver morning engine bottle paper winter".split()


def invented(rng, extra=(), n=40):
    words = [rng.choice(WORDS) for _ in range(n)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_machine_learns_terms_and_pairs_on_unseen_texts():
    rng = random.Random(5)
    # Made up for the test: "blorp" is toxic by itself, "grint" only beside "vask".
    kinds = [(("blorp",), 1), (("grint", "vask"), 1), (("grint",), 0), (("vask",), 0), ((), 0)]
    rows = [(invented(rng, extra), label) for _ in range(300) for extra, label in kinds]
    slots, labels = [toxicity.term_slots(text) for text, _ in rows], np.array([label for _, label in rows], float)
    model = toxicity.train(slots[:1000], labels[:1000], passes=80)
    guesses = toxicity.squash(model.margins(*toxicity.packed(slots[1000:]))) > 0.5
    assert (guesses == labels[1000:]).mean() > 0.97


def test_machine_learns_pairs_of_terms_that_tell_nothing_alone():
    rng = random.Random(5)
    # Made up for the test: "grint" and "vask" are toxic together, and each is in as many toxic texts as others.
    kinds = [(("grint", "vask"), 1), (("grint",), 0), (("vask",), 0), (("blorp",), 1)]
    rows = [(invented(rng, extra), label) for _ in range(400) for extra, label in kinds]
    slots, labels = [toxicity.term_slots(text) for text, _ in rows], np.array([label for _, label in rows], float)
    model = toxicity.train(slots[:1200], labels[:1200], passes=80)
    guesses = toxicity.squash(model.margins(*toxicity.packed(slots[1200:]))) > 0.5
    assert (guesses == labels[1200:]).mean() > 0.97


def test_models_without_labels_score_one_half():
    assert toxicity.squash(toxicity.train([], np.empty(0)).margins(*toxicity.packed([toxicity.term_slots("a b")])))[0] == pytest.approx(0.5)
    model = quality.train(np.empty((0, len(quality.MEASURES))), np.empty(0))
    assert model.scores(np.stack([quality.measures(text) for text in (None, "", "words here")])) == pytest.approx(0.5)


def test_additive_model_separates_junk():
    rng = random.Random(6)
    good = [invented(rng, n=rng.randrange(5, 80)) for _ in range(300)]
    junk = [" ".join([rng.choice(WORDS)] * 40) if i % 2 else invented(rng).upper() + "!!" for i in range(300)]
    values, labels = np.stack([quality.measures(text) for text in good + junk]), np.repeat([1.0, 0.0], 300)
    train = np.arange(600) % 3 > 0
    model = quality.train(values[train], labels[train])
    assert ((model.scores(values[~train]) > 0.5) == labels[~train]).all()


def test_toxicity_and_quality_take_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, ""), (3, "x " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1), (2, None, 1)], "doc_id long, quality int, toxic int")
    for fit, score, module in ((toxicity.fit_toxicity, toxicity.toxicity_score, toxicity), (quality.fit_quality, quality.quality_score, quality)):
        for rows in (documents, documents.limit(0)):
            scores = [row[0] for row in rows.select(score(fit(rows, labels), rows["text"])).collect()]
            assert len(scores) == rows.count() and all(0 <= x <= 1 for x in scores), module


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_equals_the_tokenizer(tokenizer):
    encoder = packing.Encoder(tokenizer)
    for text in ("It's 12 cafés.\n\nA<|endoftext|>b <|endoftext|> c!", "a\x1cb c", "", "İstanbul ΣΑΣ x　y", "a b a b."):
        assert encoder.encode(text)[0].tolist() == encoder.plain(text)


def test_best_ends_cost_the_least():
    rng = random.Random(7)
    for _ in range(60):
        at = [0, *np.cumsum([rng.randrange(1, 9) for _ in range(12)]).tolist()]
        costs = [0, *(rng.randrange(4) for _ in at[1:])]
        best = {0: 0}
        for j in range(1, len(at)):
            best[j] = min(best[i] + 12 - (at[j] - at[i]) + costs[j] for i in range(j) if at[j] - at[i] <= 12)
        ends = packing.best_ends(at, costs, 12)
        total = sum(12 - (b - a) + costs[at.index(b)] for a, b in zip([0, *ends], ends))
        assert total == best[at.index(ends[-1])] and at[-1] - ends[-1] < 12


def test_packing_is_a_round_trip(spark, tokenizer):
    rng = random.Random(8)
    texts = {i: invented(rng, n=rng.choice([0, 3, 400, 3000])) + "." for i in range(40)} | {40: None, 41: "", 42: "q" * 30_000}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = packing.pack(documents, tokenizer).collect()
    encoder, sequences = packing.Encoder(tokenizer), {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sequences.get(row["sequence_id"], 0) == row["offset"]
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= packing.ROOM
    padding = sum(packing.ROOM - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.02 * sum(sequences.values())
    for doc_id, text in texts.items():
        parts = sorted((row["start"], row["ids"]) for row in rows if row["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in parts), np.uint32).tolist() == [*encoder.plain(text or ""), 2]
    assert packing.pack(documents.limit(0), tokenizer).count() == 0
