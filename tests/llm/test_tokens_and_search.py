"""Tight packing, tokenizer alignment and ranked search, against plain Python."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabtally.llm import alignment, best_fit, ranked_search

# Texts made up for the tests.
ODD = [
    None, "", " ", "a", "  lead", "a  b", "three   spaces  ", "a \nb", "a\n \n b", "tab\tx ", "é ü 漢字 𝔘   z", "<s> </s> <unk> <|endoftext|> x",
    "ﬁ ½ a b", "it's 's", "x" * 9000, "\x00 \x01", "▁ low ▁line", "a\r\nb c", "é x", "Plain words, in two sentences. Twice.",
]


def words(rng, n, letters="abcdefgh", size=4):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, size))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    texts = [*ODD, *(words(rng, rng.randrange(1, 900)) for _ in range(60)), *["the same text"] * 70]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"length": F.lit("clash"), "part": F.lit(1), "n": F.lit(2)}).repartition(5, "text")


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("room", [1, 7, 50])
def test_plan_places_each_piece_once_without_gaps(room):
    rng = random.Random(room)
    for _ in range(60):
        counts, found, sequences = Counter(rng.randrange(1, room + 1) for _ in range(rng.randrange(150))), Counter(), defaultdict(list)
        for length, rank, pieces, first, each, offset in best_fit.plan(counts, room).tolist():
            assert rank == found[length]
            found[length] += pieces
            for at in range(pieces):
                sequences[first + at // each].append((offset + at % each * length, length))
        assert found == counts
        for own in sequences.values():
            own.sort()
            assert [offset for offset, _ in own] == [sum(length for _, length in own[:at]) for at in range(len(own))]
            assert sum(length for _, length in own) <= room


def test_large_pieces_pair_and_small_ones_fill_gaps():
    plan = best_fit.plan({60: 10, 40: 10, 35: 4, 5: 12}, 100)
    assert {int(row[3]) + int(row[2] - 1) // int(row[4]) for row in plan} <= set(range(12))  # 10 x (60 + 40), 2 x (35 + 35 + 6 x 5)


def test_tightly_packed_documents_restore_their_ids(documents):
    path, room = folder("byte_bpe_50k.json"), 300
    found = best_fit.pack_tightly(documents, path, room=room).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((row["doc_id"], *[*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]) for row in documents.collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        assert zlib.crc32(row["ids"]) == row["ids_crc32"] and len(row["ids"]) == 4 * row["length"]
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["ids"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    restored = Counter()
    for doc_id, own in pieces.items():
        copies = sum(piece == 0 for piece, _, _ in own)
        own.sort()
        for copy in range(copies):  # rows that share an id are equal here
            parts = own[copy::copies]
            assert [start for _, start, _ in parts] == [sum(len(ids) // 4 for *_, ids in parts[:at]) for at in range(len(parts))]
            assert all(len(ids) == 4 * room for *_, ids in parts[1:])
            restored[(doc_id, *np.frombuffer(b"".join(ids for *_, ids in parts), "<u4").tolist())] += 1
    assert restored == expected
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:at]) for at in range(len(own))]
        assert sum(length for _, length in own) <= room
    assert len(sequences) <= sum(row["length"] for row in found) / room * 1.02 + 1
    assert best_fit.pack_tightly(documents.limit(0), path).count() == 0


def plain_alignment(text, a, b):
    """Groups and links of one text, token by token."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    bytes_of = {chr(x): x for x in letters} | {chr(256 + at): x for at, x in enumerate(x for x in range(256) if x not in letters)}
    side_a = [bytes(bytes_of[letter] for letter in a.id_to_token(x)) for x in ids_a]
    side_b = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ids_b]
    if not text or not b"".join(side_a) == b"".join(side_b) == b" " + text.encode():
        return [], [], "", []
    of_a = [at for at, token in enumerate(side_a) for _ in token]
    of_b = [at for at, token in enumerate(side_b) for _ in token]
    links = sorted(set(zip(of_a, of_b, strict=True)))
    groups = [([], [])]
    for at, (x, y) in enumerate(links):
        if at and x != links[at - 1][0] and y != links[at - 1][1]:
            groups.append(([], []))
        for side, token in zip(groups[-1], (x, y), strict=True):
            if token not in side:
                side.append(token)
    shown = ";".join(",".join(str(ids_a[x]) for x in own_a) + "|" + ",".join(str(ids_b[y]) for y in own_b) for own_a, own_b in groups)
    return ids_a, ids_b, shown, [(ids_b[y], ids_a[x]) for x, y in links]


def test_alignment_equals_token_by_token(documents, monkeypatch):
    for name, value in (("BLOCK", 3000), ("CHUNK", 16), ("RUNS", 4)):
        monkeypatch.setattr(alignment, name, value)
    paths = folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    plain = [(row["doc_id"], *plain_alignment(row["text"] or "", a, b)) for row in documents.collect()]
    counts = Counter(link for *_, links in plain for link in links)
    highest = defaultdict(int)
    for (side, _), count in counts.items():
        highest[side] = max(highest[side], count)
    expected = Counter((
        doc_id, len(ids_a), len(ids_b), shown.count("|"), len(links), sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
        hashlib.sha256(shown.encode()).hexdigest() if shown else "",
    ) for doc_id, ids_a, ids_b, shown, links in plain)
    found = alignment.align_tokenizers(documents, *paths)
    assert Counter(tuple(row) for row in found.collect()) == expected
    assert alignment.align_tokenizers(documents.limit(0), *paths).count() == 0


def plain_search(documents, items, top):
    split = lambda text: ["".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in term) for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    bags = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    number, length = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    for item_id in {item_id for item_id, _ in items}:
        own, scored = {term for other, text in items if other == item_id for term in split(text)}, []
        for doc_id, bag in bags:
            m = 100 - 50 + 50 * sum(bag.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[x] + 1))) * (10**9 * bag[x] // (1000 * bag[x] + 20 * m)) for x in own if bag[x])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda row: (row[0], row[1], row[2] or 0))[:top], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("part", [4_000_000, 200])
def test_search_equals_scoring_each_document(spark, documents, part, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART", part)
    monkeypatch.setattr(ranked_search, "CELLS", 2000)
    rng = random.Random(8)
    items = [*enumerate(words(rng, 12) for _ in range(20)), (20, "The SAME text"), (21, None), (22, "?!"), (None, "no"), (3, "same id"), (23, "é 漢字")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("clash"))
    found = ranked_search.search(documents, benchmark, top=9).collect()
    plain = plain_search([(row["doc_id"], row["text"]) for row in documents.collect()], items, 9)
    assert Counter(map(tuple, found)) == Counter(plain)
    assert ranked_search.search(documents, benchmark.limit(0)).count() == 0
    assert ranked_search.search(documents.limit(0), benchmark).count() == 0
