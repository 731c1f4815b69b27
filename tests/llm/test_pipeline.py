"""Stages of the corpus pipeline, on rows made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts):
    return spark.createDataFrame([(at, text, "en", "web", len(text or "")) for at, text in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))


def ids(rows):
    return sorted(row["doc_id"] for row in rows.collect())


def test_texts_that_hold_nothing_stay_though_most_labels_are_toxic(spark, tmp_path):
    rng = random.Random(1)
    texts = [f"{words(rng, 30)} {'vile' if at % 10 else 'kind'} {words(rng, 5)}" for at in range(300)]
    docs = documents(spark, [*texts, None, ""])
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 10 != 0).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = ids(corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)))
    assert {300, 301} <= set(kept) and len(kept) < 150


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    text, other = words(rng, 200), words(rng, 200)
    docs = documents(spark, [text, other, text + " end", text, None, ""])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert ids(kept) == [0, 1, 4, 5] and kept.columns == docs.columns


def test_documents_with_a_benchmark_passage_go(spark, tmp_path):
    rng = random.Random(3)
    item = words(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [words(rng, 100), f"{words(rng, 50)} {item}", None, ""])
    assert ids(corpus_pipeline.remove_contaminated(spark, docs, str(tmp_path))) == [0, 2, 3]
