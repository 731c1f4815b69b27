"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; run() writes it as Parquet into the
shared folder and hands what it reads back to the next stage. All stages but the last keep the
columns of `documents`. Rows without text pass every filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.llm.decontamination import benchmark_matches
from tabtally.llm.near_duplicates import near_duplicate_groups
from tabtally.llm.packing import pack
from tabtally.llm.secrets import fit_chains, mask_spans, secret_spans, token_samples
from tabtally.llm.toxicity import fit_toxicity, toxicity_score
from tabtally.session import new_folder
from tabtally.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of at least 0.7; those without text stay, whatever the model."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where((F.coalesce("text", F.lit("")) == "") | (toxicity_score(model, F.col("text")) < 0.7))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; rows without an id stay."""
    repeats = near_duplicate_groups(docs).where("doc_id <> group_id").select("doc_id")
    firsts = docs.where("doc_id is not null").join(repeats, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return firsts.select(docs.columns).union(docs.where("doc_id is null"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return docs.where(F.size(benchmark_matches(read_table(spark, data_dir, "benchmark"), F.col("text"))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; `n_chars` follows the text."""
    masked = mask_spans(F.col("text"), secret_spans(F.col("text"), fit_chains(token_samples(docs))))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of at most 4,096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(folder := new_folder(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(folder)
    return docs
