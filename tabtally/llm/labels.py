"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row is in this fold of its key's CRC-32; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """`text, label` of at most `limit` labelled documents, the same ones on each run.

    Null labels and ids are skipped. Of conflicting labels the larger counts, of several texts under
    one id the smallest. The ids are broadcast: `limit` bounds their size.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .orderBy("doc_id").select("text", "label")
    )
