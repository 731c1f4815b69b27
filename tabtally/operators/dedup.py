"""Removing repeated deliveries of the same row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], *, copies_are_equal: bool = False) -> DataFrame:
    """One row per distinct key.

    When rows that share a key are known to be equal in every column, whole-row ``distinct`` is
    used: a hash aggregate that drops copies inside each task before the shuffle. Otherwise the
    first row per key is kept (``dropDuplicates``), which Spark runs as a sort-based aggregate
    because the kept text columns do not fit a fixed-width hash buffer.
    """
    if copies_are_equal:
        return df.distinct()
    return df.dropDuplicates(list(keys))


def distinct_counts(df: DataFrame, key: str, distinct_of: str, name: str = "count") -> DataFrame:
    """Per key, the number of distinct ``distinct_of`` values (repeated deliveries count once)."""
    return df.groupBy(key).agg(F.count_distinct(distinct_of).alias(name))
