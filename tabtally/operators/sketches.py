"""One-pass estimates with bounded error, mergeable across tasks.

``approx_distinct`` is HyperLogLog++ with a 1% relative standard error. ``approx_top`` is a
frequent-items sketch: each task keeps at most ``tracked`` counters, sketches merge on one task,
and every estimate is off by at most about ``3.5 / tracked`` of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TRACKED = 10000


def approx_distinct(df: DataFrame, column: str, name: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the number of distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_top(
    df: DataFrame, column: str, k: int = 20, *, tracked: int = DEFAULT_TRACKED, name: str = "top_estimate"
) -> DataFrame:
    """Up to ``k`` rows: the most frequent values of ``column`` with their estimated counts."""
    if not 0 < k <= tracked:
        raise ValueError("need 0 < k <= tracked")
    sketch = df.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("_top"))
    return sketch.select(F.inline("_top")).select(
        F.col("item").cast(df.schema[column].dataType).alias(column), F.col("count").cast("double").alias(name)
    )
