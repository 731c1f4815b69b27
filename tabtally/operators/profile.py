"""Value counts of every column of a table at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column and distinct value: ``column_name``, ``value`` (as text) and ``count``.

    All columns are turned into ``(column_name, value)`` pairs inside each task and counted in
    one aggregate, so the table is scanned once and shuffled once, after partial counting.
    Values are cast to text the Spark way: integers in plain decimal, booleans ``true`` or
    ``false``, timestamps as ``yyyy-MM-dd HH:mm:ss`` with the fraction's trailing zeros
    dropped; NULL stays NULL.
    """
    cols = list(columns or df.columns)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = as_text.unpivot([], cols, "column_name", "value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
