"""Value counts, sums, integer means and top-k rankings of one column, overall or per key.

Every operator takes a key and/or value column by zero-based position or by name, and an
optional ``by`` list of grouping columns (for example ``["file_name"]`` to summarise many files
in one job). Each one is a single ``groupBy().agg()``: Spark runs it as a partial aggregate in
every task, one shuffle of the partial results, and a final aggregate, so a hot key costs one
row per task before the shuffle. Rankings keep ``k`` rows with ties broken by the key ascending
(NULL last); without ``by`` the plan is a bounded top-k, with ``by`` a per-group row limit that
Spark also applies before its shuffle.

Result columns follow the request they answer: ``count``, ``ave``, ``total``, ``aveon<value>``,
``top`` and ``topaveon<value>``. A key whose name clashes with the measure gets ``_key`` appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtally.functions.integers import truncating_mean
from tabtally.operators.columns import ColumnRef, column_name, measure, named, quoted

DEFAULT_K = 20


def _key(df: DataFrame, ref: ColumnRef, measure_name: str) -> Column:
    name = column_name(df, ref)
    alias = f"{name}_key" if name == measure_name else name
    return named(df, name).alias(alias)


def _grouping(by: Sequence[str]) -> list[Column]:
    return [F.col(quoted(b)) for b in by]


def value_counts(df: DataFrame, key: ColumnRef, *, by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Rows per distinct key value (NULL is one key); unordered and unlimited."""
    return df.groupBy(*_grouping(by), _key(df, key, name)).agg(F.count(F.lit(1)).alias(name))


def column_mean(df: DataFrame, value: ColumnRef, *, by: Sequence[str] = (), name: str = "ave") -> DataFrame:
    """The column's 64-bit sum divided by its row count, truncated toward zero.

    Without ``by`` the result is one row, NULL for an empty input.
    """
    m = measure(df, value)
    return df.groupBy(*_grouping(by)).agg(truncating_mean(F.sum(m), F.count(F.lit(1))).alias(name))


def sum_by_key(
    df: DataFrame, key: ColumnRef, value: ColumnRef, *, by: Sequence[str] = (), name: str = "total"
) -> DataFrame:
    """The 64-bit sum of ``value`` per distinct key."""
    m = measure(df, value)
    return df.groupBy(*_grouping(by), _key(df, key, name)).agg(F.sum(m).alias(name))


def sum_with_count(df: DataFrame, key: ColumnRef, value: ColumnRef, *, by: Sequence[str] = ()) -> DataFrame:
    """Per key, the 64-bit ``total`` of ``value`` and the row ``count``, side by side.

    Both measures come from the same rows, so they are computed in one aggregate rather than
    joined; every key appears once, the NULL key included.
    """
    m = measure(df, value)
    k = column_name(df, key)
    alias = f"{k}_key" if k in ("total", "count") else k
    return df.groupBy(*_grouping(by), named(df, k).alias(alias)).agg(
        F.sum(m).alias("total"), F.count(F.lit(1)).alias("count")
    )


def mean_by_key(
    df: DataFrame, key: ColumnRef, value: ColumnRef, *, by: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """The truncated integer mean of ``value`` per distinct key; unordered and unlimited."""
    name = name or f"aveon{column_name(df, value)}"
    m = measure(df, value)
    return df.groupBy(*_grouping(by), _key(df, key, name)).agg(
        truncating_mean(F.sum(m), F.count(F.lit(1))).alias(name)
    )


def top_rows(df: DataFrame, score: str, key: str, k: int = DEFAULT_K, *, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (per ``by`` group), ties by ``key`` ascending, NULL last.

    Without ``by`` this is ``orderBy().limit()``, which Spark runs as a per-task top-k merged on
    one task: at most ``k`` rows per task travel. With ``by`` it is a row-number window whose
    limit Spark also applies inside each task before the shuffle, so a group with many keys
    sends at most ``k`` rows per task.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    ordering = [F.desc(quoted(score)), F.asc_nulls_last(quoted(key))]
    if not by:
        return df.orderBy(*ordering).limit(k)
    rank = F.row_number().over(Window.partitionBy(*_grouping(by)).orderBy(*ordering))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


def top_values(
    df: DataFrame, key: ColumnRef, k: int = DEFAULT_K, *, by: Sequence[str] = (), name: str = "top"
) -> DataFrame:
    """The ``k`` most frequent key values with their counts, most frequent first."""
    counts = value_counts(df, key, by=by, name=name)
    return top_rows(counts, name, counts.columns[len(by)], k, by=by)


def top_by_mean(
    df: DataFrame,
    key: ColumnRef,
    value: ColumnRef,
    k: int = DEFAULT_K,
    *,
    by: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """The ``k`` keys with the highest already-truncated mean of ``value``; no minimum group size."""
    name = name or f"topaveon{column_name(df, value)}"
    means = mean_by_key(df, key, value, by=by, name=name)
    return top_rows(means, name, means.columns[len(by)], k, by=by)
