"""The five summary requests by name, and saving a request's result under its derived name.

A request names an operation and one or two columns (by zero-based position or by name):

========  =========  ======================================  ==========================
op        columns    result                                  saved name
========  =========  ======================================  ==========================
count     key        rows per distinct key                   stem + key + ``count``
ave       value      overall truncated mean                  stem + value + ``ave``
ave       key, value truncated mean of value per key         stem + key + ``aveon`` + value
top       key        20 most frequent keys                   stem + key + ``top``
topave    key, value 20 keys with the highest mean           stem + key + ``topaveon`` + value
========  =========  ======================================  ==========================

The stem is the source file's name (its last path component) up to the first dot.
"""

from __future__ import annotations

import posixpath

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabtally.functions.names import clean_name_text
from tabtally.operators.columns import ColumnRef, column_name
from tabtally.operators.summaries import column_mean, mean_by_key, top_by_mean, top_values, value_counts
from tabtally.sources.results import ResultStore, save_result

OPS = ("count", "ave", "top", "topave")


def _check(op: str, value: ColumnRef | None) -> None:
    if op not in OPS:
        raise ValueError(f"unknown request {op!r}; use one of {OPS}")
    if op in ("count", "top") and value is not None:
        raise ValueError(f"request {op!r} takes one column")
    if op == "topave" and value is None:
        raise ValueError("request 'topave' takes a key and a value column")


def answer(
    df: DataFrame, op: str, key: ColumnRef, value: ColumnRef | None = None, *, by: Sequence[str] = ()
) -> DataFrame:
    """The result of one request over ``df``, per group of the ``by`` columns when given
    (for example ``by=["file_name"]`` over a plain reading answers it for every file at once)."""
    _check(op, value)
    if op == "count":
        return value_counts(df, key, by=by)
    if op == "top":
        return top_values(df, key, by=by)
    if op == "topave":
        return top_by_mean(df, key, value, by=by)
    if value is None:
        return column_mean(df, key, by=by)
    return mean_by_key(df, key, value, by=by)


def request_columns(df: DataFrame, op: str, key: ColumnRef, value: ColumnRef | None = None) -> tuple[str, str, str]:
    """``(name suffix, key column, value column)`` of a request's saved result."""
    _check(op, value)
    h1 = column_name(df, key)
    if op in ("count", "top"):
        return h1 + op, h1, op
    if op == "ave" and value is None:
        return h1 + "ave", h1, "ave"
    h2 = column_name(df, value)
    measure = ("aveon" if op == "ave" else "topaveon") + h2
    return h1 + measure, h1, measure


def request_name(source: str, df: DataFrame, op: str, key: ColumnRef, value: ColumnRef | None = None) -> str:
    """The derived name of a request's result over the file at ``source``."""
    stem = posixpath.basename(source.rstrip("/")).split(".", 1)[0]
    suffix, _, _ = request_columns(df, op, key, value)
    return clean_name_text(stem + suffix)


def save_request(
    store: ResultStore, source: str, df: DataFrame, op: str, key: ColumnRef, value: ColumnRef | None = None
) -> str:
    """Answer a request and save it under its derived name (first save wins); return the name."""
    name = request_name(source, df, op, key, value)
    _, key_column, value_column = request_columns(df, op, key, value)
    save_result(store, answer(df, op, key, value), name, key_column, value_column)
    return name
