"""tabtally: column summaries of tabular data on Spark.

The library reads comma-separated uploads (as files or as a table of lines) or takes any
DataFrame, picks columns by position or name, and computes value counts, integer means
(overall and per key), and top-k rankings by frequency or by mean. Results can be kept in a
result store (a catalog namespace holding a registry and the saved rows) or written to an
external database over JDBC, then listed, read back and dropped.

Everything is expressed with DataFrame and SQL operations so that Catalyst plans the work:
aggregations run as partial and final hash aggregates, rankings as bounded top-k, and joins
against small per-file tables are broadcast only after their size has been measured.
"""

from tabtally.operators.columns import cast_integer, drop_header_rows, list_columns, select_columns
from tabtally.operators.summaries import (
    column_mean,
    mean_by_key,
    sum_by_key,
    sum_with_count,
    top_by_mean,
    top_values,
    value_counts,
)

__all__ = [
    "cast_integer",
    "column_mean",
    "drop_header_rows",
    "list_columns",
    "mean_by_key",
    "select_columns",
    "sum_by_key",
    "sum_with_count",
    "top_by_mean",
    "top_values",
    "value_counts",
]
