"""Comma-separated files on any path or glob, read into string columns.

``scan_csv`` offers two dialects:

* ``csv``: Spark's CSV reader with the first line of each file as header, quotes honoured and a
  doubled quote inside a quoted cell read as one quote; empty cells are NULL and blank lines are
  skipped. Header lines repeated inside a file stay as rows (remove them with
  :func:`tabtally.operators.columns.drop_header_rows`).
* ``plain``: split at every comma, ignoring quotes, and drop trailing empty cells; every line
  whose first cell equals the header's first cell is removed.

``read_lines`` exposes the files as a table of lines. Its line numbers hold within one job only:
they follow how files are packed into tasks, which can change from job to job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.text import split_plain, strip_final_cr
from tabtally.session import materialize
from tabtally.sources.uploads import plain_reading

# Lines outside the first block of a file sort after every line of the first block.
_LATER_BLOCK = 1 << 62


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file_name, line_no, line)``.

    ``line_no`` identifies a line; within each file the first line has the smallest number,
    which is all the readings need. Line ends (``\\n``, ``\\r\\n``) are removed by the reader.
    """
    raw = spark.read.text(path)
    first_block = F.col("_metadata.file_block_start") == 0
    position = F.monotonically_increasing_id()
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(first_block, position).otherwise(position + F.lit(_LATER_BLOCK)).alias("line_no"),
        F.col("value").alias("line"),
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per file of ``read_lines``: ``file_name``, ``header`` and ``header_first_cell``.

    A single job picks the lines and their texts, so no line number outlives it.
    """
    first = lines.filter(F.col("line_no") < _LATER_BLOCK).groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first"))
    header = strip_final_cr(F.col("first.line"))
    return materialize(
        first.select(
            "file_name",
            F.col("first.line_no").alias("header_line_no"),
            header.alias("header"),
            F.get(split_plain(header), 0).alias("header_first_cell"),
        )
    )


def _unique_names(cells: list[str | None]) -> list[str]:
    """Column names from header cells: empty ones become ``_c<i>``, repeats get their position."""
    names = [c if c else f"_c{i}" for i, c in enumerate(cells)]
    lowered = [n.lower() for n in names]
    return [f"{n}{i}" if lowered.count(n.lower()) > 1 else n for i, n in enumerate(names)]


def scan_csv(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """Read comma-separated files into string columns named by the header."""
    if dialect == "csv":
        df = spark.read.csv(path, header=True, escape='"', mode="PERMISSIVE")
        if not df.columns:
            raise ValueError(f"no columns found in {path!r}")
        return df
    if dialect != "plain":
        raise ValueError(f"unknown dialect {dialect!r}: use 'csv' or 'plain'")
    lines = read_lines(spark, path)
    headers = first_lines(lines)
    first = headers.orderBy("file_name").select(split_plain(F.col("header")).alias("cells")).first()
    if first is None or not first["cells"]:
        raise ValueError(f"no columns found in {path!r}")
    names = _unique_names(list(first["cells"]))
    return plain_reading(lines, headers, names).select(*[F.col("`" + n.replace("`", "``") + "`") for n in names])
