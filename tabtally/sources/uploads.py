"""Uploaded CSV files held as a table of lines: ``(file_name, line_no, line)``.

A file is the set of lines with one ``file_name``, ordered by ``line_no``; its first line is the
header. The readings here turn lines into cells without ever grouping a whole file into one
task: a small per-file table of headers is computed first (one row per file), measured, and
joined back onto the lines (broadcast when it fits), so the lines themselves are never
shuffled by file, however large one file is.

Two readings are offered (see :mod:`tabtally.functions.text`):

* :func:`plain_lines` splits at every comma and drops every line whose first cell equals the
  header's first cell (repeated headers, and the header itself);
* :func:`quoted_lines` honours quotes, skips blank lines and the first line, and keeps
  repeated header lines as rows.

:func:`classify_lines` adds the validation used by ingestion: a data line is accepted when its
``id``, ``turns``, ``white_rank`` and ``black_rank`` cells are valid integer text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtally.functions.integers import integer_or_null
from tabtally.functions.text import split_plain, split_quoted, strip_final_cr
from tabtally.operators.joins import join_small, row_bytes
from tabtally.session import materialize

# Column order of every upload file's header.
UPLOAD_COLUMNS = ("id", "turns", "winner", "white_rank", "black_rank", "white_player", "opening")
# Cells that must be valid integer text for a data line to be accepted.
INTEGER_COLUMNS = ("id", "turns", "white_rank", "black_rank")
# First cell that marks a repeated header line under the quoted reading.
HEADER_MARK = "id"


def first_numbers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, its first line's number ``header_line_no``, and its ``lines``.

    The lines' text is not read. This is all that the quoted reading and the validation need.
    """
    return materialize(
        lines.groupBy("file_name").agg(F.min("line_no").alias("header_line_no"), F.count(F.lit(1)).alias("lines"))
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """The rows of :func:`first_numbers` with each file's ``header`` (final CR removed) and
    ``header_first_cell`` (its first cell under the plain reading).

    The header texts are picked by a join against the per-file numbers. Only lines numbered at most
    the largest first-line number are candidates, a filter Parquet can check against row-group and
    page statistics.
    The result is written to the shared folder so later joins read it, not recompute it.
    """
    starts = first_numbers(lines)
    stats = starts.agg(F.max("header_line_no").alias("m"), F.sum(row_bytes(starts)).alias("b")).first()
    candidates = lines.select("file_name", F.col("line_no").alias("header_line_no"), "line")
    if stats["m"] is not None:
        candidates = candidates.filter(F.col("header_line_no") <= F.lit(stats["m"]))
    picked = join_small(
        candidates, starts, ["file_name", "header_line_no"], materialized=True, size=int(stats["b"] or 0), salt_buckets=1
    )
    header = strip_final_cr(F.col("line"))
    return materialize(
        picked.select(
            "file_name",
            "header_line_no",
            "lines",
            header.alias("header"),
            F.get(split_plain(header), 0).alias("header_first_cell"),
        )
    )


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with its file's columns of ``headers``.

    ``headers`` is the materialized output of :func:`file_headers` or :func:`first_numbers`.
    """
    rows = "lines" if "lines" in headers.columns else None
    return join_small(lines, headers, "file_name", "inner", materialized=True, rows=rows)


def header_cells(headers: DataFrame) -> DataFrame:
    """One row per file and header cell: ``file_name``, ``position`` (from 0), ``name``.

    The header splits at every comma, quotes ignored, and trailing empty names are dropped.
    """
    return headers.select(
        "file_name", F.posexplode(split_plain(F.col("header"))).alias("position", "name")
    ).select("file_name", F.col("position").cast("int"), "name")


def plain_lines(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """All lines with their plain-read cells and a ``kept`` flag.

    ``kept`` is false for every line whose first cell equals the header's first cell (the
    header itself included) and true otherwise; NULL first cells are kept.
    """
    joined = with_headers(lines, headers)
    # Split once per line; the generator keeps later filters from repeating the split.
    cells = split_plain(strip_final_cr(F.col("line")))
    split = joined.select("file_name", "line_no", "header_first_cell", F.explode(F.array(cells)).alias("_cells"))
    kept = ~F.get(F.col("_cells"), 0).eqNullSafe(F.col("header_first_cell"))
    with_cells = split.select("file_name", "line_no", kept.alias("kept"), "_cells")
    return with_cells.select(
        "file_name",
        "line_no",
        "kept",
        *[F.get(F.col("_cells"), i).alias(name) for i, name in enumerate(columns)],
    )


def plain_reading(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """The plain reading: one row per remaining line, blank lines included, cells as text."""
    return plain_lines(lines, headers, columns).filter("kept").drop("kept")


def quoted_reading(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """The quoted reading: one row per non-blank line except each file's first.

    ``headers`` may be the output of :func:`first_numbers`, here and in :func:`classify_lines`.
    """
    joined = with_headers(lines, headers)
    text = strip_final_cr(F.col("line"))
    rows = joined.filter((F.col("line_no") != F.col("header_line_no")) & (text != ""))
    return rows.select("file_name", "line_no", _parsed_cells(text, columns))


def _parsed_cells(text: Column, columns: Sequence[str]) -> Column:
    """The quoted cells of ``text`` as columns, parsed once per line.

    The parse is produced by a generator (``inline`` of a one-element array) so that later
    filters on the cells cannot be pushed below it, which would repeat the parse at every
    reference to a cell.
    """
    return F.inline(F.array(split_quoted(text, columns)))


def _rejection() -> Column:
    """The reason a data line is rejected, or NULL when every integer cell is valid."""
    reason = F.lit(None).cast("string")
    for name in reversed(INTEGER_COLUMNS):
        cell = F.col(name)
        reason = (
            F.when(cell.isNull(), F.lit(f"missing {name}"))
            .when(integer_or_null(cell).isNull(), F.lit(f"invalid {name}"))
            .otherwise(reason)
        )
    return reason


def classify_lines(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """Every line of every file with its ``kind`` and, for data lines, its cells.

    ``kind`` is ``first`` (the header), ``blank``, ``header`` (a repeated header: first cell
    ``id`` under the quoted reading), ``rejected`` or ``accepted``. Rejected lines carry a
    ``reason``; accepted lines carry the four integer cells as numbers.
    """
    joined = with_headers(lines, headers)
    text = strip_final_cr(F.col("line"))
    staged = joined.select(
        "file_name", "line_no", "line", "header_line_no", text.alias("_text"), _parsed_cells(text, columns)
    )
    reason = _rejection()
    kind = (
        F.when(F.col("line_no") == F.col("header_line_no"), F.lit("first"))
        .when(F.col("_text") == "", F.lit("blank"))
        .when(F.col(columns[0]).eqNullSafe(F.lit(HEADER_MARK)), F.lit("header"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    typed = [(integer_or_null(F.col(n)) if n in INTEGER_COLUMNS else F.col(n)).alias(n) for n in columns]
    with_kind = staged.select("file_name", "line_no", "line", kind.alias("kind"), reason.alias("_reason"), *typed)
    return with_kind.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"),
        *columns,
    )
