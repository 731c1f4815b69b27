"""Splitting comma-separated lines, in the two readings the library supports.

* The **plain** reading splits at every comma, ignores quotes and drops trailing empty cells,
  the way a naive ``String.split(",")`` does. An empty line is one empty cell.
* The **quoted** reading honours CSV quoting: commas inside double quotes do not split, a quoted
  cell loses its quotes, a doubled quote inside becomes one, and empty cells are NULL.

Both work on one line at a time and stay inside the JVM (no Python per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_plain(line: Column) -> Column:
    """Cells of the plain reading, as an array of strings.

    Splits at every comma and drops trailing empty cells. An empty line gives one empty cell;
    a line of only commas gives no cells.
    """
    trimmed = F.regexp_replace(line, r",+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def plain_cell(cells: Column, position: int) -> Column:
    """Cell at a zero-based position of a plain-read array; NULL when the line is shorter."""
    return F.get(cells, position)


def split_quoted(line: Column, names: Sequence[str]) -> Column:
    """A struct of the first ``len(names)`` cells of the quoted reading, all strings.

    Missing cells are NULL, extra cells are ignored, and empty cells (quoted or not) are NULL.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})


def first_quoted_cell(line: Column) -> Column:
    """The first cell of the quoted reading."""
    return split_quoted(line, ["c0"]).getField("c0")
