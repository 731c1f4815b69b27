"""Picking columns by position or name, dropping repeated header rows, and strict integer casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabtally.functions.integers import integer_or_fail, present_or_fail

ColumnRef = int | str


def column_name(df: DataFrame, ref: ColumnRef) -> str:
    """Resolve a zero-based position or a name to a column name, checking bounds.

    Positions must satisfy ``0 <= position < width``; anything else raises ``ValueError``.
    """
    if isinstance(ref, bool):
        raise ValueError(f"column reference must be a position or a name, not {ref!r}")
    if isinstance(ref, int):
        width = len(df.columns)
        if not 0 <= ref < width:
            raise ValueError(f"column position {ref} is out of range for {width} columns")
        return df.columns[ref]
    if isinstance(ref, str):
        if ref not in df.columns:
            raise ValueError(f"no column named {ref!r}; columns are {df.columns}")
        return ref
    raise ValueError(f"column reference must be a position or a name, not {ref!r}")


def quoted(name: str) -> str:
    """A column name quoted for resolution, so dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def named(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, bound to ``df``."""
    return df[quoted(name)]


def column(df: DataFrame, ref: ColumnRef) -> Column:
    """The column at a position or with a name, bound to ``df``."""
    return named(df, column_name(df, ref))


def select_columns(df: DataFrame, *refs: ColumnRef) -> DataFrame:
    """Keep the given columns, by position or name, in the given order.

    Picking one column twice returns it twice. Every row is kept, NULLs included.
    """
    if not refs:
        raise ValueError("select_columns needs at least one column")
    return df.select(*[column(df, r) for r in refs])


def list_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its zero-based ``position`` and its ``name``."""
    names = F.array(*[F.lit(n) for n in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.sparkSession.range(1).select(F.posexplode(names).alias("position", "name"))


def drop_header_rows(df: DataFrame, ref: ColumnRef | None = None) -> DataFrame:
    """Remove every row whose first cell, as text, equals the first column's name.

    Files that were concatenated keep their header lines in the middle; this removes them all,
    and with them any real row whose first cell happens to equal that name. Rows with a NULL
    first cell are kept. ``ref`` names the column that plays the first column's part when the
    frame carries other columns (such as a file name) in front.
    """
    first = df.columns[0] if ref is None else column_name(df, ref)
    return df.filter(~named(df, first).cast("string").eqNullSafe(F.lit(first)))


def measure(df: DataFrame, ref: ColumnRef) -> Column:
    """A column as 64-bit integers for sums and means; bad cells fail the job.

    Text must be valid integer text (optional sign, ASCII digits, 64 bits); integral columns
    must not be NULL. Other types are refused: cast them explicitly first.
    """
    name = column_name(df, ref)
    dtype = df.schema[name].dataType
    c = named(df, name)
    if isinstance(dtype, T.StringType):
        return integer_or_fail(c, name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return present_or_fail(c, name)
    raise TypeError(f"column {name!r} has type {dtype.simpleString()}; cast it to an integer type first")


def cast_integer(df: DataFrame, ref: ColumnRef) -> DataFrame:
    """Replace one column with its 64-bit integer value; one bad cell fails the whole job.

    The check is also a filter (which keeps every valid row), so that an action that does not
    read the column, such as ``count()``, still validates every cell.
    """
    name = column_name(df, ref)
    return df.withColumn(name, measure(df, name)).filter(F.col(quoted(name)).isNotNull())
