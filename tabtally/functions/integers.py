"""Integer text and truncating integer means, as column expressions.

A cell is valid integer text when it is an optional ``+`` or ``-`` followed by ASCII digits and
the value fits in 64 bits. Spark's own string-to-integer cast is more lenient (it trims spaces),
so validity is checked with an anchored pattern before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then one or more ASCII digits, nothing else (\A and \z anchor the whole text).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def integer_or_null(cell: Column) -> Column:
    """The 64-bit value of valid integer text; NULL for NULL, invalid or out-of-range text."""
    return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("bigint"))


def is_integer_text(cell: Column) -> Column:
    """True when the cell is valid integer text; false for NULL and for anything else."""
    return integer_or_null(cell).isNotNull()


def integer_or_fail(cell: Column, label: str) -> Column:
    """The 64-bit value of valid integer text; any other cell, NULL included, fails the job."""
    message = F.concat(
        F.lit(f"invalid integer text in {label}: "),
        F.coalesce(F.to_json(F.array(cell)), F.lit("NULL")),
    )
    return F.when(is_integer_text(cell), cell.try_cast("bigint")).otherwise(F.raise_error(message))


def present_or_fail(value: Column, label: str) -> Column:
    """A typed integral value widened to 64 bits; a NULL fails the job like empty text would."""
    return F.when(value.isNotNull(), value.cast("bigint")).otherwise(
        F.raise_error(F.lit(f"missing integer in {label}"))
    )


def truncating_mean(total: Column, count: Column) -> Column:
    """``total`` divided by ``count`` with the quotient truncated toward zero (-7/2 is -3).

    Integer division keeps all 64 bits, where a floating-point average would lose digits above
    2^53. An empty group (count 0) gives NULL.
    """
    return F.when(count > 0, F.call_function("div", total, count))
