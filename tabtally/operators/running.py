"""Running totals and neighbours in a global order, without gathering a group in one task.

A window function puts each group into one task, and a table without groups into a single one. Here
the rows are first written in ranges of the order. Each range is totalled on its own, and what
earlier ranges add comes from a table with one row per range and group, so a group that holds a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtally.session import new_folder

RANGE = "_range"


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """The rows of ``df``, written in ranges of ``order`` that are numbered in the same order.

    They are written so that all later steps, and tasks that run again, see the same ranges.
    """
    folder = new_folder(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def running(
    ranges: DataFrame, by: Sequence[str], order: str, name: str, value: Column,
    gather: Callable[[Column], Column] = F.sum, join: Callable[[Column, Column], Column] = add,
) -> DataFrame:
    """Column ``name``: ``value`` gathered over the rows of the same ``by``, from the first to each row.

    ``ranges`` are :func:`in_ranges` of ``by``, then ``order``, which together are unique and not NULL.
    ``gather`` aggregates values or totals, ``join`` two totals.
    """
    here = Window.partitionBy(RANGE, *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(RANGE, *by).agg(gather(value).alias("_total"))
    earlier = totals.select(RANGE, *by, gather(F.col("_total")).over(before).alias("_earlier"))
    both = F.when(F.col("_earlier").isNull(), F.col(name)).otherwise(join(F.col("_earlier"), F.col(name)))
    return ranges.withColumn(name, gather(value).over(here)).join(earlier, [RANGE, *by]).withColumn(name, both).drop("_earlier")


def with_neighbours(ranges: DataFrame, column: str, before: str, after: str) -> DataFrame:
    """Columns ``before`` and ``after``: the next lower and the next higher value of ``column``.

    ``ranges`` are :func:`in_ranges` of ``column``, whose values are unique and not NULL.
    """
    here, along = Window.partitionBy(RANGE).orderBy(column), Window.orderBy(RANGE)
    ends = ranges.groupBy(RANGE).agg(F.min(column).alias("_first"), F.max(column).alias("_last"))  # a row per range
    beyond = ends.select(RANGE, F.lag("_last").over(along).alias("_before"), F.lead("_first").over(along).alias("_after"))
    near = ranges.withColumns({before: F.lag(column).over(here), after: F.lead(column).over(here)}).join(beyond, RANGE)
    return near.withColumns({before: F.coalesce(before, "_before"), after: F.coalesce(after, "_after")}).drop("_before", "_after")
