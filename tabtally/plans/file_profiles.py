"""What uploaded files hold and which of them repeat others, without gathering a file in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.integers import integer_or_null
from tabtally.functions.text import split_plain, strip_final_cr
from tabtally.operators.joins import join_small
from tabtally.operators.running import in_ranges, running
from tabtally.session import materialize
from tabtally.sources.tables import upload_lines
from tabtally.sources.uploads import file_headers, header_cells, with_headers

COLUMN = ["file_name", "position"]
DESCRIBE_UPLOADS_SQL = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM upload_lines), "
    "c AS (SELECT file_name, line_no, t, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS cells FROM l), "
    "h AS (SELECT file_name, arg_min(cells, line_no) AS names FROM c GROUP BY file_name), "
    "k AS (SELECT file_name, unnest(range(len(names))) AS position, names FROM h), "
    "v AS (SELECT k.file_name, k.position, c.line_no, nullif(c.cells[k.position + 1], '') AS cell, "
    "CASE WHEN regexp_full_match(c.cells[k.position + 1], '[+-]?[0-9]+') THEN TRY_CAST(c.cells[k.position + 1] AS BIGINT) END AS n "
    "FROM k JOIN c ON c.file_name = k.file_name AND c.cells[1] IS DISTINCT FROM k.names[1]) "
    "SELECT k.file_name, CAST(k.position AS INTEGER) AS position, any_value(k.names[k.position + 1]) AS column_name, count(line_no) AS lines, "
    "count(line_no) - count(cell) AS missing, count(DISTINCT cell) AS distinct_values, count(n) AS integers, min(n) AS lowest, max(n) AS highest, "
    "quantile_disc(n, 0.5) AS median FROM k LEFT JOIN v ON v.file_name = k.file_name AND v.position = k.position GROUP BY k.file_name, k.position"
)


def medians(counted: DataFrame) -> DataFrame:
    """``file_name, position, median`` from ``value, n``: how often each integer occurs in a column.

    The lower of the middle two, if the number of integers is even. The running totals that find it are
    taken in ranges of values, so a large column is spread over several tasks.
    """
    totals = counted.groupBy(*COLUMN).agg(F.sum("n").alias("integers"))
    so_far = running(in_ranges(counted, *COLUMN, "value"), COLUMN, "value", "up_to", F.col("n"))
    middle = F.ceil(F.col("integers") / 2)
    here = so_far.join(totals, COLUMN).filter((F.col("up_to") >= middle) & (F.col("up_to") - F.col("n") < middle))
    return here.select(*COLUMN, F.col("value").alias("median"))


def describe_columns(lines: DataFrame) -> DataFrame:
    """Per file and header cell: lines, missing and distinct cells, and the range and median of its integers.

    Lines are split at every comma, and those that repeat the header's first cell are left out. A column
    can be averaged when ``integers`` equals ``lines``.
    """
    headers = file_headers(lines)
    width = F.size(split_plain(F.col("header")))
    read = with_headers(lines, headers.withColumn("width", width))
    cells = F.explode(F.array(split_plain(strip_final_cr(F.col("line"))))).alias("cells")  # splits each line once
    kept = read.select("file_name", "header_first_cell", "width", cells).filter(~F.get("cells", 0).eqNullSafe(F.col("header_first_cell")))
    # One cell for each column of the header, missing ones as NULL.
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda at: F.nullif(F.get("cells", at), F.lit("")))
    each = kept.filter("width > 0").select("file_name", F.posexplode(padded).alias("position", "cell"))
    texts = materialize(each.groupBy(*COLUMN, "cell").agg(F.count(F.lit(1)).alias("n")).withColumn("value", integer_or_null(F.col("cell"))))
    found = texts.groupBy(*COLUMN).agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("cell").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("cell").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("integers"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    middle = medians(texts.filter("value IS NOT NULL").groupBy(*COLUMN, "value").agg(F.sum("n").alias("n")))
    columns = header_cells(headers).withColumnRenamed("name", "column_name")
    described = columns.join(found, COLUMN, "left").join(middle, COLUMN, "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("lines", "missing", "distinct_values", "integers")]
    return described.select(*COLUMN, "column_name", *counts, "lowest", "highest", "median")


def describe_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every uploaded file: what it holds and whether it can be counted or averaged."""
    return describe_columns(upload_lines(spark, data_dir))


REPEATED_UPLOADS_SQL = (
    "WITH f AS (SELECT file_name, list(regexp_replace(line, '\\r$', '') ORDER BY line_no) AS t, count(*) AS n FROM upload_lines GROUP BY file_name), "
    "p AS (SELECT a.file_name, b.file_name AS original_file, a.n AS lines, b.n - a.n AS missing_lines FROM f a JOIN f b "
    "ON a.n > 1 AND b.t[1:a.n] = a.t AND (b.n > a.n OR b.n = a.n AND b.file_name < a.file_name)) "
    "SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY missing_lines DESC, original_file) = 1"
)


def _both(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines are the first lines of another file, with the longest such file as the original.

    Of files with the same lines the lowest name is the original. A file of one line repeats nothing.

    Each line's fingerprint holds its place in the file, so those of a file's first lines add up, line by
    line, to a fingerprint of each of its beginnings. A file repeats another if its own fingerprint is
    among them. Of all files with one beginning only the longest is kept, so many copies of a file don't
    meet each other. Matches are then confirmed on the lines themselves.
    """
    text = strip_final_cr(F.col("line")).alias("text")
    ranges = in_ranges(lines.select("file_name", "line_no", text), "file_name", "line_no")
    placed = materialize(running(ranges, ["file_name"], "line_no", "place", F.lit(1)).select("file_name", "line_no", "place", "text", "_range"))
    prints = running(placed, ["file_name"], "line_no", "print", F.xxhash64("place", "text"), F.bit_xor, _both)
    beginnings = materialize(prints.select("file_name", "place", "print"))
    sizes = placed.groupBy("file_name").agg(F.max("place").alias("lines"))
    whole = beginnings.join(sizes.withColumnRenamed("lines", "place"), ["file_name", "place"]).filter("place > 1")
    wanted = materialize(whole.select("place", "print").distinct())
    held = join_small(beginnings, wanted, ["place", "print"], "left_semi", materialized=True)
    held = join_small(held, sizes, "file_name")
    original = held.groupBy("place", "print").agg(F.min(F.struct((-F.col("lines")).alias("size"), F.col("file_name").alias("original_file"))).alias("best"))
    pairs = materialize(
        whole.join(original, ["place", "print"])
        .select("file_name", "best.original_file", F.col("place").alias("lines"), (-F.col("best.size") - F.col("place")).alias("missing_lines"))
        .filter("file_name <> original_file")
    )
    same = F.col("text") == F.col("other")
    others = placed.select(F.col("file_name").alias("original_file"), "place", F.col("text").alias("other"))
    copied = join_small(placed.select("file_name", "place", "text"), pairs.select("file_name", "original_file"), "file_name", materialized=True)
    different = copied.join(others, ["original_file", "place"], "left").filter(~F.coalesce(same, F.lit(False))).select("file_name").distinct()
    return pairs.join(different, "file_name", "left_anti")


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat another one wholly or up to an interruption."""
    return repeated_files(upload_lines(spark, data_dir))
