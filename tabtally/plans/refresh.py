"""Bringing saved results up to date with the uploads they were computed from.

A saved name is never computed again by saving it, so results go stale when a file is uploaded anew.
A result's name and its registered columns tell which file it came from and which request it answers:
the name is the file's stem, the key column and the value column, joined. All results are recomputed
in one pass over the lines and then replace the saved rows, each result as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.integers import integer_or_null, truncating_mean
from tabtally.functions.names import clean_name, file_stem
from tabtally.functions.text import split_plain, strip_final_cr
from tabtally.operators.joins import join_small
from tabtally.operators.summaries import top_rows
from tabtally.plans.results import LIST_SAVED_RESULTS_SQL
from tabtally.plans.uploads import PLAIN_READING_SQL, WIDE
from tabtally.session import materialize, new_folder
from tabtally.sources.results import OVERALL_LABEL, ResultStore
from tabtally.sources.tables import result_registry, saved_rows, upload_lines
from tabtally.sources.uploads import UPLOAD_COLUMNS, file_headers


def answerable(listing: DataFrame, headers: DataFrame) -> DataFrame:
    """The saved results that an upload can answer: ``name``, ``file_name``, ``op`` and column positions.

    ``listing`` has ``name, key_column, value_column``. ``op`` is ``count``, ``ave``, ``top``, ``aveon`` or
    ``topaveon``; ``key`` and ``measured`` are zero-based positions. If several files spell a name, the
    lowest file name counts. Results without a file, a known request or their columns are left out.
    """
    op = F.regexp_extract("value_column", r"\A(count|ave|top)\z|\A(topaveon|aveon)", 0)
    suffix = clean_name(F.concat("key_column", "value_column"))
    wanted = listing.select("name", "key_column", "value_column", op.alias("op"), suffix.alias("suffix")).filter(
        (F.col("op") != "") & F.endswith(F.col("name"), F.col("suffix"))
    )
    stem = F.expr("left(name, length(name) - length(suffix))")
    files = headers.groupBy(clean_name(file_stem(F.col("file_name"))).alias("stem")).agg(
        F.min_by(F.struct("file_name", split_plain(F.col("header")).alias("cells")), "file_name").alias("file")
    )
    found = wanted.withColumn("stem", stem).join(files, "stem")
    position = lambda column: F.array_position("file.cells", column) - 1
    value = F.when(F.col("op").endswith("on"), F.expr("substr(value_column, length(op) + 1)")).otherwise(F.col("key_column"))
    placed = found.select("name", "file.file_name", "op", position(F.col("key_column")).alias("key"), position(value).alias("measured"))
    return placed.filter("key >= 0 AND measured >= 0")


def recomputed(requests: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``table_name, row_id, key_text, value_text`` of each request of :func:`answerable`, computed anew.

    A request for a mean has no rows if one of its cells is not valid integer text.
    """
    of_file = requests.groupBy("file_name").agg(F.collect_list(F.struct("name", "op", "key", "measured")).alias("requests"))
    files = materialize(headers.select("file_name", "header_first_cell", "lines").join(of_file, "file_name"))
    read = join_small(lines.select("file_name", "line"), files, "file_name", materialized=True, rows="lines")
    cells = F.explode(F.array(split_plain(strip_final_cr(F.col("line"))))).alias("cells")  # splits each line once
    kept = read.select("requests", "header_first_cell", cells).filter(~F.get("cells", 0).eqNullSafe(F.col("header_first_cell")))
    each = kept.select("cells", F.inline("requests"))
    mean = F.col("op").isin("ave", "aveon", "topaveon")
    value = F.when(mean, integer_or_null(F.get("cells", F.col("measured").cast("int"))))
    key = F.when(F.col("op") == "ave", OVERALL_LABEL).otherwise(F.get("cells", F.col("key").cast("int")))
    each.groupBy("name", "op", key.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value.cast(WIDE)).alias("total"), F.count_if(mean & value.isNull()).alias("invalid")
    ).write.parquet(folder := new_folder(lines.sparkSession, "refresh"))
    sums = lines.sparkSession.read.parquet(folder)
    failed = sums.filter("invalid > 0").select("name").distinct()
    measure = F.when(mean, truncating_mean(F.col("total"), F.col("n"))).otherwise(F.col("n")).alias("value")
    valid = join_small(sums, failed, "name", "left_anti").select("name", "op", "key", measure)
    top = valid.filter(F.startswith("op", F.lit("top")))
    ranked = top_rows(top, "value", "key", by=["name"]).sortWithinPartitions("name", F.desc("value"), F.asc_nulls_last("key"))
    rows = valid.filter(~F.startswith("op", F.lit("top"))).unionByName(ranked)
    return rows.select(
        F.col("name").alias("table_name"),
        (F.monotonically_increasing_id() + 1).alias("row_id"),
        F.col("key").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def refresh_results(store: ResultStore, lines: DataFrame) -> str:
    """Replace every saved result that ``lines`` can answer; return the save token of the new rows."""
    headers = file_headers(lines)
    rows = recomputed(answerable(store.list(), headers), lines, headers)
    rows.write.parquet(folder := new_folder(store.spark, "refreshed"))
    return store.replace(store.spark.read.parquet(folder))


_CELL = "CASE {c} " + " ".join(f"WHEN '{name}' THEN {name}" for name in UPLOAD_COLUMNS) + " END"
_COLUMNS = ", ".join(f"'{name}'" for name in UPLOAD_COLUMNS)
REFRESH_SAVED_RESULTS_SQL = (
    "WITH saved AS (" + LIST_SAVED_RESULTS_SQL + "), plain AS (" + PLAIN_READING_SQL + "), "
    "wanted AS (SELECT s.name, key_column AS h, value_column AS op, "
    "CASE WHEN value_column LIKE 'aveon%' THEN value_column[6:] WHEN value_column LIKE 'topaveon%' THEN value_column[9:] "
    "ELSE key_column END AS x, min(file_name) AS file_name FROM saved s, (SELECT DISTINCT file_name FROM upload_lines) f "
    "WHERE s.name = regexp_replace(lower(split_part(file_name, '.', 1) || key_column || value_column), '[^a-z0-9_]', '_', 'g') "
    "GROUP BY ALL), "
    "cells AS (SELECT w.name, op, CASE op WHEN 'ave' THEN 'Ave' ELSE " + _CELL.format(c="h") + " END AS key, "
    + _CELL.format(c="x") + " AS v FROM wanted w JOIN plain USING (file_name) "
    f"WHERE h IN ({_COLUMNS}) AND x IN ({_COLUMNS}) AND (op IN ('count', 'top', 'ave') OR op LIKE 'aveon%' OR op LIKE 'topaveon%')), "
    "counted AS (SELECT name, op, key, count(*) AS n, sum(TRY_CAST(v AS BIGINT)) AS total, "
    "count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS valid FROM cells GROUP BY ALL), "
    "sums AS (SELECT name, op, key, CASE WHEN op IN ('count', 'top') THEN n ELSE total // n END AS value, "
    "op NOT IN ('count', 'top') AND valid < n AS bad FROM counted), "
    "fresh AS (SELECT name, key, value FROM sums WHERE name NOT IN (SELECT name FROM sums WHERE bad) "
    "QUALIFY op NOT LIKE 'top%' OR row_number() OVER (PARTITION BY name ORDER BY value DESC, key ASC NULLS LAST) <= 20) "
    "SELECT name, key, CAST(CAST(value AS BIGINT) AS VARCHAR) AS value, true AS refreshed FROM fresh "
    "UNION ALL SELECT lower(table_name), key_text, value_text, false FROM saved_rows "
    "WHERE lower(table_name) IN (SELECT name FROM saved) AND lower(table_name) NOT IN (SELECT name FROM fresh)"
)


def refresh_saved_results(spark: SparkSession, data_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Recompute every saved result from the present uploads; return all saved rows afterwards.

    ``refreshed`` tells whether a row was recomputed. A result stays as it was when no file spells its
    name, a column or the request is unknown, the file has no data lines, or a cell to average is not
    valid integer text. Without a store, the given registry and rows are first copied into a fresh one.
    """
    if store is None:
        folder = new_folder(spark, "store")
        store = ResultStore.open(spark, "results_" + folder.rsplit("-", 1)[1], folder)
        store.adopt(result_registry(spark, data_dir), saved_rows(spark, data_dir))
    token = refresh_results(store, upload_lines(spark, data_dir))
    refreshed = F.col("save_token").eqNullSafe(F.lit(token)).alias("refreshed")
    return store.read_all(refreshed).drop("row_id")
