"""Jobs over uploaded files held as lines: scans, validation, ingestion and per-file requests.

Files are the ``upload_lines`` rows of one ``file_name`` ordered by ``line_no``; the first line
is the header. Per-file requests follow the plain reading (split at every comma) and address
cells by position: 1 turns, 2 winner, 3 white_rank, 5 white_player. Ingestion and the
all-uploads summaries follow the quoted reading and accept a line only when its id, turns,
white_rank and black_rank cells are valid integer text.

Every job first builds the per-file header table (one row per file) and joins it onto the lines;
the lines are never grouped by file, so one very large file does not end up in one task.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.integers import integer_or_null, truncating_mean
from tabtally.functions.names import file_stem, key_column_name, result_name
from tabtally.functions.text import split_plain
from tabtally.operators.columns import cast_integer, drop_header_rows
from tabtally.operators.joins import join_small
from tabtally.operators.summaries import mean_by_key, top_rows, top_values, value_counts
from tabtally.session import materialize, new_folder
from tabtally.sources.results import ResultStore
from tabtally.sources.tables import upload_lines
from tabtally.sources.uploads import (
    INTEGER_COLUMNS,
    UPLOAD_COLUMNS,
    classify_lines,
    file_headers,
    first_numbers,
    header_cells,
    plain_lines,
    plain_reading,
    quoted_reading,
)

# The plain reading as DuckDB SQL: the header is each file's lowest line_no; cells split at
# every comma after trailing commas are removed (an empty line is one empty cell).
_PLAIN_CELLS = (
    "CASE WHEN {t} = '' THEN [''] WHEN regexp_replace({t}, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace({t}, ',+$', ''), ',') END"
)
PLAIN_READING_SQL = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM upload_lines), "
    "h AS (SELECT file_name, arg_min(t, line_no) AS header FROM l GROUP BY file_name), "
    "c AS (SELECT l.file_name, l.line_no, " + _PLAIN_CELLS.format(t="l.t") + " AS cells, "
    "(" + _PLAIN_CELLS.format(t="h.header") + ")[1] AS hfirst FROM l JOIN h USING (file_name)) "
    "SELECT file_name, line_no, cells[1] AS id, cells[2] AS turns, cells[3] AS winner, "
    "cells[4] AS white_rank, cells[5] AS black_rank, cells[6] AS white_player, cells[7] AS opening "
    "FROM c WHERE cells[1] IS DISTINCT FROM hfirst"
)


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = upload_lines(spark, data_dir)
    return lines, file_headers(lines)


def _numbered_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = upload_lines(spark, data_dir)
    return lines, first_numbers(lines)


SCAN_UPLOADS_PLAIN_SQL = PLAIN_READING_SQL


def scan_uploads_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload line split at every comma, repeated headers removed, blank lines kept."""
    return plain_reading(*_lines(spark, data_dir))


def scan_uploads_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank upload line except the first, read honouring CSV quotes."""
    return quoted_reading(*_numbered_lines(spark, data_dir))


def drop_upload_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quoted scan without rows whose id cell is the text ``id``."""
    return drop_header_rows(scan_uploads_quoted(spark, data_dir), "id")


def cast_upload_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turns cell of every plain-read line as a 64-bit integer; any invalid cell fails the job."""
    plain = scan_uploads_plain(spark, data_dir).select("file_name", "line_no", "turns")
    return cast_integer(plain, "turns")


FILE_COLUMNS_SQL = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM upload_lines), "
    "h AS (SELECT file_name, arg_min(t, line_no) AS header FROM l GROUP BY file_name), "
    "c AS (SELECT file_name, " + _PLAIN_CELLS.format(t="header") + " AS cells FROM h) "
    "SELECT file_name, CAST(p - 1 AS INTEGER) AS position, cells[p] AS name "
    "FROM c, range(1, len(cells) + 1) r(p)"
)


def file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header cells with their zero-based positions."""
    lines = upload_lines(spark, data_dir)
    return header_cells(file_headers(lines))


# (request, key position, value position) of the five requests on fixed columns.
FILE_REQUESTS = (("count", 2, None), ("ave", 1, None), ("top", 5, None), ("aveon", 2, 3), ("topaveon", 5, 3))

RESULT_NAMES_SQL = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM upload_lines), "
    "h AS (SELECT file_name, arg_min(t, line_no) AS header FROM l GROUP BY file_name), "
    "c AS (SELECT file_name, split_part(file_name, '.', 1) AS stem, "
    + _PLAIN_CELLS.format(t="header") + " AS cells FROM h), "
    "r AS (SELECT * FROM (VALUES ('count', 3, NULL), ('ave', 2, NULL), ('top', 6, NULL), "
    "('aveon', 3, 4), ('topaveon', 6, 4)) v(request, k, v)) "
    "SELECT file_name, request, regexp_replace(lower(stem || cells[k] || request || "
    "CASE WHEN v IS NULL THEN '' ELSE cells[v] END), '[^a-z0-9_]', '_', 'g') AS name FROM c, r"
)


def result_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-result name of each file for each of the five requests."""
    headers = file_headers(upload_lines(spark, data_dir)).select(
        "file_name", F.explode(F.array(split_plain(F.col("header")))).alias("_cells")
    )
    cells = F.col("_cells")
    stem = file_stem(F.col("file_name"))
    per_request = [
        F.struct(
            F.lit(request).alias("request"),
            result_name(stem, F.get(cells, k), request, None if v is None else F.get(cells, v)).alias("name"),
        )
        for request, k, v in FILE_REQUESTS
    ]
    return headers.select("file_name", F.inline(F.array(*per_request)))


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all lines, repeated headers, blank, rejected and accepted data lines."""
    classified = classify_lines(*_numbered_lines(spark, data_dir))

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1))

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n("header").alias("header_lines"),
        n("blank").alias("blank_lines"),
        n("rejected").alias("rejected_lines"),
        n("accepted").alias("accepted_lines"),
    )


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that fail validation, with the raw line and a reason."""
    classified = classify_lines(*_numbered_lines(spark, data_dir))
    return classified.filter(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


ACCEPTED_COLUMNS = ("file_name", "line_no") + UPLOAD_COLUMNS
REJECTED_COLUMNS = ("file_name", "line_no", "line", "reason")


def accepted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The typed rows of accepted data lines."""
    classified = classify_lines(lines, headers)
    return classified.filter(F.col("kind") == "accepted").select(*ACCEPTED_COLUMNS)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``; empty when nothing was written there yet.

    Any other failure to read it is raised, since taking it for "nothing" would ingest files again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """``file_name, run``: the files ingested into ``target`` and the run that brought each."""
    return _stored(spark, f"{target}/files", "file_name STRING, run STRING")


def ingest_uploads(lines: DataFrame, target: str) -> None:
    """Append accepted and rejected lines of files not yet ingested to the dataset at ``target``.

    Each run writes its rows under its own id, the rejected lines with their reasons, and then lists
    its files. Only rows of listed runs are ever read, so a run that stops half-way leaves nothing
    behind that counts, and its files are ingested by the next run.
    """
    spark, run = lines.sparkSession, f"run-{uuid.uuid4().hex}"
    lines = join_small(lines, ingested_files(spark, target).select("file_name"), "file_name", "left_anti")
    headers = first_numbers(lines)
    classified = classify_lines(lines, headers)
    raw = F.when(F.col("kind") == "rejected", F.col("line")).alias("line")
    rows = classified.filter(F.col("kind").isin("accepted", "rejected")).select(
        *ACCEPTED_COLUMNS, raw, "reason", F.lit(run).alias("run"), F.col("kind").alias("status")
    )
    rows.write.mode("append").partitionBy("run", "status").parquet(f"{target}/rows")
    # One file, so that a run is listed as a whole or not at all.
    headers.select("file_name", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{target}/files")


def _ingested_rows(spark: SparkSession, target: str, status: str) -> DataFrame:
    whole = {"line_no", *INTEGER_COLUMNS}
    columns = [f"{name} {'BIGINT' if name in whole else 'STRING'}" for name in (*ACCEPTED_COLUMNS, "line", "reason", "run", "status")]
    rows = _stored(spark, f"{target}/rows", ", ".join(columns)).filter(F.col("status") == status)
    return join_small(rows, ingested_files(spark, target).select("run").distinct(), "run", "left_semi")


def accepted_table(spark: SparkSession, target: str) -> DataFrame:
    """The accepted rows of an ingest target."""
    return _ingested_rows(spark, target, "accepted").select(*ACCEPTED_COLUMNS)


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """The rejected lines of an ingest target, with reasons."""
    return _ingested_rows(spark, target, "rejected").select(*REJECTED_COLUMNS)


def ingest_upload_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest every uploaded file into typed rows plus a quarantine; return the accepted rows."""
    target = target or new_folder(spark, "ingest")
    ingest_uploads(upload_lines(spark, data_dir), target)
    return accepted_table(spark, target)


def mean_rank_by_winner_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean white_rank per winner cell over every accepted line of every file."""
    return mean_by_key(accepted_lines(*_numbered_lines(spark, data_dir)), "winner", "white_rank")


def top_white_players_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent white_player cells over every accepted line of every file."""
    return top_values(accepted_lines(*_numbered_lines(spark, data_dir)), "white_player")


FILE_WINNER_COUNTS_SQL = (
    'SELECT file_name, winner, COUNT(*) AS "count" FROM (' + PLAIN_READING_SQL + ") GROUP BY file_name, winner"
)


def file_winner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, remaining lines per distinct winner cell (the count request on column 2)."""
    return value_counts(scan_uploads_plain(spark, data_dir), "winner", by=["file_name"])


FILE_TOP_WHITE_PLAYERS_SQL = (
    "SELECT file_name, white_player, top FROM (SELECT file_name, white_player, COUNT(*) AS top, "
    "row_number() OVER (PARTITION BY file_name ORDER BY COUNT(*) DESC, white_player ASC NULLS LAST) AS rn "
    "FROM (" + PLAIN_READING_SQL + ") GROUP BY file_name, white_player) WHERE rn <= 20"
)


def file_top_white_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the 20 most frequent white_player cells (the top request on column 5)."""
    return top_values(scan_uploads_plain(spark, data_dir), "white_player", by=["file_name"])


# Wide enough for any sum of 64-bit cells, so that one file's large cells cannot fail the other files.
WIDE = "decimal(20,0)"


def turns_summary(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: ``ave`` of the turns cell and ``first_invalid_line_no`` (NULL when all are valid)."""
    pl = plain_lines(lines, headers)
    value = integer_or_null(F.col("turns"))
    kept = F.col("kept")
    summary = pl.groupBy("file_name").agg(
        F.sum(F.when(kept, value.cast(WIDE))).alias("_total"),
        F.count(F.when(kept, 1)).alias("_n"),
        F.min(F.when(kept & value.isNull(), F.col("line_no"))).alias("first_invalid_line_no"),
    )
    return summary.select(
        "file_name",
        F.when(F.col("first_invalid_line_no").isNull(), truncating_mean(F.col("_total"), F.col("_n"))).alias("ave"),
        "first_invalid_line_no",
    )


_VALID_INT = "regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL"
FILE_TURNS_MEAN_SQL = (
    "WITH p AS (" + PLAIN_READING_SQL + "), f AS (SELECT DISTINCT file_name FROM upload_lines), "
    "s AS (SELECT file_name, SUM(TRY_CAST(turns AS BIGINT)) AS total, COUNT(*) AS n, "
    "COUNT(*) FILTER (WHERE NOT coalesce(" + _VALID_INT.format(c="turns") + ", false)) AS bad "
    "FROM p GROUP BY file_name) "
    "SELECT f.file_name, CASE WHEN n > 0 THEN CAST(total // n AS BIGINT) END AS ave "
    "FROM f LEFT JOIN s USING (file_name) WHERE coalesce(bad, 0) = 0"
)


def file_turns_mean(spark: SparkSession, data_dir: str, failures: str | None = None) -> DataFrame:
    """Per valid file, the truncated mean of the turns cell; files with an invalid cell get no row.

    They are written as Parquet to the folder ``failures``, if given, as :func:`file_turns_mean_failures` lists them.
    """
    summary = turns_summary(*_lines(spark, data_dir))
    if failures is not None:
        summary = materialize(summary)
        summary.filter(F.col("first_invalid_line_no").isNotNull()).drop("ave").write.parquet(failures)
    return summary.filter(F.col("first_invalid_line_no").isNull()).select("file_name", "ave")


def file_turns_mean_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose turns cells are not all valid, with the first offending line_no."""
    summary = turns_summary(*_lines(spark, data_dir))
    failed = summary.filter(F.col("first_invalid_line_no").isNotNull())
    return failed.select("file_name", "first_invalid_line_no")


def value_failures(plain: DataFrame, value: str) -> DataFrame:
    """Files with a remaining line whose ``value`` cell is not valid integer text."""
    invalid = integer_or_null(F.col(value)).isNull()
    return plain.filter(invalid).groupBy("file_name").agg(F.min("line_no").alias("first_invalid_line_no"))


def per_file_means(plain: DataFrame, key: str, value: str, name: str, failures: str | None = None) -> DataFrame:
    """Per valid file and key, the truncated mean of ``value``; files with an invalid cell drop out.

    One pass over the lines aggregates per file and key, with the first invalid line alongside the
    sums. The aggregate is written as Parquet, so that finding the failed files reads two of its
    columns, and read again to drop them. The failed files are written to the folder ``failures``, if
    given, as :func:`value_failures` lists them.
    """
    v = integer_or_null(F.col(value))
    plain.groupBy("file_name", key).agg(
        F.sum(v.cast(WIDE)).alias("_total"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(v.isNull(), F.col("line_no"))).alias("_invalid"),
    ).write.parquet(folder := new_folder(plain.sparkSession, "sums"))
    grouped = plain.sparkSession.read.parquet(folder)
    invalid = grouped.filter(F.col("_invalid").isNotNull())
    failed = materialize(invalid.groupBy("file_name").agg(F.min("_invalid").alias("first_invalid_line_no")))
    if failures is not None:
        failed.write.parquet(failures)
    valid = join_small(grouped, failed.select("file_name"), "file_name", "left_anti", materialized=True)
    return valid.select("file_name", key, truncating_mean(F.col("_total"), F.col("_n")).alias(name))


FILE_RANK_MEAN_BY_WINNER_SQL = (
    "WITH p AS (" + PLAIN_READING_SQL + "), bad AS (SELECT DISTINCT file_name FROM p WHERE NOT coalesce("
    + _VALID_INT.format(c="white_rank") + ", false)) "
    "SELECT file_name, winner, CAST(SUM(TRY_CAST(white_rank AS BIGINT)) // COUNT(*) AS BIGINT) AS aveonwhite_rank "
    "FROM p WHERE file_name NOT IN (SELECT file_name FROM bad) GROUP BY file_name, winner"
)


def file_rank_mean_by_winner(spark: SparkSession, data_dir: str, failures: str | None = None) -> DataFrame:
    """Per valid file, truncated mean white_rank per winner cell (col1 2, col2 3).

    The other files are written to the folder ``failures``, if given.
    """
    return per_file_means(scan_uploads_plain(spark, data_dir), "winner", "white_rank", "aveonwhite_rank", failures)


def file_rank_mean_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose white_rank cells are not all valid, with the first offending line_no."""
    return value_failures(scan_uploads_plain(spark, data_dir), "white_rank")


FILE_TOP_PLAYERS_BY_MEAN_RANK_SQL = (
    "WITH p AS (" + PLAIN_READING_SQL + "), bad AS (SELECT DISTINCT file_name FROM p WHERE NOT coalesce("
    + _VALID_INT.format(c="white_rank") + ", false)), "
    "m AS (SELECT file_name, white_player, CAST(SUM(TRY_CAST(white_rank AS BIGINT)) // COUNT(*) AS BIGINT) AS v "
    "FROM p WHERE file_name NOT IN (SELECT file_name FROM bad) GROUP BY file_name, white_player) "
    "SELECT file_name, white_player, v AS topaveonwhite_rank FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file_name ORDER BY v DESC, white_player ASC NULLS LAST) AS rn FROM m) WHERE rn <= 20"
)


def file_top_players_by_mean_rank(spark: SparkSession, data_dir: str, failures: str | None = None) -> DataFrame:
    """Per valid file, the 20 white_player cells with the highest truncated mean white_rank.

    Files with an invalid white_rank cell get no rows; they are written to the folder ``failures``, if given.
    """
    means = per_file_means(scan_uploads_plain(spark, data_dir), "white_player", "white_rank", "topaveonwhite_rank", failures)
    return top_rows(means, "topaveonwhite_rank", "white_player", 20, by=["file_name"])


def file_count_results(lines: DataFrame, headers: DataFrame, position: int = 2) -> tuple[DataFrame, DataFrame]:
    """Rows and registry entries for saving each file's count request on one column position.

    Files whose derived names collide save once: the file with the smallest name wins.
    """
    key = UPLOAD_COLUMNS[position]
    header = F.get(split_plain(F.col("header")), position)
    named = headers.select(
        "file_name",
        result_name(file_stem(F.col("file_name")), header, "count").alias("table_name"),
        key_column_name(header).alias("col1_name"),
    )
    winners = materialize(
        named.groupBy("table_name").agg(F.min_by(F.struct("file_name", "col1_name"), F.col("file_name")).alias("w"))
        .select("table_name", "w.file_name", "w.col1_name")
    )
    counts = value_counts(plain_reading(lines, headers), key, by=["file_name"])
    rows = join_small(counts, winners.select("file_name", "table_name"), "file_name", materialized=True).select(
        "table_name",
        (F.monotonically_increasing_id() + 1).alias("row_id"),
        F.col(key).alias("key_text"),
        F.col("count").cast("string").alias("value_text"),
    )
    entries = winners.select("table_name", "col1_name", F.lit("count").alias("col2_name"))
    return rows, entries


SAVE_FILE_WINNER_COUNTS_SQL = (
    "SELECT DISTINCT name, 'winner' AS key_column, 'count' AS value_column FROM ("
    + RESULT_NAMES_SQL + ") WHERE request = 'count'"
)


def _fresh_store(spark: SparkSession) -> ResultStore:
    folder = new_folder(spark, "store")
    return ResultStore.open(spark, "results_" + folder.rsplit("-", 1)[1], folder)


def save_file_winner_counts(spark: SparkSession, data_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Save every file's winner counts under its derived name (first save wins); list the store."""
    store = store or _fresh_store(spark)
    store.save(*file_count_results(*_lines(spark, data_dir)))
    return store.list()


RESULT_NAME_COLLISIONS_SQL = (
    "SELECT name, COUNT(*) AS files, MIN(file_name) AS kept_file FROM (" + RESULT_NAMES_SQL + ") "
    "WHERE request = 'count' GROUP BY name HAVING COUNT(*) > 1"
)


def result_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived count-result names shared by several files: ``name``, ``files`` and ``kept_file``,
    the file whose counts a per-file save keeps (the smallest file name); the others are skipped.
    """
    names = result_names(spark, data_dir).filter(F.col("request") == "count")
    return (
        names.groupBy("name")
        .agg(F.count(F.lit(1)).alias("files"), F.min("file_name").alias("kept_file"))
        .filter(F.col("files") > 1)
    )
