"""Declared schemas of the tables the jobs read, and a reader that applies them.

Tables live as ``<data_dir>/<name>.parquet``. Reading with a declared schema keeps a job from
silently changing meaning when a file's inferred types drift, and lets Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per delivered game, typed, in upload column order followed by more fields.
GAMES_SCHEMA = (
    "game_id BIGINT, turns INT, winner STRING, white_rank INT, black_rank INT, "
    "white_player STRING, black_player STRING, rated BOOLEAN, white_rating_change INT, "
    "opening STRING, moves STRING, played_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "source_file STRING"
)
# Raw uploaded CSV files, one row per physical line.
UPLOAD_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
# Registry of saved results, one row per registration.
REGISTRY_SCHEMA = "registry_id BIGINT, table_name STRING, col1_name STRING, col2_name STRING"
# Rows of saved results, all cells as text.
SAVED_ROWS_SCHEMA = "table_name STRING, row_id BIGINT, key_text STRING, value_text STRING"

SCHEMAS = {
    "games": GAMES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "result_registry": REGISTRY_SCHEMA,
    "saved_rows": SAVED_ROWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def result_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_registry")


def saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_rows")
