"""Jobs that keep results in an external relational database through JDBC.

Each takes the database URL and connection properties from the caller, besides
``(spark, data_dir)``. Tables are created on first write; an existing result table is left as
it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtally.operators.summaries import mean_by_key, value_counts
from tabtally.plans.uploads import file_count_results
from tabtally.sources.jdbc import JdbcResultStore, read_jdbc, write_jdbc
from tabtally.sources.tables import games, upload_lines
from tabtally.sources.uploads import file_headers


def write_winner_counts_external(
    spark: SparkSession, data_dir: str, url: str, properties: dict[str, str] | None = None,
    table: str = "gameswinnercount",
) -> DataFrame:
    """Write games per winner value as a text table ``(id, winner, count)``; return it read back."""
    write_jdbc(value_counts(games(spark, data_dir), "winner"), url, table, properties)
    return spark.read.jdbc(url, table, properties=properties or {}).select("id", "winner", "count")


def read_opening_means_external(
    spark: SparkSession, data_dir: str, url: str, properties: dict[str, str] | None = None,
    table: str = "gamesopeningaveonturns", num_partitions: int = 8,
) -> DataFrame:
    """Write mean turns per opening as text, then read it back in ``num_partitions`` id ranges."""
    write_jdbc(mean_by_key(games(spark, data_dir), "opening", "turns"), url, table, properties)
    return read_jdbc(spark, url, table, properties, num_partitions=num_partitions)


def save_file_results_external(
    spark: SparkSession, data_dir: str, url: str, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Save every upload file's winner counts, with a registry, in the database; list what is saved.

    A failure part-way leaves rows that no registration points to, so they are never read, and
    a rerun saves the missing names afresh.
    """
    store = JdbcResultStore(spark, url, properties)
    lines = upload_lines(spark, data_dir)
    store.save(*file_count_results(lines, file_headers(lines)))
    return store.list()
