"""The external-database result store's protocol, with its table I/O replaced by Parquet folders.

No database runs in the tests, so the JDBC reads and appends are swapped for folder reads and
appends; everything else (tokens, registration, listing) is the real code.
"""

import pytest
from pyspark.sql import functions as F

from tabtally import value_counts
from tabtally.session import new_folder
from tabtally.sources.jdbc import JdbcResultStore, as_text_table
from tabtally.sources.results import result_rows


class FolderStore(JdbcResultStore):
    def __init__(self, spark):
        super().__init__(spark, "jdbc:unused")
        self.root = new_folder(spark, "fake-db")

    def _read(self, table, schema):
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except Exception:
            return self.spark.createDataFrame([], schema)

    def _append(self, df, table):
        df.write.mode("append").parquet(f"{self.root}/{table}")


@pytest.fixture()
def games_df(spark):
    # Invented rows, made up for the test.
    return spark.createDataFrame([("white",), ("black",), ("white",), (None,)], "winner string")


def test_save_list_and_first_save_wins(spark, games_df):
    store = FolderStore(spark)
    store.save(*result_rows(value_counts(games_df, "winner"), "gameswinnercount", "winner", "count"))
    other = spark.createDataFrame([("x", 9)], "winner string, count bigint")
    store.save(*result_rows(other, "gameswinnercount", "winner", "count"))
    assert [tuple(r) for r in store.list().collect()] == [("gameswinnercount", "winner", "count")]
    got = sorted((r["key"] or "", r["value"]) for r in store.read_all().collect())
    assert got == [("", "1"), ("black", "1"), ("white", "2")]


def test_rows_of_a_failed_save_are_not_read(spark, games_df):
    store = FolderStore(spark)
    rows, entry = result_rows(value_counts(games_df, "winner"), "partial", "winner", "count")
    store._append(rows.withColumn("save_token", F.lit("failed")), store.rows_table)
    assert store.list().count() == 0
    store.save(rows, entry)
    assert store.read_all().count() == 3


def test_text_table_numbers_rows_in_order(spark, games_df):
    ranked = value_counts(games_df, "winner").orderBy(F.desc("count"), F.asc_nulls_last("winner"))
    out = as_text_table(ranked).collect()
    assert [r["id"] for r in out] == sorted(r["id"] for r in out)
    assert [r["winner"] for r in out] == ["white", "black", None]
    assert all(isinstance(r["count"], str) for r in out)
