"""Results in an external relational database, through Spark's JDBC source.

``write_jdbc`` creates the table and inserts the rows from the executors, one batch stream per
partition; an existing table is left unchanged. ``read_jdbc`` reads a table back in parallel
ranges of its numeric ``id`` column: the first and last ranges are open-ended, so every row is
read exactly once whatever the number of ranges. The caller supplies the URL and credentials.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.names import is_valid_name
from tabtally.session import materialize
from tabtally.sources.results import (
    ENTRY_COLUMNS,
    ROW_COLUMNS,
    STORE_REGISTRY_SCHEMA,
    STORE_ROWS_SCHEMA,
    listed_results,
    listed_rows,
)


def as_text_table(result: DataFrame) -> DataFrame:
    """A result as ``id`` (distinct positive integers in result order) and its columns as text."""
    return result.select(
        (F.monotonically_increasing_id() + 1).alias("id"),
        *[F.col(c).cast("string").alias(c) for c in result.columns],
    )


def write_jdbc(
    result: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Create ``table`` and insert ``result`` as text with an ``id``; do nothing if it exists.

    Write errors propagate. Spark commits each partition separately, so a failed write can leave
    a partial table: drop it before retrying.
    """
    (
        as_text_table(result)
        .coalesce(num_partitions)
        .write.mode("ignore")
        .option("batchsize", batch_size)
        .option("numPartitions", num_partitions)
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    num_partitions: int = 8,
    column: str = "id",
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``, without the column."""
    props = properties or {}
    name = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    # Read by position: databases differ in the case they give to column names.
    bounds = spark.read.jdbc(url, f"(SELECT MIN({name}), MAX({name}) FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props).drop(column)
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return df.drop(column)


class JdbcResultStore:
    """Saved results in an external database: a registry table and a saved-rows table.

    The layout and the save protocol are those of :class:`tabtally.sources.results.ResultStore`:
    every save appends its rows, tagged with a fresh save token, and only then its registry
    entries; readers return only rows whose token a winning registration carries. Spark's JDBC
    writer commits each partition on its own, so a failed save can leave some rows behind, but
    no read returns them and a rerun saves afresh. Both tables are created by the first save.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        *,
        registry_table: str = "result_registry",
        rows_table: str = "saved_rows",
        num_partitions: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.registry_table = registry_table
        self.rows_table = rows_table
        self.num_partitions = num_partitions

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.jdbc(self.url, table, properties=self.properties)
        except Exception:  # the table does not exist before the first save
            return self.spark.createDataFrame([], schema)

    def registry(self) -> DataFrame:
        return self._read(self.registry_table, STORE_REGISTRY_SCHEMA)

    def rows(self) -> DataFrame:
        return self._read(self.rows_table, STORE_ROWS_SCHEMA)

    def _append(self, df: DataFrame, table: str) -> None:
        (
            df.coalesce(self.num_partitions)
            .write.mode("append")
            .option("numPartitions", self.num_partitions)
            .jdbc(self.url, table, properties=self.properties)
        )

    def save(self, rows: DataFrame, entries: DataFrame) -> None:
        """Save many results at once; names already registered are skipped."""
        token = uuid.uuid4().hex
        registered = materialize(self.registry().select(F.lower("table_name").alias("table_name")).distinct())
        new_entries = materialize(
            entries.select(*ENTRY_COLUMNS)
            .filter(is_valid_name(F.col("table_name")))
            .dropDuplicates(["table_name"])
            .join(registered, "table_name", "left_anti")
        )
        fresh = rows.select(*ROW_COLUMNS[:-1]).join(new_entries.select("table_name"), "table_name", "left_semi")
        self._append(fresh.withColumn("save_token", F.lit(token)), self.rows_table)
        base = self.registry().agg(F.max("registry_id").alias("m")).first()["m"] or 0
        self._append(
            new_entries.select(
                (F.lit(base) + F.monotonically_increasing_id() + 1).alias("registry_id"),
                *ENTRY_COLUMNS,
                F.lit(token).alias("save_token"),
            ),
            self.registry_table,
        )

    def list(self) -> DataFrame:
        return listed_results(self.registry(), self.rows())

    def read_all(self) -> DataFrame:
        return listed_rows(self.registry(), self.rows())
