"""Jobs over saved results: listing, reading back, auditing and dropping.

They read a registry (``result_registry``) and the saved rows (``saved_rows``). Names are
compared lower-cased; a result is saved when it is registered and has rows, and only names made
of ``a-z``, ``0-9`` and ``_`` are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.names import is_valid_name
from tabtally.session import new_folder
from tabtally.sources.results import ResultStore, listed_results, listed_rows
from tabtally.sources.tables import result_registry, saved_rows

_LISTED = (
    "WITH e AS (SELECT lower(table_name) AS name, arg_min(col1_name, registry_id) AS key_column, "
    "arg_min(col2_name, registry_id) AS value_column FROM result_registry "
    "WHERE regexp_full_match(lower(table_name), '[a-z0-9_]+') GROUP BY 1) "
    "SELECT name, key_column, value_column FROM e WHERE name IN (SELECT lower(table_name) FROM saved_rows)"
)
LIST_SAVED_RESULTS_SQL = _LISTED


def list_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved results with their key and value column names."""
    return listed_results(result_registry(spark, data_dir), saved_rows(spark, data_dir))


READ_SAVED_RESULTS_SQL = (
    "SELECT lower(table_name) AS name, row_id, key_text AS key, value_text AS value FROM saved_rows "
    "WHERE lower(table_name) IN (SELECT name FROM (" + _LISTED + ")) ORDER BY name, row_id"
)


def read_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every saved result as key and value text, ordered by name and row_id."""
    return listed_rows(result_registry(spark, data_dir), saved_rows(spark, data_dir))


REGISTRY_AUDIT_SQL = (
    "WITH u AS (SELECT lower(table_name) AS name, table_name AS spelling, 1 AS e, 0 AS r FROM result_registry "
    "UNION ALL SELECT lower(table_name), NULL, 0, 1 FROM saved_rows), "
    "a AS (SELECT name, CAST(SUM(e) AS BIGINT) AS entries, COUNT(DISTINCT spelling) AS case_variants, "
    "CAST(SUM(r) AS BIGINT) AS stored_rows, coalesce(regexp_full_match(name, '[a-z0-9_]+'), false) AS valid_name "
    "FROM u GROUP BY name) "
    "SELECT * FROM a WHERE NOT (entries = 1 AND case_variants = 1 AND stored_rows > 0 AND valid_name)"
)


def audit_registry(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Names whose registration and stored rows disagree, one row per lower-cased name.

    Both tables are folded into one aggregate (one shuffle) rather than joined, so a NULL name
    is one group like any other.
    """
    entries = registry.select(
        F.lower("table_name").alias("name"), F.col("table_name").alias("spelling"),
        F.lit(1).alias("e"), F.lit(0).alias("r"),
    )
    stored = rows.select(
        F.lower("table_name").alias("name"), F.lit(None).cast("string").alias("spelling"),
        F.lit(0).alias("e"), F.lit(1).alias("r"),
    )
    audit = entries.unionByName(stored).groupBy("name").agg(
        F.sum("e").cast("bigint").alias("entries"),
        F.count_distinct("spelling").alias("case_variants"),
        F.sum("r").cast("bigint").alias("stored_rows"),
    ).withColumn("valid_name", F.coalesce(is_valid_name(F.col("name")), F.lit(False)))
    healthy = (
        (F.col("entries") == 1) & (F.col("case_variants") == 1) & (F.col("stored_rows") > 0) & F.col("valid_name")
    )
    return audit.filter(~healthy)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inconsistencies between the registry and the stored rows."""
    return audit_registry(result_registry(spark, data_dir), saved_rows(spark, data_dir))


DROP_LOBBY_RESULTS_SQL = (
    "SELECT * FROM (" + _LISTED + ") WHERE NOT starts_with(name, 'lobby_export')"
)


def drop_lobby_results(spark: SparkSession, data_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Drop every saved result whose name starts with ``lobby_export``; list what remains.

    Without a store, the given registry and rows are first copied into a fresh one.
    """
    if store is None:
        folder = new_folder(spark, "store")
        store = ResultStore.open(spark, "results_" + folder.rsplit("-", 1)[1], folder)
        store.adopt(result_registry(spark, data_dir), saved_rows(spark, data_dir))
    store.drop_where(lambda name: name.startswith("lobby_export"))
    return store.list()
