"""Saved results: named summaries kept in a store, then listed, read back and dropped.

A store is a catalog namespace holding two tables, each in a fixed folder under the store's
location:

* ``result_registry(registry_id, table_name, col1_name, col2_name, retired_token, action, save_token)``:
  one row per registration, naming the result and its key and value columns;
* ``saved_rows(table_name, row_id, key_text, value_text, save_token, bucket)``: the rows of every
  result as text, numbered in the result's order.

Each saved result is the slice of ``saved_rows`` under its name, so saving the summaries of
thousands of files is one distributed write rather than one table and one job per file. Both
tables are partitioned by save, the rows also by a hash bucket of the name, so that reading one
result reads one bucket of one save. Opening a store registers the partitions already in its
folders, so saved results outlive the session that wrote them. :meth:`ResultStore.publish` adds a
catalog view ``id, key, value`` for each of a few results.

The first save of a name wins: saving under a registered name writes nothing and raises no
error. Names are compared lower-cased and must hold only ``a-z``, ``0-9`` and ``_``.

Every save carries a random ``save_token`` on its registry entries and its rows. For each name
the registration with the lowest ``(registry_id, save_token)`` wins, and only rows carrying the
winner's token are read. So when separate jobs save one name at the same time, exactly one
save is read and rows are never mixed; and a save that died after writing its rows but before
registering them leaves rows that no read returns (a rerun saves afresh). Registries and rows
written elsewhere without tokens are read as one save per name.

Nothing written is ever rewritten. Replacing a result writes its new rows and then one registry row
that names the save it retires; dropping writes only such a row (``action`` is ``drop``). So a job
that stops leaves each result with all its old rows or all its new ones. Retired rows stay on disk
until :meth:`ResultStore.copy_to` writes what is still saved to a new store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.names import check_name, clean_name_text, is_valid_name
from tabtally.operators.joins import join_small
from tabtally.session import materialize

ROW_COLUMNS = ("table_name", "row_id", "key_text", "value_text", "save_token")
REGISTRY_COLUMNS = ("registry_id", "table_name", "col1_name", "col2_name", "save_token")
ENTRY_COLUMNS = ("table_name", "col1_name", "col2_name")
STORE_REGISTRY_SCHEMA = (
    "registry_id BIGINT, table_name STRING, col1_name STRING, col2_name STRING, "
    "retired_token STRING, action STRING, save_token STRING"
)
STORE_ROWS_SCHEMA = (
    "table_name STRING, row_id BIGINT, key_text STRING, value_text STRING, save_token STRING, bucket INT"
)
# Saved rows are dealt to this many partitions of their save by a hash of the result's name.
BUCKETS = 64
DROP = "drop"
# Key text stored for an overall mean, which has no key of its own.
OVERALL_LABEL = "Ave"


def _sql_text(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check_identifier(name: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name or "") is None:
        raise ValueError(f"invalid namespace {name!r}")
    return name


def _checked_token(token: str) -> str:
    if not isinstance(token, str) or re.fullmatch(r"[A-Za-z0-9_]+", token) is None:
        raise ValueError(f"unexpected save token {token!r}")
    return token


def _token(df: DataFrame) -> Column:
    """The save token of a registry or rows table; NULL for tables written without tokens."""
    if "save_token" in df.columns:
        return F.col("save_token")
    return F.lit(None).cast("string")


def bucket_of(name: Column) -> Column:
    """The partition that holds the rows of a lower-cased name."""
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def active_entries(registry: DataFrame) -> DataFrame:
    """Registrations that no later replacement or drop retires."""
    if "retired_token" not in registry.columns:
        return registry
    named = registry.withColumn("_name", F.lower("table_name"))
    retired = named.filter(F.col("retired_token").isNotNull()).select("_name", F.col("retired_token").alias("save_token"))
    saves = named.filter(~F.col("action").eqNullSafe(DROP))
    return saves.join(retired.distinct(), ["_name", "save_token"], "left_anti").drop("_name")


def winning_entries(registry: DataFrame) -> DataFrame:
    """Per valid lower-cased name, the winning registration: ``name``, ``key_column``,
    ``value_column``, ``save_token`` and ``registry_id`` of the active entry with the lowest
    ``(registry_id, save_token)``. A replacement keeps the number of what it replaces and goes first.
    """
    active = active_entries(registry)
    entry = F.struct(
        F.col("col1_name").alias("key_column"),
        F.col("col2_name").alias("value_column"),
        _token(active).alias("save_token"),
        "registry_id",
    )
    original = F.col("retired_token").isNull() if "retired_token" in active.columns else F.lit(True)
    order = F.struct(F.col("registry_id"), original, _token(active))
    return (
        active.select(F.lower("table_name").alias("name"), entry.alias("_entry"), order.alias("_order"))
        .filter(is_valid_name(F.col("name")))
        .groupBy("name")
        .agg(F.min_by("_entry", "_order").alias("_entry"))
        .select("name", "_entry.*")
    )


def _keyed_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lower("table_name").alias("name"),
        "row_id",
        F.col("key_text").alias("key"),
        F.col("value_text").alias("value"),
        _token(rows).alias("save_token"),
    )


def _same_save(left: DataFrame, right: DataFrame) -> Column:
    return (left["name"] == right["name"]) & left["save_token"].eqNullSafe(right["save_token"])


def listed_results(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Saved results: ``name``, ``key_column``, ``value_column``.

    A result is listed when ``registry`` registers it and ``rows`` holds rows of its winning
    registration, names compared lower-cased; its columns come from that registration. Names
    holding characters outside a-z, 0-9 and _ are not listed.
    """
    winners = winning_entries(registry)
    stored = _keyed_rows(rows).select("name", "save_token").distinct()
    listed = winners.join(stored, _same_save(winners, stored), "left_semi")
    return listed.select("name", "key_column", "value_column")


def listed_rows(registry: DataFrame, rows: DataFrame, *more: Column) -> DataFrame:
    """Rows of every listed result: ``name``, ``row_id``, ``key``, ``value``, ordered by name and row_id.

    ``more`` are further columns, which may use the ``save_token`` that a row was saved under.
    """
    winners = materialize(winning_entries(registry).select("name", "save_token"))
    keyed = _keyed_rows(rows)
    joined = join_small(keyed, winners, ["name"], "inner", materialized=True)
    return (
        joined.filter(keyed["save_token"].eqNullSafe(winners["save_token"]))
        .select("name", "row_id", "key", "value", keyed["save_token"])
        .select("name", "row_id", "key", "value", *more)
        .orderBy("name", "row_id")
    )


def result_rows(
    result: DataFrame,
    name: str,
    key_column: str,
    value_column: str,
    *,
    label: str = OVERALL_LABEL,
) -> tuple[DataFrame, DataFrame]:
    """The rows and registry entry for saving one result under ``name``.

    ``result`` has a key column and a measure, or only a measure (an overall mean), in which
    case every key cell holds ``label``. Cells are stored as text; rows are numbered in the
    result's own order (a ranking keeps its order).
    """
    check_name(name)
    cols = result.columns
    if len(cols) == 1:
        key, value = F.lit(label), F.col(cols[0])
    elif len(cols) == 2:
        key, value = F.col(cols[0]), F.col(cols[1])
    else:
        raise ValueError(f"a saved result has one or two columns, not {len(cols)}")
    rows = result.select(
        F.lit(name).alias("table_name"),
        (F.monotonically_increasing_id() + 1).alias("row_id"),
        key.cast("string").alias("key_text"),
        value.cast("string").alias("value_text"),
    )
    entry = result.sparkSession.createDataFrame(
        [(name, key_column, value_column)], "table_name STRING, col1_name STRING, col2_name STRING"
    )
    return rows, entry


class ResultStore:
    """A registry and saved rows kept as two tables in one catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = _check_identifier(namespace)
        self.registry_table = f"`{namespace}`.`result_registry`"
        self.rows_table = f"`{namespace}`.`saved_rows`"

    @classmethod
    def open(cls, spark: SparkSession, namespace: str, location: str | None = None) -> ResultStore:
        """Open a store, creating the namespace (at ``location`` if given) and its tables if missing.

        The tables live in fixed folders under the namespace's location, and partitions already
        there are registered on open, so a store reopened from a new session (or a fresh
        catalog) over the same folder finds every result saved before.
        """
        _check_identifier(namespace)
        create = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
        if location:
            create += " LOCATION " + _sql_text(location)
        spark.sql(create)
        store = cls(spark, namespace)
        base = location or store._namespace_location()
        for table, schema, keys, folder in (
            (store.registry_table, STORE_REGISTRY_SCHEMA, "save_token", "result_registry"),
            (store.rows_table, STORE_ROWS_SCHEMA, "save_token, bucket", "saved_rows"),
        ):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet PARTITIONED BY ({keys}) "
                f"LOCATION {_sql_text(base.rstrip('/') + '/' + folder)}"
            )
            store._recover(table)
        return store

    def _recover(self, table: str) -> None:
        """Register partitions already in the table's folder; a folder not yet written has none."""
        try:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        except Exception as error:
            if "FileNotFoundException" not in str(error) and "does not exist" not in str(error):
                raise

    def _namespace_location(self) -> str:
        for row in self.spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{self.namespace}`").collect():
            if row[0] == "Location":
                return row[1]
        raise RuntimeError(f"namespace {self.namespace} has no location")

    def registry(self) -> DataFrame:
        return self.spark.table(self.registry_table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.rows_table)

    def _location(self, table: str) -> str:
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
            if row["col_name"] == "Location":
                return row["data_type"]
        raise RuntimeError(f"table {table} has no location")

    def _write(self, df: DataFrame, table: str, partitions: Sequence[str], *keys: str) -> None:
        """Write whole partitions of ``table``, each given as SQL, and add them to the catalog.

        The rows are written by path as a dynamic partition overwrite, which stages its files in
        a folder of its own, so saves running at the same time in separate jobs never share a
        staging folder.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("save_token", *keys)
            .parquet(self._location(table))
        )
        if partitions:
            added = " ".join(f"PARTITION ({partition})" for partition in partitions)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
        self.spark.sql(f"REFRESH TABLE {table}")

    def _write_rows(self, rows: DataFrame, names: DataFrame, token: str) -> None:
        """Write rows as one save. ``names`` holds their results' names, column ``table_name``."""
        bucket = bucket_of(F.lower("table_name")).alias("bucket")
        used = sorted(row["bucket"] for row in names.select(bucket).distinct().collect())  # at most BUCKETS rows
        dealt = rows.select(*ROW_COLUMNS[:-1], F.lit(token).alias("save_token"), bucket).hint("rebalance", "bucket")
        partitions = [f"save_token = '{_checked_token(token)}', bucket = {at}" for at in used]
        self._write(dealt, self.rows_table, partitions, "bucket")

    def _write_entries(self, entries: DataFrame, token: str) -> None:
        """Write registry rows as one file, so that they all count or none."""
        absent = [F.lit(None).cast("string").alias(c) for c in ("retired_token", "action") if c not in entries.columns]
        entries = entries.select("*", *absent).select(*REGISTRY_COLUMNS[:-1], "retired_token", "action")
        stamped = entries.withColumn("save_token", F.lit(token)).coalesce(1)
        self._write(stamped, self.registry_table, [f"save_token = '{_checked_token(token)}'"])

    def adopt(self, registry: DataFrame, rows: DataFrame) -> None:
        """Add registry entries and saved rows that were kept without save tokens, as one save, to an empty store."""
        token = "adopted_" + uuid.uuid4().hex
        self._write_entries(registry.select(*REGISTRY_COLUMNS[:-1]), token)
        self._write_rows(rows, rows, token)

    def save(self, rows: DataFrame, entries: DataFrame) -> None:
        """Save many results at once; names already registered are skipped.

        ``rows`` has ``table_name, row_id, key_text, value_text``; ``entries`` has one row per
        name with ``table_name, col1_name, col2_name``. Names must be clean (see
        :func:`tabtally.functions.names.clean_name`). Rows are written first, then the registry
        entries that make them visible.
        """
        token = uuid.uuid4().hex
        registered = active_entries(self.registry()).select(F.lower("table_name").alias("table_name"))
        new_entries = materialize(
            entries.select(*ENTRY_COLUMNS)
            .filter(is_valid_name(F.col("table_name")))
            .dropDuplicates(["table_name"])
            .join(registered, "table_name", "left_anti")
        )
        if new_entries.isEmpty():
            return
        fresh = join_small(
            rows.select(*ROW_COLUMNS[:-1]), new_entries.select("table_name"), "table_name", "left_semi",
            materialized=True,
        )
        self._write_rows(fresh, new_entries, token)
        base = self.registry().agg(F.max("registry_id").alias("m")).first()["m"] or 0
        numbered = (F.lit(base) + F.monotonically_increasing_id() + 1).alias("registry_id")
        self._write_entries(new_entries.select(numbered, *ENTRY_COLUMNS), token)

    def replace(self, rows: DataFrame) -> str:
        """Write ``rows`` in place of the saved rows of their names; return the save token they carry.

        ``rows`` has ``table_name, row_id, key_text, value_text``. Names that are not saved are left
        out, saved names without a row in ``rows`` stay as they are.
        """
        token = uuid.uuid4().hex
        winners = winning_entries(self.registry()).withColumnRenamed("name", "table_name")
        replaced = materialize(winners.join(rows.select("table_name").distinct(), "table_name", "left_semi"))
        if replaced.isEmpty():
            return token
        fresh = join_small(
            rows.select(*ROW_COLUMNS[:-1]), replaced.select("table_name"), "table_name", "left_semi", materialized=True
        )
        self._write_rows(fresh, replaced, token)
        self._write_entries(
            replaced.select(
                "registry_id",
                "table_name",
                F.col("key_column").alias("col1_name"),
                F.col("value_column").alias("col2_name"),
                F.col("save_token").alias("retired_token"),
                F.lit("replace").alias("action"),
            ),
            token,
        )
        return token

    def save_all(self, results: Iterable[tuple[DataFrame, DataFrame]]) -> None:
        """Save several ``(rows, entry)`` pairs from :func:`result_rows` in one write."""
        pairs = list(results)
        if not pairs:
            return
        rows, entries = pairs[0]
        for r, e in pairs[1:]:
            rows, entries = rows.unionByName(r), entries.unionByName(e)
        self.save(rows, entries)

    def list(self) -> DataFrame:
        """The saved results: ``name``, ``key_column``, ``value_column``."""
        return listed_results(self.registry(), self.rows())

    def read(self, name: str) -> DataFrame:
        """One saved result as key and value text, in saved order; raises if it is not saved."""
        check_name(name)
        winner = winning_entries(self.registry().filter(F.lower("table_name") == name)).first()
        rows = None if winner is None else self._rows_of(name, winner["save_token"])
        if rows is None or rows.isEmpty():
            raise KeyError(f"no saved result named {name!r}")
        return rows.orderBy("row_id").select(
            F.col("key_text").alias(winner["key_column"]), F.col("value_text").alias(winner["value_column"])
        )

    def _rows_of(self, name: str, token: str) -> DataFrame:
        """The rows of one name in one save, from the one partition that can hold them."""
        bucket = self.spark.range(1).select(bucket_of(F.lit(name))).first()[0]
        here = (F.col("save_token") == token) & (F.col("bucket") == bucket)
        return self.rows().filter(here & (F.lower("table_name") == name))

    def read_all(self, *more: Column) -> DataFrame:
        """Every saved row of every listed result: ``name``, ``row_id``, ``key``, ``value`` and ``more``."""
        return listed_rows(self.registry(), self.rows(), *more)

    def publish(self, names: Iterable[str]) -> None:
        """Create a catalog view ``id, key, value`` for each of a few names, to be queried like a table.

        A view always shows the rows that count now, also after a replacement, and none after a drop.
        """
        for name in names:
            if check_name(name) in ("result_registry", "saved_rows"):
                raise ValueError(f"{name!r} is a table of the store")
            bucket = self.spark.range(1).select(bucket_of(F.lit(name))).first()[0]
            entries = f"SELECT * FROM {self.registry_table} WHERE lower(table_name) = '{name}'"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS "
                "SELECT row_id AS id, key_text AS key, value_text AS value "
                f"FROM {self.rows_table} WHERE bucket = {bucket} AND lower(table_name) = '{name}' AND save_token = ("
                "SELECT min_by(save_token, struct(registry_id, retired_token IS NULL, save_token)) "
                f"FROM ({entries}) WHERE NOT action <=> '{DROP}' AND save_token NOT IN "
                f"(SELECT retired_token FROM ({entries}) WHERE retired_token IS NOT NULL))"
            )

    def drop_where(self, condition: Callable[[Column], Column]) -> None:
        """Drop every result whose lower-cased, valid name satisfies ``condition(name)``, and its view.

        Each registration of those names is retired by one new registry row. No saved row is touched.
        """
        token, name = "drop_" + uuid.uuid4().hex, F.lower("table_name")
        doomed = materialize(
            active_entries(self.registry())
            .filter(is_valid_name(name) & condition(name))
            .select("registry_id", *ENTRY_COLUMNS, F.col("save_token").alias("retired_token"), F.lit(DROP).alias("action"))
        )
        if doomed.isEmpty():
            return
        self._write_entries(doomed, token)
        views = self.spark.sql(f"SHOW VIEWS IN `{self.namespace}`").filter("NOT isTemporary").select("viewName")
        for row in views.filter(condition(F.col("viewName"))).collect():
            self.spark.sql(f"DROP VIEW IF EXISTS `{self.namespace}`.`{row['viewName']}`")

    def copy_to(self, target: ResultStore) -> None:
        """Copy the results that are saved now to an empty store, leaving out retired rows."""
        winners = winning_entries(self.registry())
        target.adopt(
            winners.select(
                "registry_id",
                F.col("name").alias("table_name"),
                F.col("key_column").alias("col1_name"),
                F.col("value_column").alias("col2_name"),
            ),
            self.read_all().select(
                F.col("name").alias("table_name"), "row_id", F.col("key").alias("key_text"), F.col("value").alias("value_text")
            ),
        )

    def drop(self, name: str) -> None:
        """Drop one saved result and its registry entries; dropping a missing name does nothing."""
        check_name(name)
        self.drop_where(lambda n: n == F.lit(name))


def derived_name(*parts: str) -> str:
    """A clean result name from text parts (``games`` + ``winner`` + ``count``)."""
    return clean_name_text("".join(parts))


def save_result(
    store: ResultStore,
    result: DataFrame,
    name: str,
    key_column: str,
    value_column: str,
    *,
    label: str = OVERALL_LABEL,
) -> None:
    """Save one result under ``name`` unless that name is already registered (first save wins).

    ``key_column`` is cleaned like derived names and gets ``_key`` appended when it is ``id``
    or ``count``, so it never clashes with a saved table's own columns.
    """
    key = clean_name_text(key_column)
    if key in ("id", "count"):
        key += "_key"
    store.save(*result_rows(result, name, key, value_column, label=label))


def list_results(store: ResultStore) -> DataFrame:
    """The saved results of a store: ``name``, ``key_column``, ``value_column``."""
    return store.list()


def read_result(store: ResultStore, name: str) -> DataFrame:
    """One saved result as key and value text in saved order; raises ``KeyError`` if not saved."""
    return store.read(name)


def drop_result(store: ResultStore, name: str) -> None:
    """Drop one saved result; dropping a name that is not saved does nothing."""
    store.drop(name)
