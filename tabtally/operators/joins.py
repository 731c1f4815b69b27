"""Joins against per-file or per-name tables that are usually small but not bounded.

A table with one row per uploaded file is tiny for a few files and large for millions. It is
broadcast only after it has been written to the checkpoint folder and its size measured against
``spark.sql.autoBroadcastJoinThreshold``. Above that, the join is a salted shuffle join: each
row of the big side goes to one of its key's buckets by a hash of the whole row, and the small
side is copied into those buckets, so a key holding a large share of the big side (one file with
a third of all lines) is spread over many tasks instead of one. Where the small side says how many
rows each key has, only large keys are split, into buckets of bounded size; otherwise every key
gets ``salt_buckets``. Spark's adaptive skew handling cannot be relied on here: it declines to
split a join whose output partitioning a later aggregate reuses.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabtally.session import materialize

_FIXED_WIDTH = 8
DEFAULT_SALT_BUCKETS = 32
#: A key is split beyond this many rows. The size grows with the data so that at most MOST_SPLIT_KEYS keys are.
BUCKET_ROWS, MOST_SPLIT_KEYS = 1_000_000, 100_000
_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """The broadcast size limit in bytes from the session (a negative value disables broadcast)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if match is None or match.group(2) not in _UNITS:
        return 10 << 20
    return int(match.group(1)) * _UNITS[match.group(2)]


def row_bytes(df: DataFrame):
    """A column expression: bytes of one row's values, text lengths plus eight per other cell."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(df["`" + field.name.replace("`", "``") + "`"]), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED_WIDTH))
    width = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        width = width + p
    return width.cast("bigint")


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows' values: text lengths plus eight bytes per other cell."""
    total = df.select(F.sum(row_bytes(df)).alias("b")).first()["b"]
    return int(total or 0)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    materialized: bool = False,
    size: int | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    rows: str | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its measured size allows.

    ``small`` is written to the shared folder first (unless ``materialized`` says it already
    was), so measuring it does not run its plan twice and its rows are the ones the join reads.
    A caller that already knows the size in bytes passes it as ``size``. ``rows`` names a column of
    ``small`` that counts each key's rows in ``big``.
    """
    if not materialized:
        small = materialize(small)
    limit = broadcast_limit(big.sparkSession)
    if size is None and limit >= 0:
        size = measured_bytes(small)
    if limit >= 0 and size <= limit:
        return big.join(F.broadcast(small), on, how)
    if rows is not None:
        return sized_join(big, small, on, how, rows)
    return salted_join(big, small, on, how, salt_buckets)


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def _copies(small: DataFrame, buckets: Column) -> DataFrame:
    """``small`` with a copy of each row for each of its buckets, numbered in ``_salt``."""
    return small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), buckets.cast("bigint") - 1)))


def salted_join(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str, salt_buckets: int
) -> DataFrame:
    """A shuffle join on ``on`` plus a salt, with ``small`` copied into every salt bucket."""
    keys = [on] if isinstance(on, str) else list(on)
    salted_big = big.withColumn("_salt", F.pmod(_row_hash(big), F.lit(salt_buckets)))
    return salted_big.join(_copies(small, F.lit(salt_buckets)), keys + ["_salt"], how).drop("_salt")


def sized_join(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str, rows: str, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """A shuffle join that splits each key by its number of rows in ``big``, column ``rows`` of ``small``.

    Keys with up to ``bucket_rows`` rows stay whole. The list of the others is broadcast: it has at
    most MOST_SPLIT_KEYS rows, whatever the size of the data.
    """
    keys = [on] if isinstance(on, str) else list(on)
    total, most = small.agg(F.sum(rows), F.max(rows)).first()
    size = max(bucket_rows, (total or 0) // MOST_SPLIT_KEYS)
    buckets, own = F.ceil(F.col(rows) / size), F.lit(1)
    row_hash = _row_hash(big)
    if (most or 0) > size:
        split = small.filter(F.col(rows) > size).select(*keys, buckets.alias("_buckets"))
        big, own = big.join(F.broadcast(split), keys, "left"), F.coalesce("_buckets", F.lit(1))
    salted_big = big.withColumn("_salt", F.pmod(row_hash, own)).drop("_buckets")
    return salted_big.join(_copies(small, buckets), keys + ["_salt"], how).drop("_salt")
