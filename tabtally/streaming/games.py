"""Running summaries of game rows as they land in a folder of Parquet files.

Rows arrive in any order and late rows are never dropped, so the aggregates keep one state
entry per key for the life of the stream (a state store such as RocksDB keeps that off the
heap). Spark combines each micro-batch per task before it touches the state, so a hot key costs
one update per task and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabtally.operators.dedup import dedup_by_key
from tabtally.operators.summaries import mean_by_key, top_rows, value_counts
from tabtally.sources.tables import GAMES_SCHEMA
from tabtally.streaming.sinks import append_files, keep_latest


def read_games_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Game rows arriving as Parquet files in ``landing``, with the declared games schema."""
    reader = spark.readStream.schema(GAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_winner_counts(stream: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``target`` holding the count of rows per winner value seen so far."""
    return keep_latest(value_counts(stream, "winner"), target, checkpoint, **kw)


def stream_mean_rank_by_winner(stream: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``target`` holding the truncated mean white_rank per winner value seen so far."""
    return keep_latest(mean_by_key(stream, "winner", "white_rank"), target, checkpoint, **kw)


def stream_top_white_players(stream: DataFrame, target: str, checkpoint: str, k: int = 20, **kw) -> StreamingQuery:
    """Keep ``target`` holding the ``k`` handles playing white most often so far.

    Every micro-batch ranks all counts, which the stream's own state holds, so a stop in the middle
    of writing ``target`` loses nothing: the replayed batch writes the same leaders.
    """
    counts = value_counts(stream, "white_player", name="top")
    return keep_latest(counts, target, checkpoint, shape=lambda batch: top_rows(batch, "top", "white_player", k), **kw)


def drop_copies_in_task(stream: DataFrame, key: str = "game_id") -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch, before any shuffle.

    Nothing is remembered between batches. Copies of one game that make up a large share of the
    input reach the shuffle at most once per batch.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def firsts(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch]).append_column("_row", pa.array(np.arange(batch.num_rows)))
            keep = table.group_by(key, use_threads=False).aggregate([("_row", "min")]).column("_row_min")
            rows = pc.take(keep, pc.sort_indices(keep))
            chosen = table.take(rows).drop_columns(["_row"])
            yield from chosen.to_batches()

    return stream.mapInArrow(firsts, stream.schema)


def stream_dedup_games(stream: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each game to ``target`` the first time its game_id arrives, however late a copy comes.

    Copies are first dropped inside each task, then a stateful de-duplication keyed by game_id
    (its state holds every id seen) drops copies across tasks and micro-batches.
    """
    deduped = dedup_by_key(drop_copies_in_task(stream), ["game_id"])
    return append_files(deduped, target, checkpoint, **kw)
