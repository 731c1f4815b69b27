"""Starting streaming queries that keep their result in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def keep_latest(result: DataFrame, target: str, checkpoint: str, *,
                shape: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, rewriting ``target`` with each new result.

    ``shape`` turns the full aggregate into the stored result (for example a top-k). Writing a
    whole micro-batch result under one path is idempotent, so a batch replayed after a failure
    leaves the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(target)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_files(result: DataFrame, target: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append a streaming result to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def for_each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, *,
                   available_now: bool = True) -> StreamingQuery:
    """Run ``handle`` on every micro-batch of arriving rows."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
