"""Ingesting uploaded files as they land, each file whole, as a table of lines.

Landed files hold ``upload_lines`` rows (``file_name, line_no, line``); every upload file lies
wholly inside one landed file, so each micro-batch holds complete files and the batch jobs of
:mod:`tabtally.plans.uploads` apply to it unchanged. Writes skip files already present in the
target (ingestion) or replace their own batch's output (counts), so a micro-batch replayed after a
failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabtally.operators.summaries import value_counts
from tabtally.plans.uploads import ingest_uploads
from tabtally.sources.tables import UPLOAD_LINES_SCHEMA
from tabtally.sources.uploads import file_headers, plain_reading
from tabtally.streaming.sinks import for_each_batch


def read_upload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Upload lines arriving as Parquet files in ``landing``, with the declared lines schema."""
    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_ingest(stream: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Validate and append every arriving file to the ingest dataset at ``target``."""
    return for_each_batch(stream, lambda batch, _: ingest_uploads(batch, target), checkpoint, **kw)


def stream_file_winner_counts(stream: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write each micro-batch's per-file count request on column 2 under ``target``.

    Every batch writes its own ``batch_id=<n>`` folder with overwrite, so a batch replayed after
    a failure replaces its own output; the stream's checkpoint puts each landed file in exactly
    one batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = value_counts(plain_reading(batch, file_headers(batch)), "winner", by=["file_name"])
        counts.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return for_each_batch(stream, handle, checkpoint, **kw)


def file_counts_table(spark: SparkSession, target: str) -> DataFrame:
    """The per-file winner counts written so far."""
    return spark.read.parquet(target).select("file_name", "winner", F.col("count"))
