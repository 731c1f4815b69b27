"""Web archives (WARC 1.1) of pages, written and read back by Spark.

Payloads go through a table of chunks, one row per record and chunk number, each with the digest of
the payload so far. A chunk becomes a record of its own: the first of type `response`, later ones
`continuation`, tied by the format's segment fields. No record, task or reader ever holds more of a
payload than a chunk, besides the input value itself. A payload seen before becomes a `revisit`.

A record starts with the version line, which is also what the reader splits files at; payloads are
cut inside any text that looks like it.

Defined results: a null html is an empty payload; a page without page_id is never a revisit and
cannot be referred to; rows that repeat both page_id and html are records of their own, all
responses if they come first; a null url is written as `about:blank`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.session import new_folder
from tabtally.sources.tables import read_table

VERSION = "WARC/1.1"
CHUNK = 1 << 20
LEAST_REVISIT = 100
FILE_RECORDS = 20_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
CHUNKS = "page_id long, url string, record long, refers_to long, payload_bytes long, payload_digest string, number int, last boolean, chunk binary, digest_so_far string"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with `payload_bytes`, `payload_digest` and, for repeats, the first page's id in `refers_to`."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    known = pages.where((F.col("payload_bytes") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "payload_digest")
    firsts = known.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    revisits = known.join(firsts, "payload_digest").where("page_id > refers_to").distinct()
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def cuts(payload: bytes) -> list[int]:
    """Where the payload's chunks end: at most CHUNK bytes apart, and inside every version line."""
    inside = [found.start() + 4 for found in re.finditer(re.escape(VERSION).encode(), payload)]
    return sorted({*range(CHUNK, len(payload), CHUNK), *inside, len(payload)})


def chunk_table(pages: DataFrame) -> DataFrame:
    """One row per record and chunk. A revisit has one empty chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                payload = (page.html or "").encode("utf-8", "surrogatepass") if pd.isna(page.refers_to) else b""
                digest, start = hashlib.sha256(), 0
                for number, end in enumerate(ends := cuts(payload), 1):
                    digest.update(chunk := payload[start:end])
                    rows.append((page.page_id, page.url, page.record, page.refers_to, page.payload_bytes, page.payload_digest, number, number == len(ends), chunk, digest.hexdigest()))
                    start, held = end, held + len(chunk) + 500
                    if held > 8 * CHUNK:
                        yield table(rows)
                        rows, held = [], 0
        yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[column.split()[0] for column in CHUNKS.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return pages.withColumn("record", F.monotonically_increasing_id()).mapInPandas(cut, CHUNKS)


def as_record(run: str) -> Column:
    """A chunk's WARC record, without the empty lines that end it."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    only = lambda condition, value: F.when(condition, value).otherwise("")
    identity = lambda number: F.concat(F.lit(f"<urn:{run}:"), F.col("record").cast("string"), F.lit(":"), number.cast("string"), F.lit(">"))
    first, revisit = F.col("number") == 1, F.col("refers_to").isNotNull()
    url = F.replace(F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"), F.lit(VERSION), F.lit("WARC%2F1.1"))
    http = only(first, F.concat(F.lit(HTTP), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n")))
    parted = ~first | ~F.col("last")
    return F.concat(
        F.lit(f"{VERSION}\r\n"),
        field("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", identity(F.col("number"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", url),
        only(F.col("page_id").isNotNull(), field("X-Page-ID", F.col("page_id"))),
        only(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"), field("X-Refers-To-Page-ID", F.col("refers_to")))),
        only(first, F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest"), F.lit("\r\nContent-Type: application/http; msgtype=response\r\n"))),
        only(parted, field("WARC-Segment-Number", F.col("number"))),
        only(~first, field("WARC-Segment-Origin-ID", identity(F.lit(1)))),
        only(~first & F.col("last"), field("WARC-Segment-Total-Length", F.col("payload_bytes") + len(HTTP) + F.length(F.col("payload_bytes").cast("string")) + 4)),
        field("Content-Length", F.octet_length(http) + F.octet_length("chunk")), F.lit("\r\n"), http, F.col("chunk").cast("string"),
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write `page_id, url, html` rows as compressed WARC files of at most FILE_RECORDS records into a new folder."""
    run = "tabtally-" + hashlib.sha256(folder.encode()).hexdigest()[:12]
    chunk_table(with_revisits(pages)).select(as_record(run)).write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a folder's archives, its payload bytes in `chunk`."""
    raw = spark.read.option("lineSep", f"{VERSION}\r\n").text(folder).where("value <> ''")
    head = F.col("head")
    field = lambda name: F.nullif(F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    block = F.substring(F.col("value").cast("binary"), F.octet_length(head) + 5, field("Content-Length").cast("int"))
    parsed = raw.withColumn("head", F.substring_index("value", "\r\n\r\n", 1)).select(
        field("WARC-Type").alias("type"), F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("origin"),
        field("WARC-Target-URI").alias("url"), field("X-Page-ID").cast("long").alias("page_id"), field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.regexp_extract(head, "(?m)^WARC-Payload-Digest: sha256:([0-9a-f]*)", 1).alias("stated_digest"), field("WARC-Segment-Number").cast("int").alias("number"), block.alias("block"),
    )
    http = F.when(F.col("type") == "continuation", "").otherwise(F.concat(F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1), F.lit("\r\n\r\n")))
    return parsed.withColumn("http", http).select(
        "*", F.regexp_extract("http", r"(?m)^Content-Length: (\d+)", 1).alias("stated_bytes"), F.substring("block", F.octet_length("http") + 1, F.octet_length("block")).alias("chunk"),
    ).drop("block", "http")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's page, type, and the size and digest of its whole payload, computed from what was read.

    Chunks of a long payload are digested one after another, in order. A revisit states both itself.
    """
    segments = read_segments(spark, folder)
    columns = ["page_id", "url", "type", "refers_to", "payload_bytes", "payload_digest"]
    revisit = F.col("type") == "revisit"
    whole = segments.where("number is null").select(
        "page_id", "url", "type", "refers_to", F.when(revisit, F.col("stated_bytes").cast("long")).otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2("chunk", 256)).alias("payload_digest"),
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = digest = None
        size = 0
        for batch in batches:
            done = []
            for part in batch.itertuples(index=False):
                if first is None or part.origin != first.origin:
                    if first is not None:
                        done.append((first.page_id, first.url, first.type, None, size, digest.hexdigest()))
                    first, digest, size = part._replace(chunk=b""), hashlib.sha256(), 0
                digest.update(part.chunk)
                size += len(part.chunk)
            yield pd.DataFrame(done, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
        if first is not None:
            yield pd.DataFrame([(first.page_id, first.url, first.type, None, size, digest.hexdigest())], columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    parted = segments.where("number is not null").repartition("origin").sortWithinPartitions("origin", "number")
    return whole.unionByName(parted.mapInPandas(join, "page_id long, url string, type string, refers_to long, payload_bytes long, payload_digest string"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder and list what reading them back gives."""
    write_archives(read_table(spark, data_dir, "pages"), folder := new_folder(spark, "warc"))
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
