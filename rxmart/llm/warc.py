"""Web archives (WARC) in which each payload is stored once.

Only the headers are shuffled, by payload digest: the record with the smallest
id keeps its payload as a response, the others become revisit records that
refer to it. Archives are written with fresh headers, one gzip member for each
record, and revisits are resolved again when archives are read.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm.graph import saved
from rxmart.llm.storage import new_file, open_file

MIN_SHARED_BYTES = 100
"""Shorter payloads are cheaper to store than to refer to."""

MAX_BROADCAST_ROWS = 1_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_id(page: int) -> str:
    return f"<urn:page:{page}>"


def page_of(record: str) -> int:
    return int(record.removeprefix("<urn:page:").removesuffix(">"))


def record(page: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit carries the digest but not the payload."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record of a compressed archive."""
    data = gzip.GzipFile(fileobj=stream)
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record")
        head = {}
        while line := data.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = data.read(int(head["content-length"]))
        if data.read(4) != b"\r\n\r\n":
            raise ValueError("cut WARC record")
        yield head, block.partition(b"\r\n\r\n")[2]


def revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """``id`` and ``refers_to`` of each page whose payload a page with a smaller id has too."""
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    heads = saved(pages.where(F.col(id_col).isNotNull()).where(F.octet_length(F.col(payload_col)) >= MIN_SHARED_BYTES)
                  .select(F.col(id_col).cast("long").alias("id"), F.sha2(payload, 256).alias("digest")))
    first = heads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("refers_to < last")
    return heads.join(first, "digest").where("id > refers_to").select("id", "refers_to")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: datetime | None = None) -> DataFrame:
    """Write a record for each page and return the archives: ``path`` and ``n_records``.

    A null payload or URL counts as empty. Pages without an id can't be referred
    to and are left out; ids must be unique. ``folder`` must be one that all
    executors share.
    """
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    again = saved(revisits(pages, id_col, payload_col).distinct())
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.join(F.broadcast(again) if again.count() <= MAX_BROADCAST_ROWS else again, "id", "left").select("id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out:
            for batch in batches:
                for page, url, payload, refers_to in zip(*batch.columns):
                    out.write(record(page.as_py(), url.as_py(), payload.as_py().encode(), refers_to.as_py(), written))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])

    return saved(rows.mapInArrow(write, "path string, n_records long"))


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, with revisits resolved.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest`` (SHA-256 in
    hexadecimal), ``payload_bytes`` (of a revisit: those of the response it
    refers to) and ``refers_to``. A payload that doesn't match its digest is an
    error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_file(path) as stream:
                    for head, payload in read_archive(stream):
                        digest, revisit = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"] == "revisit"
                        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload in {path}")
                        rows.append((page_of(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], digest,
                                     None if revisit else len(payload), page_of(head["warc-refers-to"]) if revisit else None))
                columns = list(zip(*rows)) or [()] * 6
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["page_id", "url", "record_type", "payload_digest", "own_bytes", "refers_to"])

    paths = archives.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    found = saved(paths.mapInArrow(read, "page_id long, url string, record_type string, payload_digest string, own_bytes long, refers_to long"))
    wanted = found.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    originals = found.join(wanted, "page_id", "left_semi").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("original_bytes"))
    return found.join(originals, "refers_to", "left").select(
        "page_id", "url", "record_type", "payload_digest", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "refers_to")
