"""Token ids as length-delimited binary records, with an index for shuffled reads.

A shard file is a sequence of frames, all numbers little-endian::

    uint64  payload length
    uint32  masked checksum of those 8 bytes
    bytes   payload: int64 document id, then the token ids
    uint32  masked checksum of the payload

Ids take 2 bytes each where the vocabulary allows it, else 4. A checksum is a
CRC-32, rotated right by 15 bits plus a constant, so that a record which itself
holds checksums keeps a sound one. The index is a Parquet table with each
record's shard, byte offset, length and place in the whole token stream.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxmart.llm.storage import new_file, open_file
from rxmart.llm.tokens import encoded_rows, encoder

MASK = 0xA282EAD8


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end; a damaged or cut frame is an error."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_checksum(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.records"


def write_records(docs: DataFrame, folder: str, vocabulary: Broadcast, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode documents and write them in ascending id order; returns the index.

    ``end_id`` follows each document and a null text counts as empty. Rows
    without an id have no place in the order and are left out; rows that share
    an id follow each other. ``folder`` must be one that all executors share.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset, start = TaskContext.get().partitionId(), 0, 0
        with new_file(shard_path(folder, shard)) as out:
            for batch in batches:
                rows = []
                for i, ids in zip(batch.column(0).to_pylist(), encoded_rows(batch.column(1), vocabulary)):
                    framed = frame(struct.pack("<q", i) + ids.tobytes() + ids.dtype.type(end_id).tobytes())
                    out.write(framed)
                    rows.append((i, offset, len(framed), start, len(ids) + 1))
                    offset, start = offset + len(framed), start + len(ids) + 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(rows), pa.int64()), *columns],
                                                 ["shard", "id", "offset", "size", "start", "n_tokens"])

    ordered = texts.repartitionByRange(shards, "id").sortWithinPartitions("id", "text")
    index = ordered.mapInArrow(write, "shard long, id long, offset long, size long, start long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, vocabulary: Broadcast, summary=None, schema: str = "ids array<int>") -> DataFrame:
    """Read all records back, checking every frame: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all records before. ``summary`` may turn a
    record's ids into another value, of the column ``schema`` names, while they
    are in the task.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    summary = summary or (lambda ids: ids.astype(np.int32))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(vocabulary).dtype
        kind = pa.list_(pa.int32()) if "array" in schema else pa.int64()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            ids, starts, counts, values = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, counts)] + [pa.array(values, kind)],
                                              ["id", "start", "n_tokens", schema.split()[0]])

        for batch in batches:
            for shard, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                with open_file(shard_path(folder, shard)) as stream:
                    while (payload := read_frame(stream)) is not None:
                        ids = np.frombuffer(payload, dtype, offset=8)
                        rows.append((struct.unpack_from("<q", payload)[0], start, len(ids), summary(ids)))
                        start += len(ids)
                        if len(rows) == 1000:
                            yield table(rows)
                            rows = []
                if rows:
                    yield table(rows)

    spread = shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
    return spread.mapInArrow(read, f"id long, start long, n_tokens long, {schema}")
