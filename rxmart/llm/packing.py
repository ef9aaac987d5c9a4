"""Best-fit packing of documents into training sequences of a fixed length.

Packing is bulk-synchronous best fit. Pieces and gaps are both ordered by
size; in each step all pieces of one length go to the successor of that length
among the gaps, the smallest gaps that still hold it. Where pieces and gaps
compete, ranks decide: the n-th piece takes the n-th gap. Then the gaps shrink
and the next length follows.

Lengths are at most ``capacity``, so the ordered pieces are runs of equal
lengths. The steps match whole runs by rank, which is the same for ten pieces
as for ten billion; every piece then looks up its own place in parallel.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.llm.tokens import ROWS_AT_ONCE, encoded_rows, ids_crc32
from rxmart.sources.workspace import materialize


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Match runs of pieces to runs of gaps, longest pieces first.

    ``counts`` has the number of pieces of each length. Returns rows of
    length, rank of the first piece, sequence of that piece and offset there;
    the pieces that follow in rank take the sequences that follow.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences with that gap, as first and count
    sizes: list[int] = []  # of gaps, ascending
    plan, sequences = [], 0

    def add(size: int, run: tuple[int, int]) -> None:
        if size not in gaps:
            gaps[size] = []
            bisect.insort(sizes, size)
        gaps[size].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left // (capacity // length))
                add(capacity, (sequences, opened))
                sequences += opened
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            taken = min(left, count)
            plan.append((length, rank, first, capacity - gap))
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            elif not gaps[gap]:
                del gaps[gap], sizes[at]
            if gap > length:
                add(gap - length, (first, taken))
            rank, left = rank + taken, left - taken
    return plan


def token_pieces(docs: DataFrame, vocabulary: Broadcast, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` into pieces.

    ``end_id`` follows each document; a null text counts as empty. Returns
    ``<id_col>``, ``piece``, ``start``, ``length``, ``ids_crc32``, with
    ``keep_ids`` also ``ids``, and each piece's rank among the pieces of its
    length in the same ``task``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            row, piece, start, length, crc, rank, kept = [], [], [], [], [], [], []
            for i, ids in enumerate(encoded_rows(batch.column(1), vocabulary)):
                ids = np.append(ids, ids.dtype.type(end_id))
                for k, at in enumerate(range(0, len(ids), capacity)):
                    own = ids[at : at + capacity]
                    for column, value in ((row, i), (piece, k), (start, at), (length, len(own)), (crc, ids_crc32(own)), (rank, seen[len(own)])):
                        column.append(value)
                    seen[len(own)] += 1
                    if keep_ids:
                        kept.append(own.astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *[pa.array(c, pa.int64()) for c in (start, length, crc)], pa.array([task] * len(row), pa.int32()), pa.array(rank, pa.int64())]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][: len(columns)])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids array<int>" * keep_ids
    # Ranks hold only as long as rows stay in their task, so the pieces are written once.
    return materialize(texts.mapInArrow(run, schema), "pieces").withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` as from ``token_pieces``; all other columns are carried along.
    Sequences are filled from offset 0 without gaps. An empty table stays
    empty; repeated rows and rows without an id are packed like any other.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    plan = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 4)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    plan_keys = (plan[:, 0] << 44) + plan[:, 1]
    columns = [c for c in pieces.columns if c not in ("task", "rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(plan_keys, (length << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.get_field_index(c)) for c in columns], pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])],
                [*columns, "sequence_id", "offset"])

    schema = StructType([f for f in pieces.schema if f.name in columns]).add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "rank").mapInArrow(place, schema)
