"""Adding a computed column to documents, and dropping documents by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_text_column(df: DataFrame, text_col: str, new_col: str, kind: str, values: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``new_col``, computed batch by batch from ``text_col``; a null text counts as empty.

    The other columns travel as one struct, so their names can't clash with
    those used here. An existing ``new_col`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), values(batch.column(1))], ["row", "value"])

    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    done = packed.mapInArrow(run, StructType([packed.schema["row"]]).add("value", kind))
    return done.select(*[F.col("row")[c].alias(c) for c in df.columns if c != new_col], F.col("value").alias(new_col))


MAX_BROADCAST_IDS = 2_000_000


def beside(rows: DataFrame) -> DataFrame:
    """A narrow table to join to documents: sent to them up to ``MAX_BROADCAST_IDS`` rows, else joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_IDS else rows


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids`` (one column, computed already). Rows without an id stay."""
    return docs.join(beside(ids.toDF(id_col)), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
