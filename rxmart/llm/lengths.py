"""Exact token counts for every context limit, from one length histogram.

Documents are encoded once and counted by length. Running sums over the
histogram then answer, for any limit, how many documents fit, how many tokens
remain if longer documents are cut, and which quantile the limit is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.graph import saved
from rxmart.llm.tokens import encoded_rows

BLOCK = 4096
"""Lengths whose running sums one task computes."""


def length_histogram(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many documents have each encoded length. Null texts have length 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(ids) for ids in encoded_rows(batch.column(0), vocabulary)], pa.int64())], ["n_tokens"])

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length would mean as a context limit.

    Returns, for each length as ``context_limit``: ``n_docs`` of that very
    length, ``docs_that_fit`` (no longer than it), ``docs_cut`` (longer),
    ``tokens_kept`` (of all documents, each cut at the limit), ``tokens_lost``
    and ``quantile`` (share of documents that fit). For a limit between two
    rows, the documents that fit are those of the row below. Empty in, empty
    out.
    """
    counted = saved(histogram.select("n_tokens", "n_docs", F.floor(F.col("n_tokens") / BLOCK).alias("block")))
    blocks = counted.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    after = blocks.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")])
    suffix = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    total = counted.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("all_tokens"))
    longer = counted.join(after, "block").crossJoin(F.broadcast(total)).select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.col("docs_after") + F.coalesce(F.sum("n_docs").over(suffix), F.lit(0))).alias("docs_cut"),
        (F.col("tokens_after") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(suffix), F.lit(0))).alias("longer"))
    lost = F.col("longer") - F.col("docs_cut") * F.col("n_tokens")
    return longer.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", (F.col("all_docs") - F.col("docs_cut")).alias("docs_that_fit"), "docs_cut",
        (F.col("all_tokens") - lost).alias("tokens_kept"), lost.alias("tokens_lost"),
        (1 - F.col("docs_cut") / F.col("all_docs")).alias("quantile"))
