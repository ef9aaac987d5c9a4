"""Exact search for the largest inner products of query vectors with all vectors.

Vectors are turned so that the first coordinates carry most of their length
(the right singular vectors of the whole table), which changes no inner
product. Each task walks a share of the vectors from the longest to the
shortest. A pair's first coordinates give a partial sum, and by the inequality
of Cauchy and Schwarz the remaining ones add at most the product of their
lengths; a pair that can't reach its query's weakest result so far is left out,
and a share ends where no vector is long enough for any query. Pairs that
remain are computed in full from the vectors as given, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.sources.workspace import materialize

QUERIES_AT_ONCE = 4096
"""Mean number of queries that a task holds while vectors pass by."""
ROWS_AT_ONCE = 256
LARGEST = 2**63 - 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, one pair after the other; beyond 64 bits, the nearest number that fits."""
    lengths = np.sqrt((queries**2).sum(1) * (vectors**2).sum(1))
    exact = np.einsum("ij,ij->i", queries, vectors)
    out = np.clip(exact, -(2.0**62), 2.0**62).astype(np.int64)
    for i in np.flatnonzero(~(lengths < 2.0**52)):  # doubles may round these
        total = sum(int(a) * int(b) for a, b in zip(queries[i].tolist(), vectors[i].tolist()))
        out[i] = max(-LARGEST, min(LARGEST, total))
    return out


class _Search:
    """Some queries with their best results among the vectors seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.queries, self.turn, self.k = ids, queries, turn, k
        self.head = max(1, queries.shape[1] // 4)
        turned = queries @ turn
        self.first, self.rest = turned[:, : self.head], np.sqrt((turned[:, self.head :] ** 2).sum(1))
        self.length = np.sqrt((queries**2).sum(1))
        self.found_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), -LARGEST - 1)
        self.done = False

    def see(self, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray) -> None:
        """Compare vectors, none longer than those before."""
        weakest = self.scores[:, -1].astype(float)
        slack = 1e-9 * (1 + self.length * length.max())  # above what rounding can take from a bound
        self.done = bool((self.length * length.max() + slack < weakest).all())
        if self.done:
            return
        turned = vectors @ self.turn
        rest = np.sqrt((turned[:, self.head :] ** 2).sum(1))
        bound = self.first @ turned[:, : self.head].T + np.outer(self.rest, rest) + slack[:, None]
        query, vector = np.nonzero(~(bound < weakest[:, None]) & (self.ids[:, None] != ids))
        scores = np.concatenate([_products(self.queries[query[at : at + 65536]], vectors[vector[at : at + 65536]]) for at in range(0, len(query), 65536)] or [np.zeros(0, np.int64)])
        # The best k of old and new results of each query: the highest scores, then the smallest ids.
        every = np.concatenate([np.repeat(np.arange(len(self.ids)), self.k), query])
        scores, found = np.concatenate([self.scores.ravel(), scores]), np.concatenate([self.found_ids.ravel(), ids[vector]])
        order = np.lexsort((found, ~scores, every))
        starts = np.searchsorted(every[order], np.arange(len(self.ids)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores, self.found_ids = scores[best], found[best]

    def results(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > -LARGEST - 1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.ids[query], self.found_ids[query, place], self.scores[query, place])],
                                          ["query_id", "vec_id", "score"])


def _principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from the sum of its rows' outer products."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            rows /= np.maximum(1, np.sqrt((rows**2).sum(1)))[:, None]  # so that no few long vectors decide alone
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "x"])

    cells = vectors.select("x").mapInArrow(sums, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["at"].to_numpy()] = cells["x"].to_numpy()
    return np.linalg.svd(gram.reshape(width, width))[0]


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, other than the one with its own id.

    Components are whole numbers, as doubles. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; of equal scores the smaller id comes first,
    and a query with fewer than ``k`` partners has them all. Rows without an id,
    null vectors and those with null or non-finite components take no part;
    shorter vectors count as filled up with zeros. Ids are unique in each table.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(f"`{vector_col}`").cast("array<double>")
        finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), x.alias("x")).where("id is not null and x is not null").where(finite)

    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c * c))
    rows, asked = (materialize(usable(df).withColumn("length", length), name) for df, name in ((vectors, "vectors"), (queries, "queries")))
    width = max(1, rows.unionByName(asked).agg(F.max(F.size("x"))).first()[0] or 1)
    turn = spark.sparkContext.broadcast(_principal_directions(rows, width))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-asked.count() // QUERIES_AT_ONCE) or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, current = None, [], None
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            cell = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()  # twice the block and share, and 1 for vectors
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for start, end in zip(cuts, cuts[1:]):
                ids, x = batch.column(2).slice(start, end - start).to_numpy(), _matrix(batch.column(3).slice(start, end - start), width)
                if cell[start] // 2 != key:
                    if current is not None:
                        yield current.results()
                    key, waiting, current = cell[start] // 2, [], None
                if cell[start] % 2 == 0:
                    waiting.append((ids, x))
                elif waiting or current is not None:
                    if current is None:
                        current = _Search(np.concatenate([i for i, _ in waiting]), np.concatenate([q for _, q in waiting]), turn.value, k)
                        waiting = []
                    if not current.done:
                        current.see(ids, x, batch.column(4).slice(start, end - start).to_numpy())
        if current is not None:
            yield current.results()

    # Every block of queries meets every share of the vectors once.
    block, share = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(shares))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    met = asked.select(block.alias("block"), every(shares).alias("share"), F.lit(0).alias("kind"), "id", "x", "length").unionByName(
        rows.select(every(blocks).alias("block"), share.alias("share"), F.lit(1).alias("kind"), "id", "x", "length"))
    dealt = met.select((F.col("block") * shares + F.col("share")).alias("cell"), F.col("kind").cast("long").alias("kind"), "id", "x", "length") \
        .repartition(shares, "cell").sortWithinPartitions("cell", "kind", F.desc("length"), "id")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))  # at most k rows of each share
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
