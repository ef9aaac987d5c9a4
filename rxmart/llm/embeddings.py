"""Near-duplicate vectors by spherical-cap filters.

Filter directions are structured: a vector is rotated and cut into blocks, each
block has its own random code of unit vectors, and every combination of one
code word per block is a direction. So millions of directions need only a few
scores per block, and ranked sums of these list exactly the directions that the
vector exceeds. Vectors at a small angle fall into many of the same caps;
the caps of unrelated ones differ. Vectors are joined on caps and every pair
that meets is verified by its cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.graph import connected_components, saved

BLOCKS = 4
LEAST_DIMENSION = 64
"""Shorter vectors are turned into a space of so many dimensions, since blocks of one or two hold too few directions."""

CAPS_PER_VECTOR = 32
"""The height of the caps is such that each vector exceeds it in so many directions."""

GROUP = 1024
"""Vectors of a cap that one task compares at once."""


class Caps:
    """Random product code for vectors of one dimension."""

    def __init__(self, dimension: int, words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        space = max(dimension, LEAST_DIMENSION)
        self.rotation = np.linalg.qr(rng.normal(size=(space, space)))[0][:dimension]
        self.cuts = np.linspace(0, space, BLOCKS + 1).astype(int)
        self.codes = []
        for width in np.diff(self.cuts):
            code = rng.normal(size=(words, width))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True))
        self.listed = min(CAPS_PER_VECTOR, words * words)
        # The n best sums of two ranked lists pair an i-th with a j-th score where i * j <= n.
        rank = np.arange(1, self.listed + 1)
        self.left, self.right = np.nonzero(rank[:, None] * rank[None, :] <= self.listed)

    def of(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of the caps that hold a unit vector, ascending."""
        turned = vector @ self.rotation
        s = [code @ turned[a:b] for code, a, b in zip(self.codes, self.cuts[:-1], self.cuts[1:])]
        halves = (s[0][:, None] + s[1][None, :]).ravel(), (s[2][:, None] + s[3][None, :]).ravel()
        best = [np.argpartition(-half, self.listed - 1)[: self.listed] for half in halves]
        best = [found[np.argsort(-half[found])] for half, found in zip(halves, best)]
        left, right = best[0][self.left], best[1][self.right]
        top = np.argsort(-(halves[0][left] + halves[1][right]), kind="stable")[: self.listed]
        return np.sort(left[top] * len(halves[1]) + right[top])


def _file(words: int):
    codes: dict[int, Caps] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, label, values in zip(*(c.to_pylist() for c in batch.columns)):
                vector = np.array(values, np.float64)  # a null component becomes NaN
                largest = np.abs(vector).max(initial=0)
                if not math.isfinite(largest) or not largest:
                    continue
                vector /= largest
                vector /= math.sqrt(vector @ vector)
                if len(vector) not in codes:
                    codes[len(vector)] = Caps(len(vector), words)
                rows.append((i, label, vector.tobytes(), codes[len(vector)].of(vector)))
            ids, labels, vectors, caps = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(vectors, pa.binary()), pa.array(caps, pa.list_(pa.int64()))],
                ["id", "label", "vector", "caps"])

    return run


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        low = first.copy()
        np.minimum.at(low, first[a], first[b])
        while (low[low] != low).any():
            low = low[low]
        if (low == first).all():
            return first
        first = low


def _verify(min_cosine: float):
    """Count each linked pair in the first cap that its vectors share, and link their components."""
    def compared(cap: int, split: bool, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        rows = sorted(rows, key=itemgetter(1))
        side, ids, vectors, caps, copies = zip(*rows)
        ids, copies = np.array(ids), np.array(copies)
        x = np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
        linked = x @ x.T >= min_cosine
        np.fill_diagonal(linked, False)
        if split:  # parts of a large cap: only pairs across
            side = np.array(side)
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            return
        earlier = [np.array(c)[np.array(c) < cap] for c in caps]
        codes, places = np.unique(np.concatenate(earlier), return_inverse=True)
        if len(codes):
            holds = np.zeros((len(ids), len(codes)), np.float32)
            holds[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), places] = 1
            fresh = linked & (holds @ holds.T == 0)
        else:
            fresh = linked
        out = pd.DataFrame({"id": ids, "links": fresh @ copies, "low": ids[first_reachable(linked)]})
        yield out[(out["links"] > 0) | (out["low"] < out["id"])]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, rows = None, []
        for frame in frames:
            for label, size, cap, p, q, *row in frame.itertuples(index=False, name=None):
                if (label, size, cap, p, q) != now:
                    if len(rows) > 1:
                        yield from compared(now[2], now[3] != now[4], rows)
                    now, rows = (label, size, cap, p, q), []
                rows.append(row)
        if len(rows) > 1:
            yield from compared(now[2], now[3] != now[4], rows)

    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per row with an id: ``<id_col>``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (true for one vector of each component). Vectors that are
    null, empty, zero or hold a null or non-finite component, and those without
    a label, link with nothing; nor do vectors of different dimensions. Equal
    vectors are compared once and counted each. Ids must be unique.

    Every link reported is exact. A pair is missed only if its vectors share no
    cap, which at a cosine of 0.98 happens to far fewer than one pair in 1,000.
    """
    named = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("values"))
    # More vectors get more, smaller caps, so that a cap holds as many unrelated ones as before.
    words = max(16, math.ceil((CAPS_PER_VECTOR**2 * max(1, named.count()) / 10) ** (1 / BLOCKS) / 2))
    filed = saved(named.where("label is not null and values is not null").mapInArrow(
        _file(words), "id long, label string, vector binary, caps array<long>"))
    copies = saved(filed.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    same = filed.select("id", "label", "vector").join(copies, ["label", "vector"]).select("id", "rep", "copies")
    one = saved(filed.join(copies.select(F.col("rep").alias("id"), "copies"), "id"))

    size = F.length("vector")
    in_caps = one.select("id", "label", size.alias("size"), F.explode("caps").alias("cap"))
    shared = in_caps.groupBy("label", "size", "cap").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP)
    part = F.pmod(F.xxhash64("id"), parts)
    meets = in_caps.join(shared, ["label", "size", "cap"]).select(
        "label", "size", "cap", "id", part.alias("side"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    keys = ["label", "size", "cap", "p", "q"]
    groups = meets.select("label", "size", "cap", F.least("side", "other").alias("p"), F.greatest("side", "other").alias("q"), "side", "id").join(one.drop("label"), "id")
    found = saved(groups.select(*keys, "side", "id", "vector", "caps", "copies").repartition(*keys).sortWithinPartitions(*keys)
                  .mapInPandas(_verify(min_cosine), "id long, links long, low long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("id").alias("a"), F.col("low").alias("b")).union(same.select("id", "rep"))
    grouped = connected_components(edges)
    counted = same.join(links.withColumnRenamed("id", "rep"), "rep", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return named.select("id").join(counted, "id", "left").join(grouped, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
