"""The search for large inner products against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from rxmart.llm import inner_products


def all_pairs(queries, vectors, k):
    usable = lambda rows: {i: v for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, x in usable(queries).items():
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(x, y)), i) for i, y in usable(vectors).items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("queries_at_once,scale,k", [(4096, 300, 5), (7, 3, 4), (10, 2**29, 3)])
def test_equals_all_pairs(spark, monkeypatch, queries_at_once, scale, k):
    # Vectors made up for the test: lengths from tiny to large, many ties, copies, nulls and components that aren't numbers.
    monkeypatch.setattr(inner_products, "QUERIES_AT_ONCE", queries_at_once)
    draw = random.Random(scale)
    vectors = []
    for i in range(700):
        size = scale * draw.random() ** 4
        vectors.append((i, [float(math.floor(draw.gauss(0, 1) * size * 0.8**d)) for d in range(12)]))
    vectors += [(1000 + i, vectors[3][1]) for i in range(20)]
    vectors += [(2000, None), (2001, [None] * 12), (2002, [math.nan] * 12), (2003, [math.inf] + [0.0] * 11), (2004, [0.0] * 12), (2005, [1.0, 2.0]), (2006, [])]
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] > 2000]
    frame = lambda rows: spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, length int").repartition(3)
    found = inner_products.top_inner_products(frame(queries), frame(vectors), k)
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(queries, vectors, k)


def test_few_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert inner_products.top_inner_products(frame([]), frame([]), 5).count() == 0
    two = frame([(1, [1.0, 0.0]), (2, [3.0, 1.0])])
    assert [tuple(r) for r in inner_products.top_inner_products(two, two, 5).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
