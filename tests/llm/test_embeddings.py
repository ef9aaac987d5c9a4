"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from rxmart.llm import embeddings


def test_links_equal_brute_force_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "GROUP", 7)  # large caps are then compared part by part
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    vectors = [rng.normal(size=16) for _ in range(30)] + [centre + rng.normal(size=16) * 0.1 for _ in range(40)] + [centre] * 5
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [None, *[1.0] * 15], 0), (103, [float("inf")] * 16, 0), (104, centre.tolist(), None), (105, [], 0), (106, [1.0, 2.0], 0)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(linked, component[None, :], len(vectors)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(component[i]), component[i] == i) for i in range(len(vectors))} | {r[0]: (0, r[0], True) for r in odd}
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()} == want
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_chains_of_links_are_one_component(spark):
    # Neighbours are 11 degrees apart (cosine 0.982), and every second one has a larger id than both of its own.
    ids = [k if k % 2 == 0 else 100 + k for k in range(30)]
    turn = np.radians(11) * np.arange(30)
    for dimension in (2, 64):
        rows = [(i, [float(np.cos(t)), float(np.sin(t)), *[0.0] * (dimension - 2)], 0) for i, t in zip(ids, turn)]
        found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1 if i in (0, 129) else 2, 0) for i in ids}


def test_links_through_a_larger_id_join_components():
    linked = np.zeros((5, 5), bool)
    for a, b in ((0, 4), (4, 2), (1, 3)):
        linked[a, b] = linked[b, a] = True
    assert embeddings.first_reachable(linked).tolist() == [0, 1, 0, 1, 0]
