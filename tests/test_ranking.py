"""Exact medians and ranks against brute force, with skewed and repeated values."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from rxmart.operators.ranking import exact_medians, exact_ranks


def made_up_values(seed: int):
    """Made-up groups: one hot group with many distinct and repeated values,
    small groups, a group of only nulls, zeros and negative values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        v = Decimal(rnd.randint(-50, 400000)) / 10000
        rows.append(("hot", "m", v if i % 7 else Decimal("1.0050"), None if i % 11 == 0 else v * 2))
    for g in range(40):
        for _ in range(rnd.randint(1, 9)):
            rows.append((f"g{g}", "m", Decimal(rnd.randint(0, 50)) / 100, Decimal(rnd.randint(0, 5))))
    rows.append(("nulls", "m", None, None))
    rows.append(("nulls", "m", None, Decimal("3")))
    rows.append(("pair", "m", Decimal("1.0049"), None))
    rows.append(("pair", "m", Decimal("1.0050"), None))
    return rows


def brute_median(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    s = sorted(values)
    n = len(s)
    return (s[(n + 1) // 2 - 1] + s[(n + 2) // 2 - 1]) / 2


def test_exact_medians_match_brute_force(spark):
    rows = made_up_values(7)
    df = spark.createDataFrame(rows, "k string, m string, a decimal(18,4), b decimal(18,4)").repartition(5)
    # A small sample rate forces several value buckets inside the hot group.
    got = exact_medians(df, ["k", "m"], ["a", "b"], bucket_width=5000).collect()
    by_key = defaultdict(lambda: ([], []))
    for k, m, a, b in rows:
        by_key[(k, m)][0].append(a)
        by_key[(k, m)][1].append(b)
    seen = set()
    for r in got:
        key = (r.k, r.m)
        seen.add(key)
        want_a = brute_median(by_key[key][0])
        want_b = brute_median(by_key[key][1])
        assert r.a_median == (None if want_a is None else want_a.quantize(Decimal("0.00001"))), key
        assert r.b_median == (None if want_b is None else want_b.quantize(Decimal("0.00001"))), key
        assert (r.a_n or 0) == sum(v is not None for v in by_key[key][0])
    assert seen == {k for k, (a, b) in by_key.items() if any(v is not None for v in a + b)}
    pair = [r for r in got if r.k == "pair"][0]
    assert pair.a_median.quantize(Decimal("0.0001"), ROUND_HALF_UP) == Decimal("1.0050")
    assert pair.a_median.quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("1.00")


def test_medians_independent_of_partitioning(spark):
    rows = made_up_values(11)
    df = spark.createDataFrame(rows, "k string, m string, a decimal(18,4), b decimal(18,4)")
    one = {tuple(r) for r in exact_medians(df.coalesce(1), ["k", "m"], ["a", "b"]).collect()}
    many = {tuple(r) for r in exact_medians(df.repartition(13), ["k", "m"], ["a", "b"], bucket_width=777).collect()}
    assert one == many


def test_exact_ranks_are_positions(spark):
    rows = [(k, v, i) for i, (k, _, v, _) in enumerate(made_up_values(3))]
    df = spark.createDataFrame(rows, "k string, v decimal(18,4), id long").repartition(4)
    got = exact_ranks(df, ["k"], "v", partitions=9).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r.k].append(r)
    for k, rs in groups.items():
        n = len(rs)
        assert all(r.n == n for r in rs)
        assert sorted(r.rn for r in rs) == list(range(1, n + 1)), k
        ordered = sorted(rs, key=lambda r: r.rn)
        assert [r.v for r in ordered] == sorted(r.v for r in rs)
    assert sum(len(v) for v in groups.values()) == sum(1 for r in rows if r[1] is not None)


def test_ranks_of_many_copies_and_groups_without_a_name(spark):
    # Made-up rows: 5,000 copies of one row, and groups whose key is null.
    rows = [("hot", 2)] * 5000 + [("hot", 1), ("hot", 3), (None, 7), (None, 5), (None, None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(4)
    got = exact_ranks(df, ["k"], "v", columns=["k", "v"], partitions=6)
    assert sorted((r.rn, r.v, r.n) for r in got.where("k is null").collect()) == [(1, 5, 2), (2, 7, 2)]
    hot = sorted((r.rn, r.v) for r in got.where("k = 'hot'").collect())
    assert hot == [(1, 1), *((i, 2) for i in range(2, 5002)), (5002, 3)]
    assert exact_ranks(df.limit(0), ["k"], "v").count() == 0


def test_medians_with_many_groups_equal_statistics(spark):
    rnd = random.Random(5)
    rows = [(f"c{rnd.randint(0, 30)}", Decimal(rnd.randint(0, 999)) / 100) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,4)")
    got = {r.k: r.v_median for r in exact_medians(df, ["k"], ["v"], bucket_width=3).collect()}
    by = defaultdict(list)
    for k, v in rows:
        by[k].append(v)
    for k, vs in by.items():
        assert got[k] == Decimal(statistics.median(vs)).quantize(Decimal("0.00001"))


def test_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([("a", Decimal("1"))], "k string, v decimal(18,4)")
    plan = exact_medians(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
