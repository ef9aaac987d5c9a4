"""Codes and packages that come and go, against sets compared month by month."""

from __future__ import annotations

import random
from datetime import date

from rxmart.plans.changes import feed_turnover


def plain_turnover(rows):
    """Each month's new, returned and gone things, by comparing whole sets."""
    months = sorted({month for *_, month in rows if month})
    out = {}
    for at, month in enumerate(months):
        result = []
        for things in (lambda m: {c for c, _, n in rows if n == m}, lambda m: {(c, p) for c, p, n in rows if n == m and p}):
            now, before = things(month), things(months[at - 1]) if at else set()
            older = set().union(*map(things, months[:at]))
            result.append((now - older, (now & older) - before, before - now))
        out[month] = (*map(sorted, result[0]), *map(len, result[1]))
    return out


def test_turnover_equals_comparing_whole_months(spark):
    draw = random.Random(4)
    months = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 3, 1), date(2024, 4, 1), date(2024, 5, 1), None]  # made up, with a gap
    rows = [(f"J{draw.randint(1, 12)}", draw.choice([None, "p1", "p2", "P1"]), draw.choice(months)) for _ in range(60)]
    rows += rows[:1] * 3
    staged = spark.createDataFrame(rows, "HCPCS_Code string, NDC2 string, period_date date")
    assert {r[0]: tuple(r[1:]) for r in feed_turnover(staged).collect()} == plain_turnover(rows)
    assert feed_turnover(staged.limit(0)).count() == 0
