"""Keyed operators: one row per key, first-month rows, as-of lookups, merges.

Each is a composition of built-in DataFrame operations chosen so that a hot
key never lands whole in one task: ``max`` over a struct aggregates partially
on the map side, and the small per-key side of a join is left for adaptive
execution to broadcast at run time (or to split when it is skewed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Collapse many rows per key to one whole row: the greatest by ``order``.

    Ties on ``order`` are broken by the remaining columns in their order, so
    the kept row is a pure function of the multiset of rows; nulls are lowest
    and text compares by code point. The row is never mixed from several
    rows. Runs as a partial (map-side) aggregation, so a hot key costs one
    row per input partition in the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = [c for c in order if c in df.columns and c not in keys] + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best"))
    return best.select(*keys, *[F.col("_best." + c).alias(c) for c in ordered]).select(*df.columns)


def first_period_rows(staged: DataFrame, code: str = "HCPCS_Code", period: str = "period_date",
                      quarter: str = "quarter_idx", among: DataFrame | None = None) -> DataFrame:
    """All rows of the earliest month each code has in each quarter, in ``among`` if given.

    The first months are broadcast as one list for each code, so the rows
    themselves are filtered where they are read and never shuffled.
    """
    dated = staged.where(F.col(period).isNotNull())
    known = dated if among is None else among.where(F.col(period).isNotNull())
    firsts = known.groupBy(code, quarter).agg(F.min(period).alias("_first")).groupBy(code).agg(F.collect_list("_first").alias("_firsts"))
    return dated.join(F.broadcast(firsts), code).where(F.array_contains("_firsts", F.col(period))).select(*staged.columns)


def asof_previous(df: DataFrame, key: str, order: str, value: str, label: str | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """For each row, the latest strictly earlier row of its key with a value.

    ``order`` is a chronological integer (never a label); rows without a
    value are skipped however far back the previous one lies. Adds
    ``prev_<value>`` and, when ``label`` is given, ``prev_<label>``. A key's
    rows are few (one per quarter), so the window is bounded by the number of
    quarters, not by the feed.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(prefix + value, F.last(F.col(value), ignorenulls=True).over(w))
    if label is not None:
        out = out.withColumn(
            prefix + label,
            F.last(F.when(F.col(value).isNotNull(), F.col(label)), ignorenulls=True).over(w),
        )
    return out


def latest_before(probes: DataFrame, history: DataFrame, key: str, probe_order: str, order: str,
                  value: str, out: str) -> DataFrame:
    """As-of join: for each probe row, the value of the latest history row of
    the same key whose ``order`` is strictly below the probe's and whose
    value is present.

    History is one row per (key, order) at most; probes are unioned into it
    and a window carries the last present value forward, so no inequality
    join is ever planned.
    """
    h = history.where(F.col(value).isNotNull()).select(
        F.col(key), F.col(order).alias("_o"), F.lit(0).alias("_probe"), F.col(value).alias("_val")
    )
    p = probes.select(F.col(key), F.col(probe_order).alias("_o")).distinct().select(
        key, "_o", F.lit(1).alias("_probe"), F.lit(None).cast(h.schema["_val"].dataType).alias("_val")
    )
    w = Window.partitionBy(key).orderBy("_o", "_probe").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        h.unionByName(p)
        .withColumn("_prev", F.last("_val", ignorenulls=True).over(w))
        .where(F.col("_probe") == 1)
        .select(F.col(key), F.col("_o").alias(probe_order), F.col("_prev").alias(out))
    )
    return probes.join(found, [key, probe_order], "left")


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert: every update row wins; target rows of other keys stay.

    ``updates`` must be unique on ``keys``. A missing target counts as empty.
    """
    if target is None:
        return updates
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_changed_only(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                        values: Sequence[str], stamp: str) -> DataFrame:
    """As :func:`upsert`, but a key whose ``values`` all equal the stored
    ones (null equal to null) keeps its stored row, stamp included."""
    if target is None:
        return updates
    t = target.alias("t")
    u = updates.alias("u")
    cond = [F.col("t." + k) == F.col("u." + k) for k in keys]
    joined = t.join(u, cond, "full_outer")
    same = None
    for v in values:
        e = F.col("t." + v).eqNullSafe(F.col("u." + v))
        same = e if same is None else same & e
    take_target = F.col("u." + keys[0]).isNull() | (F.col("t." + keys[0]).isNotNull() & same)
    return joined.select(
        *[F.when(take_target, F.col("t." + c)).otherwise(F.col("u." + c)).alias(c) for c in target.columns]
    )


def change_counts(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row: update keys inserted, updated (a value differs) and unchanged.

    Each update key counts once even if the target repeats it: the key is
    unchanged when some stored row of it carries the same values. The join
    already partitions by the keys, so the per-key step adds no shuffle.
    """
    u = updates.select(*keys, *values)
    if target is None:
        return u.agg(
            F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("unchanged"),
        )
    t = target.select(*keys, *values, F.lit(True).alias("_in_target")).alias("t")
    joined = u.alias("u").join(t, [F.col("u." + k) == F.col("t." + k) for k in keys], "left")
    same = None
    for v in values:
        e = F.col("u." + v).eqNullSafe(F.col("t." + v))
        same = e if same is None else same & e
    per_key = joined.groupBy(*[F.col("u." + k).alias(k) for k in keys]).agg(
        F.max(F.col("t._in_target").isNotNull()).alias("_present"),
        F.max(F.col("t._in_target").isNotNull() & same).alias("_same"),
    )
    return per_key.agg(
        F.count_if(~F.col("_present")).alias("inserted"),
        F.count_if(F.col("_present") & ~F.col("_same")).alias("updated"),
        F.count_if(F.col("_same")).alias("unchanged"),
    )
