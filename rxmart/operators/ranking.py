"""Exact medians and exact ranks that never gather a whole group in one task.

A drug code can carry a large share of the feed, so a group's values cannot
be sorted in one task or collected into one array. Medians work on distinct
values with their multiplicities (a map-side combined count) and split every
group into value buckets of a fixed width, which bounds their distinct values
at any scale. Ranks sort all rows by range, so that a large group spans many
partitions, and add up how many of its rows earlier partitions hold.

Exact medians follow the usual rule: with ``n`` values sorted ascending, the
mean of the values at positions ``floor((n+1)/2)`` and ``floor((n+2)/2)``,
computed in decimal. Repeated values count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rxmart.functions.columns import PRICE
from rxmart.sources.workspace import materialize

MEDIAN = DecimalType(19, 5)
"""Unrounded median of 4-dp values: the mean of two of them has 5 dp."""

MEDIAN_BUCKET_WIDTH = 1 << 20
"""Values of a median's bucket, in steps of the fourth decimal place: the most distinct prices of a group that one task sorts.

Narrow buckets hold hardly more than one price each, and then finding the middle bucket takes as long as sorting all prices."""


def _bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (keys, bucket): values in earlier buckets and the group total."""
    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*keys).orderBy("_b")
    return per_bucket.select(
        *keys,
        "_b",
        "_bc",
        F.coalesce(F.sum("_bc").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"),
    )


def value_counts(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """How often each non-null value of each measure occurs in each group.

    Columns: the keys, ``measure``, ``value`` and ``n``. Counts of several sets of rows add up,
    so stored ones can stand for the rows they came from.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(PRICE).alias("value")) for m in measures])
    stacked = df.select(*keys, F.inline(pairs)).where(F.col("value").isNotNull())
    return stacked.groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_medians(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  bucket_width: int = MEDIAN_BUCKET_WIDTH) -> DataFrame:
    """Exact median of each decimal measure per group, unrounded; see :func:`medians_of_counts`."""
    return medians_of_counts(value_counts(df, keys, measures), keys, measures, bucket_width)


def medians_of_counts(counts: DataFrame, keys: Sequence[str], measures: Sequence[str],
                      bucket_width: int = MEDIAN_BUCKET_WIDTH) -> DataFrame:
    """Exact medians from counts as :func:`value_counts` gives them, one row for each value of a group.

    Returns one row per group that has a non-null value in any measure, with
    ``<measure>_median`` as ``decimal(19,5)`` and ``<measure>_n``, the number
    of non-null values. A measure with no value in a group is null there.
    Callers round once to the precision they store.
    """
    keys = list(keys)
    gk = keys + ["_m"]
    counts = counts.select(*keys, F.col("measure").alias("_m"), F.col("value").alias("_v"), F.col("n").alias("_c"))
    bucketed = counts.withColumn("_b", F.floor(F.col("_v") * 10000 / bucket_width).cast(LongType()))
    # The join below drops null keys. Dropped here already, both of its sides read the same counts, which Spark then computes once.
    for c in (*gk, "_b"):
        bucketed = bucketed.where(F.col(c).isNotNull())
    offsets = _bucket_offsets(bucketed, gk)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor((F.col("_n") + 2) / 2)

    def holds(r):
        return (r > F.col("_before")) & (r <= F.col("_before") + F.col("_bc"))

    targets = offsets.where(holds(lo_rank) | holds(hi_rank)).select(
        *gk, "_b", "_before", "_n", lo_rank.alias("_r1"), hi_rank.alias("_r2")
    )
    w = Window.partitionBy(*gk, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.join(targets, gk + ["_b"], "inner").select(
        *gk, "_v", "_c", "_n", "_r1", "_r2", (F.col("_before") + F.sum("_c").over(w)).alias("_cum")
    )
    first = F.col("_cum") - F.col("_c") + 1
    picked = ranked.groupBy(*gk).agg(
        F.max(F.when((F.col("_r1") >= first) & (F.col("_r1") <= F.col("_cum")), F.col("_v"))).alias("_v1"),
        F.max(F.when((F.col("_r2") >= first) & (F.col("_r2") <= F.col("_cum")), F.col("_v"))).alias("_v2"),
        F.max("_n").alias("_n"),
    )
    medians = picked.select(
        *gk, ((F.col("_v1") + F.col("_v2")) / F.lit(2)).cast(MEDIAN).alias("_med"), F.col("_n").cast(LongType()).alias("_n")
    )
    out = medians.groupBy(*keys).pivot("_m", list(measures)).agg(F.first("_med").alias("median"), F.first("_n").alias("n"))
    return out


def exact_ranks(df: DataFrame, keys: Sequence[str], value: str, columns: Sequence[str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Ascending ``row_number`` and group size of the non-null values of ``value``.

    Returns ``columns`` (all by default) with ``rn`` (1..n) and ``n`` for every
    row whose value is not null. Equal values take consecutive positions in an
    unspecified order. Rows are sorted into ranges once, in which equal rows
    are told apart by their place in the input, so neither a large group nor
    many copies of one row end up in a single task. A row's position is its
    place in its range, plus the group's rows in earlier ranges.
    """
    keys, columns = list(keys), list(columns or df.columns)
    rows = df.where(F.col(value).isNotNull()).withColumn("_copy", F.monotonically_increasing_id())
    order = [*keys, value, "_copy"]
    ranges = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    # Ids count up within a partition and hold its number above bit 33; written once, they stay as they are.
    placed = materialize(ranges.sortWithinPartitions(*order).select(
        *columns, *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.monotonically_increasing_id().alias("_at")), "ranks")
    own = [f"_k{i}" for i in range(len(keys))]
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    parts = placed.groupBy(*own, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*own)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *[F.col(k).alias(f"{k}_of") for k in own], F.col("_range").alias("_range_of"),
        (F.coalesce(F.sum("_c").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.sum("_c").over(group).alias("n"))
    same = F.col("_range") == F.col("_range_of")
    for k in own:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_of"))
    return placed.join(offsets, same).select(*columns, (F.col("_at") + F.col("_shift")).alias("rn"), "n")
