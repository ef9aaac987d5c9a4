"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.sources.workspace import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("v", F.lit(0), F.lit(1)))
    seen = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component``, the smallest node reachable by links.
    Links in either direction, repeats and self-links are allowed; nulls are
    left out. Alternates two steps until all links lead to a root: each node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    The minima are aggregated before the shuffle and joined back, so a node
    with very many neighbours is never gathered into one task.
    """
    edges = saved(
        links.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    while not _stars(edges):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
        up = larger.join(low, "u").select(F.col("w").alias("u"), F.col("m").alias("v"))
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(down.where("u != v").union(low.select("u", "m")).distinct())
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.distinct())
