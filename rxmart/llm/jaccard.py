"""Exact n-gram Jaccard join of documents by pivots and triangle-inequality windows.

The Jaccard distance ``1 - |x & y| / |x | y|`` is a metric, so documents can be
joined region by region: each goes to the region of its nearest pivot and also
to every region in which a partner within the threshold could lie. Almost all
documents of a corpus are at distance 1 from each other, where no pivot tells
them apart, so a first division finds the neighbourhoods worth a pivot:

1. Each shingle set is cut into parts by ranges of the shingles' hashes. A
   partner within the threshold differs in so few shingles that several parts
   must be equal in both (sizes are windowed, so that both are cut alike).
   Equal parts form neighbourhoods; each document leaves out its most common ones.
2. Neighbourhoods too large for a task are divided among pivots, with boundary
   documents copied, again and again; one that pivots can't divide is joined
   block against block.
3. Within a region every pair is compared exactly. Only links that join
   separate components leave the task, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.graph import connected_components, saved
from rxmart.llm.hashing import mix, shingles
from rxmart.llm.rows import beside, without_ids

REGION_DOCUMENTS = 1024
REGION_SHINGLES = 4_000_000
PIVOTS = 12
ROUNDS = 2
MAX_COPIES = 2
"""Pivots divide a region if a document goes to no more cells than this on average."""

SURE = 30
SURE_SHARED = 4
"""Where parts are many, a pair at the threshold shares ``SURE`` of them on
average; the chance that it shares fewer than ``SURE_SHARED`` is then below exp(-20)."""

FEW_PARTS_CLASSES = 30
"""Size classes from this one on have many parts at every threshold."""

MAX_BROADCAST_IDS = 2_000_000


def _class_start(c: int) -> int:
    """Smallest set size of size class ``c``; classes grow by half."""
    size = 1
    for _ in range(c):
        size = max(size + 1, math.ceil(size * 1.5))
    return size


CUTS = 8
"""One cut misses up to one in 16 pairs of very small sets (5 and 4 shingles at 80%), so eight miss fewer than exp(-20)."""

STARTS = [_class_start(c) for c in range(60)]


@lru_cache(maxsize=None)
def parts_of(c: int, percent: int) -> tuple[int, int]:
    """Parts into which sets are cut when the larger of a pair is in class ``c``, and how many of them a pair shares.

    One part if only equal sets link.
    """
    low, high = STARTS[c], STARTS[c + 1] - 1
    differ = (100 - percent) * 2 * high // (100 + percent)
    for m in range(1, differ + 1):
        if m * math.exp(-differ / m) * (1 - math.exp(-low / m)) >= SURE:
            return m, SURE_SHARED
    shared = 1 + differ // 8
    return differ + shared, shared


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of one set of sorted, distinct hashes, with the size class in the lowest six bits.

    Empty parts say nothing, so they get no key. Where parts are few, a set
    with an empty part is cut again by other hashes, up to ``CUTS`` times in all.
    """
    n, keys = len(hashes), []
    c = int(np.searchsorted(STARTS, n, "right")) - 1
    for k in (c, c + 1):
        m, _ = parts_of(k, percent)
        if m == 1 or (k > c and 100 * n < percent * STARTS[k]):
            continue
        bounds = np.arange(1, m, dtype=np.uint64) * np.uint64(2**64 // m)
        for again in range(CUTS):
            own = hashes if not again else np.sort(mix(hashes + np.uint64(again)))
            at = np.concatenate(([0], np.searchsorted(own, bounds), [n]))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own, dtype=np.uint64)))[at]
            full = np.flatnonzero(at[1:] > at[:-1])
            mixed = mix(sums[1:] - sums[:-1] + np.arange(1, m + 1, dtype=np.uint64) * np.uint64(k * 8 + again + 1))[full]
            keys.append(mixed << np.uint64(6) | np.uint64(k))
            if len(full) == m or m > 40:
                break
    return np.concatenate(keys) if keys else hashes[:0]


def _signatures(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixed, keys = [], [], [], []
            for found in shingles(batch.column(1), words, short=True):
                own = np.unique(found)
                sizes.append(len(own))
                sums.append(np.sum(own, dtype=np.uint64))
                mixed.append(np.sum(mix(own), dtype=np.uint64))
                keys.append(part_keys(own, percent) if len(own) else own)
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            values = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.ListArray.from_arrays(offsets, values)],
                ["id", "n", "f1", "f2", "keys"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(found).tobytes() for found in shingles(batch.column(2), words, short=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                             ["region", "id", "hashes"])

    return run


def overlaps(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set, the size of its intersection with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(code, kind="stable")]
    first = np.concatenate(([0], np.cumsum(count)))
    at = 0
    for s in sets:
        own = code[at : at + len(s)]
        at += len(s)
        sizes = count[own]
        steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield np.bincount(holders[np.repeat(first[own], sizes) + steps], minlength=len(sets))


def join_region(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the components of one region; every pair is compared."""
    n, sizes = len(ids), np.array([len(s) for s in sets])
    component = np.arange(n)
    for i, shared in enumerate(overlaps(sets)):
        linked = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        merged = np.unique(component[linked])
        if len(merged) > 1:
            component[np.isin(component, merged)] = merged[0]
    return ids, ids[component]


def _join_regions(percent: int):
    def solved(ids: list, sets: list) -> pd.DataFrame:
        a, b = join_region(np.array(ids, np.int64), [np.frombuffer(s, np.uint64) for s in sets], percent)
        return pd.DataFrame({"a": a, "b": b})[a != b]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        region, ids, sets = None, [], []
        for frame in frames:
            for r, i, s in zip(frame["region"].to_numpy(), frame["id"].to_numpy(), frame["hashes"]):
                if r != region:
                    if len(ids) > 1:
                        yield solved(ids, sets)
                    region, ids, sets = r, [], []
                ids.append(i)
                sets.append(s)
        if len(ids) > 1:
            yield solved(ids, sets)

    return run


def _to_pivots(percent: int):
    """The pivots nearest to each document, with all to which a partner may be nearest."""
    window = 2 * (100 - percent) / 100 + 1e-9

    def run(documents: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        centres, names, chosen = [np.frombuffer(s, np.uint64) for s in pivots["centre"]], pivots["pivot"].to_numpy(), []
        sizes = np.array([len(c) for c in centres])
        for s in documents["hashes"]:
            own = np.frombuffer(s, np.uint64)
            shared = np.array([np.isin(own, c, assume_unique=True).sum() for c in centres])
            distance = 1 - shared / (len(own) + sizes - shared)
            chosen.append(names[distance <= distance.min() + window])
        return pd.DataFrame({"region": documents["region"], "id": documents["id"], "pivots": chosen})

    return run


def _divided(members: DataFrame, percent: int, documents: int) -> DataFrame:
    """``members`` with every region small enough for one task."""
    done = []
    for turn in range(ROUNDS + 1):
        sizes = members.groupBy("region").agg(
            F.count("*").alias("_n"), F.sum(F.length("hashes") / 8).alias("_s"), F.min("id").alias("_least"))
        large = saved(sizes.where((F.col("_n") > documents) | (F.col("_s") > REGION_SHINGLES)).withColumn(
            "_parts", F.greatest(F.ceil(F.col("_n") / documents), F.ceil(F.col("_s") / REGION_SHINGLES))))
        if large.isEmpty():
            return _union([*done, members])
        done.append(members.join(large, "region", "left_anti"))
        members = members.join(large, "region")
        part = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("_parts"))
        if turn < ROUNDS:
            drawn = F.pmod(F.xxhash64("id", F.lit(turn + 100)), F.col("_n")) < PIVOTS
            pivots = members.where(drawn | (F.col("id") == F.col("_least"))).select(
                F.col("region").alias("of"), F.col("id").alias("pivot"), F.col("hashes").alias("centre"),
                F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"))
            spread = members.select("region", "id", "hashes", part.alias("part"))
            near = saved(spread.groupBy("region", "part").cogroup(pivots.groupBy("of", "part"))
                         .applyInPandas(_to_pivots(percent), "region long, id long, pivots array<long>"))
            # A cloud whose documents are all near each other's boundary gains nothing from pivots.
            copies = near.groupBy("region").agg((F.sum(F.size("pivots")) <= MAX_COPIES * F.count("*")).alias("_split"))
            members = members.join(copies, "region")
            split = members.where("_split").join(near, ["region", "id"])
            cells = split.select("region", "id", "hashes", F.explode("pivots").alias("_pivot"))
            blocks = members.where("not _split")
        else:
            cells, blocks = None, members
        # Block against block: each pair of parts meets in one task.
        pairs = blocks.withColumn("_p", part).withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        done.append(pairs.select(F.xxhash64("region", F.least("_p", "_q"), F.greatest("_p", "_q")).alias("region"), "id", "hashes"))
        if cells is None:
            return _union(done)
        members = saved(cells.select(F.xxhash64("region", "_pivot").alias("region"), "id", "hashes"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0].select("region", "id", "hashes")
    for frame in frames[1:]:
        out = out.union(frame.select("region", "id", "hashes"))
    return out


def _neighbours(signed: DataFrame, percent: int) -> DataFrame:
    """Links that bring documents within the threshold into one neighbourhood.

    Partners share several parts. So each document can leave out its most
    common ones, one fewer than partners share, and still keep one in common
    with each partner. This leaves out passages that many documents hold.
    """
    parts = signed.select("id", F.explode("keys").alias("key"))
    held = saved(parts.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"))
    size_class = F.col("key").bitwiseAND(63)
    few_parts = F.array(*[F.lit(parts_of(c, percent)[1]) for c in range(FEW_PARTS_CLASSES)])
    shared = F.coalesce(F.get(few_parts, size_class.cast("int")), F.lit(SURE_SHARED))
    common_first = Window.partitionBy("id", size_class).orderBy(F.desc("holders"), "key")
    kept = saved(parts.join(beside(held), "key").withColumn("rank", F.row_number().over(common_first))
                 .where(F.col("rank") >= shared).select("id", "key"))
    least = kept.groupBy("key").agg(F.min("id").alias("p"), F.max("id").alias("q")).where("p < q").select("key", "p")
    return kept.join(least, "key").where("id != p").select(F.col("id").alias("a"), F.col("p").alias("b"))


def jaccard_components(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text",
                       region_documents: int = REGION_DOCUMENTS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct shingles of ``words`` words; with fewer
    words the whole sequence is one shingle. Returns one row per row of
    ``docs`` that has an id: ``<id_col>``, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links. Null, empty and blank texts have no
    shingles and link with nothing. Rows that share an id count as one
    document that holds several texts. Other columns are ignored.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = saved(texts.mapInArrow(_signatures(words, percent), "id long, n long, f1 long, f2 long, keys array<long>"))

    # Equal sets are one node from here on, named by its smallest id.
    copies = saved(signed.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("rep")))
    same = saved(signed.drop("keys").join(copies, ["n", "f1", "f2"]).where("id != rep").select(F.col("id").alias("a"), F.col("rep").alias("b")))
    spare = saved(same.select("a").subtract(copies.select("rep")))
    near = connected_components(_neighbours(without_ids(signed, spare, "id"), percent))
    members = saved(near.join(copies.select(F.col("rep").alias("id")).distinct(), "id")
                    .select("id", F.col("component").alias("region")))
    few = members.count() <= MAX_BROADCAST_IDS
    found = texts.join(F.broadcast(members) if few else members, "id").select("region", "id", "text")
    sets = saved(found.mapInArrow(_sets(words), "region long, id long, hashes binary"))
    regions = _divided(sets, percent, region_documents)
    links = regions.repartition("region").sortWithinPartitions("region").mapInPandas(_join_regions(percent), "a long, b long")

    grouped = connected_components(links.union(same))
    return signed.select("id", "n").join(grouped, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
