"""Find benchmark items inside documents: MinHash containment search by item size.

A short item inside a long document has next to no Jaccard similarity with
it, so the search asks for containment: the share of the item's shingles that
the document holds. Items are partitioned by size. Each item keeps the
smallest hashes of its shingles (its MinHash sketch); a document that
holds most of the item holds each of them with that same probability, so one
look-up of the document's shingles in the sketches of a partition finds the
candidates. Each candidate is then verified by exact shingle containment,
while the document is still at hand. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.hashing import shingles

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
SKETCH = 16
"""Hashes kept of each item; one that is contained to 80% is missed with a chance of 0.2 ** 16."""

BLOCK_SHINGLES = 2_000_000
"""Items are searched in blocks of so many shingles, which bounds what is sent to the tasks."""

PLAIN = r"[\s\p{Punct}\p{IsPunctuation}\p{IsWhite_Space}]+"
"""ASCII punctuation and symbols, typographic punctuation, and white space of any kind."""


def plain_words(column: str):
    """Lower case, with punctuation and white space as single spaces."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(column), F.lit(""))), PLAIN, " ")


class ItemIndex:
    """Sketches and shingles of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        sketches = defaultdict(list)
        for k, (_, own) in enumerate(items):
            sketches[int(len(own)).bit_length()].extend((h, k) for h in own[:SKETCH].tolist())
        self.partitions = []
        for size in sorted(sketches):
            pairs = sorted(sketches[size])
            self.partitions.append((np.array([h for h, _ in pairs], np.uint64), np.array([k for _, k in pairs])))
        self.known = np.zeros(1 << 16, bool)  # first bits of all sketch hashes: most shingles stop here
        for hashes, _ in self.partitions:
            self.known[(hashes >> np.uint64(48)).astype(np.int64)] = True

    def search(self, found: np.ndarray, min_containment: float) -> Iterator[tuple[int, int, int]]:
        """Item, shared and own shingles of each item that a document's shingles contain."""
        likely = np.unique(found[self.known[(found >> np.uint64(48)).astype(np.int64)]])
        own = None
        for hashes, holders in self.partitions if len(likely) else ():
            hits = np.isin(hashes, likely)
            for k in np.unique(holders[hits]).tolist():
                own = np.unique(found) if own is None else own
                item, wanted = self.items[k]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared >= min_containment * len(wanted) - 1e-9:
                    yield item, shared, len(wanted)


def _search(indexes, min_containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *hit) for words, items in indexes.value.items() for i, found in enumerate(shingles(batch.column(1), words, short=False))
                    for hit in items.search(found, min_containment)]
            at, item, shared, own = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(shared, pa.int64()),
                 pa.array(own, pa.int64())], ["id", "item", "shared", "own"])

    return run


def _item_blocks(items: DataFrame, words: int) -> Iterator[dict[int, list[tuple[int, np.ndarray]]]]:
    """Items with their shingles, by shingle length: ``words``, or for shorter items their own number of words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = [b""] * len(batch), [0] * len(batch)
            for length in range(1, words + 1):
                for i, own in enumerate(shingles(batch.column(1), length, short=False)):
                    if len(own):
                        found[i], lengths[i] = np.unique(own).tobytes(), length
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int32()), pa.array(found, pa.binary())], ["item", "length", "hashes"])

    block, size = defaultdict(list), 0
    for item, length, hashes in items.mapInArrow(hashed, "item long, length int, hashes binary").where("length > 0").toLocalIterator():
        block[length].append((item, np.frombuffer(bytes(hashes), np.uint64)))
        size += len(block[length][-1][1])
        if size >= BLOCK_SHINGLES:
            yield block
            block, size = defaultdict(list), 0
    yield block


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text", words: int = SHINGLE_WORDS,
                           min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``<id_col>``, ``<item_id_col>``, ``shared_shingles``,
    ``item_shingles`` and ``containment`` (at least ``min_containment``).
    Case, punctuation and white space don't matter. Items of fewer than
    ``words`` words are one shingle, so a one-word item is in every document
    with that word. Null texts and rows without an id match nothing. Repeated
    rows give one pair. The items are the query set: they are searched in
    blocks of bounded size, each in one pass over all documents.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), plain_words(text_col).alias("text"))
    wanted = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).cast("long").alias("item"), plain_words(item_text_col).alias("text"))
    out = None
    for block in _item_blocks(wanted, words):
        indexes = spark.sparkContext.broadcast({length: ItemIndex(own) for length, own in block.items()})
        part = texts.mapInArrow(_search(indexes, min_containment), "id long, item long, shared long, own long")
        out = part if out is None else out.union(part)
    return out.distinct().select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("shared").alias("shared_shingles"),
        F.col("own").alias("item_shingles"), (F.col("shared") / F.col("own")).alias("containment"))
