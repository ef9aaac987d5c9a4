"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last bytes decides where a text is cut, so equal
passages are cut alike wherever they stand and an insertion only moves the cuts
around it. From every cut a chunk runs to the first cut at least ``min_words``
words on, so chunks vary in length and overlap. They are compared by digest. Of
the documents that hold a chunk the one with the smallest id keeps it; the
others lose it. So every word that goes is part of ``min_words`` or more words
in a row that an earlier document holds as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.llm.graph import saved
from rxmart.llm.hashing import BYTE_CODES, mix, row_blocks, run_hashes, word_hashes

CUT_ONE_IN = 4
"""One word start in so many, on average, is a place to cut."""

MIN_REPEATED_WORDS = 20

LONGEST_CHUNK = 2
"""A chunk without a cut ends at so many times its least length."""

GEAR_BYTES = 8

# Cuts ignore the case of A to Z and the kind of white space, as the digests do.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash ending at each byte: each step shifts by 8 bits and adds the byte's code, so it forgets all but ``GEAR_BYTES``."""
    h = BYTE_CODES[data]
    for width in (1, 2, 4):
        h[width:] = h[width:] + (h[:-width] << np.uint64(8 * width))
    return h


class Chunks(NamedTuple):
    """A row's chunks, by their first words, ends and digests, with the start bytes of all its words and its bytes."""

    begins: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    starts: np.ndarray
    text: bytes


def row_chunks(column: pa.Array, min_words: int) -> Iterator[Chunks]:
    """The chunks of each row.

    A row is cut at both ends and at word starts where the hash of the bytes
    before them says so. A row of fewer than ``min_words`` words has no chunks.
    """
    for _, data, offsets in row_blocks(column):
        hashes, starts, _, first = word_hashes(data, offsets)
        sizes = np.diff(first)
        rolled = mix(gear_hashes(_PLAIN[data])[starts - 1]) if len(starts) else hashes
        # Near the start of a row the rolling hash still holds bytes of the row before.
        cut = (rolled % np.uint64(CUT_ONE_IN) == 0) & (starts - np.repeat(offsets[:-1], sizes) >= GEAR_BYTES)
        cut[first[:-1][sizes > 0]] = True
        cuts = np.append(np.flatnonzero(cut), len(hashes))  # a row ends where the next one begins
        begins = cuts[:-1][cuts[:-1] + min_words <= np.repeat(first[1:], sizes)[cuts[:-1]]]
        ends = np.minimum(cuts[np.searchsorted(cuts, begins + min_words)], begins + LONGEST_CHUNK * min_words)
        # One more chunk runs from a row's last such cut to its end.
        enough = sizes >= min_words
        tails = np.searchsorted(begins, first[1:][enough])
        begins, ends = np.insert(begins, tails, begins[tails - 1]), np.insert(ends, tails, first[1:][enough])
        digests, at = run_hashes(hashes, begins, ends), np.searchsorted(begins, first)
        for r, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            own = slice(at[r], at[r + 1])
            yield Chunks(begins[own] - a, ends[own] - a, digests[own], starts[a:b] - offsets[r], data[offsets[r] : offsets[r + 1]].tobytes())


def _digests(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(row.digests) for row in row_chunks(batch.column(1), min_words)]
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
            values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["id", "digests"])

    return run


def without_chunks(row: Chunks, repeated: np.ndarray) -> tuple[str, int, int]:
    """The text without its repeated chunks, the number of gaps and of words gone."""
    begins, ends = row.begins[repeated], row.ends[repeated]
    apart = begins[1:] > ends[:-1]  # others overlap or touch
    firsts, lasts = begins[np.append(True, apart)[: len(begins)]], ends[np.append(apart, True)[: len(ends)]]
    edges, out, last = np.append(row.starts, len(row.text)), [], 0
    for a, b in zip(edges[firsts].tolist(), edges[lasts].tolist()):
        out.append(row.text[last:a])
        last = b
    return b"".join([*out, row.text[last:]]).decode("utf-8", "replace"), len(firsts), int((lasts - firsts).sum())


def _without_repeats(min_words: int, text_field: int):
    """Cut texts of rows that lose a passage; others keep theirs in the row, so it isn't held twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs, cut = [], [], []
            whole = pc.fill_null(pc.struct_field(batch.column(0), [text_field]), "")
            for row, known in zip(row_chunks(whole, min_words), batch.column(1)):
                repeated = np.isin(row.digests, known.values.to_numpy().view(np.uint64)) if known.is_valid else np.zeros(len(row.digests), bool)
                for column, value in zip((texts, runs, cut), without_chunks(row, repeated) if repeated.any() else (None, 0, 0)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(runs, pa.int32()),
                                              pa.array(cut, pa.int64())], ["row", "text", "runs", "words"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_REPEATED_WORDS) -> DataFrame:
    """``docs`` without passages of ``min_words`` or more words that a document with a smaller id holds too.

    Every row and column stays; ``text_col`` loses the repeated passages, and
    ``removed_passages`` and ``removed_words`` are added (or replaced). A few
    words at the ends of a passage can stay, and one of hardly more than
    ``min_words`` words as a whole, if no cuts fall near its ends. A text that
    repeats as a whole becomes empty if it has ``min_words`` words.
    Repeats inside one document stay, as do null, empty and blank texts and
    rows without an id. Rows that share an id count as one document. Letters
    A to Z match in either case, and any white space matches any other.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    passages = saved(texts.mapInArrow(_digests(min_words), "id long, digests array<long>")).select("id", F.explode("digests").alias("digest"))
    owners = passages.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    repeats = (passages.join(owners.select("digest", "owner"), "digest").where("id > owner")
               .groupBy("id").agg(F.collect_set("digest").alias("repeats")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id")).join(repeats, "id", "left").select("row", "repeats")
    done = joined.mapInArrow(_without_repeats(min_words, docs.columns.index(text_col)), StructType([joined.schema["row"]]).add("text", "string").add("runs", "integer").add("words", "long"))
    added = {"removed_passages": "runs", "removed_words": "words"}
    text = F.when(F.col("runs") > 0, F.col("text")).otherwise(F.col("row")[text_col])
    return done.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                       *[F.col(v).alias(k) for k, v in added.items()])
