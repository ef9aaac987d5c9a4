"""Phrases whose words occur together far more often than apart, per language.

Texts are parsed into overlapping chunks whose borders the words themselves
trigger, so that repeated passages give equal chunks wherever they stand. The
distinct chunks form a dictionary with their frequencies, and phrases are
counted inside each distinct chunk once, times its frequency. A phrase belongs
to the chunk whose own part it starts in; the words that a chunk shares with
the next one only complete phrases that start before them.

Counting goes by length. A phrase can be frequent only if all its parts are, so
each pass leaves out what the filters of the passes before rule out. The filters have a fixed size: they may let rare
phrases through, which the last count, by text, then drops, but never hold
back a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.hashing import mix, row_blocks, word_hashes
from rxmart.llm.rows import beside
from rxmart.sources.workspace import materialize

CHUNK_WORDS = 32
"""Mean number of words between the borders of chunks."""
FILTER_BITS = 25
"""Binary logarithm of the number of bits in a filter of frequent phrases of one length."""
FILTERED_WORDS = 3
"""Longest phrases that have a filter of their own."""

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_PLAIN = np.arange(256, dtype=np.uint8)  # lower case, one byte for all ends of pieces and one for all spaces
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_PLAIN[9] = 32


def _bytes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Strings cut out of ``data``; they may overlap."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


class _Words:
    """The words of some rows of text, with the piece that each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.hashes, self.starts, self.ends, self.first = word_hashes(data, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        breaks = np.cumsum(data == 10)[self.starts] if len(data) else self.starts
        new = np.ones(len(self.row), bool)
        new[1:] = (np.diff(breaks) != 0) | (np.diff(self.row) != 0)
        piece_starts = np.append(np.flatnonzero(new), len(self.row))
        self.piece_end = np.repeat(piece_starts[1:], np.diff(piece_starts))  # the word after each word's piece

    def phrases(self, length: int, salt: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``length`` words by their first word, wherever they end."""
        sums = salt[self.row][: max(0, len(self.row) - length + 1)] + np.uint64(length)
        for k in range(length):
            sums = sums + self.hashes[k : k + len(sums)] * _FACTORS[k]
        return mix(sums)


def _parsed_chunks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in row_blocks(batch.column(1)):
            words = _Words(_PLAIN[data], offsets)
            n = len(words.row)
            if not n:
                continue
            border = np.ones(n, bool)
            border[1:] = words.row[1:] != words.row[:-1]
            triggers = words.phrases(2, np.zeros(len(offsets) - 1, np.uint64)) % np.uint64(CHUNK_WORDS) == 0
            border[: n - 1] |= triggers & (words.row[1:] == words.row[:-1])
            starts = np.flatnonzero(border)
            ends = np.append(starts[1:], n)  # of the words that are the chunk's own
            shared = np.minimum(ends + overlap, words.piece_end[ends - 1])
            # One byte between words: a line feed where a piece ends, else a space.
            text, kept = words.data, np.zeros(len(data) + 1, bool)
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, words.starts, 1)
            np.add.at(steps, words.ends + 1, -1)
            kept[np.cumsum(steps) > 0] = True
            inner = np.flatnonzero(words.row[1:] == words.row[:-1])
            text[words.ends[inner] + 1] = np.where(words.piece_end[inner] == inner + 1, 10, 32)
            kept[words.ends[inner] + 1] = True
            place = np.cumsum(kept) - 1
            chunks = _bytes_of(text[kept[:-1]], place[words.starts[starts]], place[words.ends[shared - 1]] + 1)
            langs = batch.column(0).take(pa.array(words.row[starts] + row))
            yield pa.RecordBatch.from_arrays([langs, chunks, pa.array((ends - starts).astype(np.int32))], ["lang", "chunk", "own"])


def chunk_dictionary(docs: DataFrame, longest: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Distinct chunks of each language: ``lang``, ``chunk``, ``own`` (words that aren't the next chunk's) and ``copies``."""
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    parsed = texts.mapInArrow(lambda batches: _parsed_chunks(batches, longest - 1), "lang string, chunk string, own int")
    return materialize(parsed.groupBy("lang", "chunk", "own").agg(F.count("*").alias("copies")), "chunks")


def _allowed(hashes: np.ndarray, filters: Broadcast, length: int) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (filters.value[length][at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _counted(batches: Iterator[pa.RecordBatch], lengths: list[int], filters: Broadcast, texts: bool) -> Iterator[pa.RecordBatch]:
    """Phrases of the given lengths whose words and pairs pass the filters, counted for each block of chunks."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                          for name in names.dictionary.to_pylist()], np.uint64)
        lang, own, copies = names.indices.to_numpy(), batch.column(2).to_numpy(), batch.column(3).to_numpy()
        for row, data, offsets in row_blocks(batch.column(1)):
            words, here = _Words(data, offsets), slice(row, row + len(offsets) - 1)
            salt = salts[lang[here]]
            index = np.arange(len(words.row))
            usable = index < (words.first[:-1] + own[here])[words.row]  # phrases start in a chunk's own words
            frequent = {n: _allowed(words.phrases(n, salt), filters, n) for n in filters.value}
            for length in lengths:
                size = max(0, len(index) - length + 1)
                fits = usable[:size] & (words.piece_end[:size] >= index[:size] + length)
                for part, allowed in frequent.items():
                    for k in range(length - part + 1):
                        fits &= allowed[k : k + size]
                at = np.flatnonzero(fits)
                hashes = words.phrases(length, salt)[at]
                if not texts:
                    hashes >>= np.uint64(32)
                hashes, first, group = np.unique(hashes, return_index=True, return_inverse=True)
                totals = np.zeros(len(hashes), np.int64)
                np.add.at(totals, group, copies[here][words.row[at]])
                if texts:
                    start = at[first]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(words.row[start] + row)), pa.array(np.full(len(start), length, np.int32)),
                         _bytes_of(words.data, words.starts[start], words.ends[start + length - 1] + 1), pa.array(totals)],
                        ["lang", "words", "phrase", "n"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(totals)], ["hash", "n"])


def frequent_phrases(chunks: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times: ``lang``, ``words``, ``phrase``, ``n``."""
    context = chunks.sparkSession.sparkContext
    filters: dict[int, np.ndarray] = {}
    for length in range(1, min(longest, FILTERED_WORDS) + 1):
        known = context.broadcast(dict(filters))
        counts = chunks.mapInArrow(lambda batches, n=length, f=known: _counted(batches, [n], f, texts=False), "hash long, n long")
        frequent = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        bit = F.shiftright("hash", 32 - FILTER_BITS)
        # At most a row for each 64 bits of the filter.
        rows = frequent.select((bit % 64).cast("int").alias("bit"), F.shiftright(bit, 6).alias("at")).groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        filters[length] = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        filters[length][rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        known.unpersist()
    known = context.broadcast(filters)
    counts = chunks.mapInArrow(lambda batches: _counted(batches, list(range(1, longest + 1)), known, texts=True), "lang string, words int, phrase string, n long")
    return materialize(counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases")


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, limit: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language.

    Letters A-Z are lower-cased; phrases don't cross ``.,;:!?`` or ends of
    lines, and words are what spaces and tabs separate. With ``n`` words in the
    language, ``a`` occurrences of a phrase, and ``l`` and ``r`` of its two
    parts, a cut scores ``floor(1000 * a * n / (l * r))``; the lowest cut
    counts, the first of equal ones. A phrase is left out if a longer one
    contains it and occurs as often. ``limit`` phrases are ranked by score, then
    count, then text. A null text is empty, a null language ``und``; repeated
    rows count each time, and a table without words gives no rows.
    """
    chunks = chunk_dictionary(docs, longest, text_col, lang_col)
    phrases = frequent_phrases(chunks, longest, min_count)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("total"))
    candidates = phrases.where("words > 1")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = beside(phrases.select("lang", "phrase", "n"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(beside(totals), "lang")
        .withColumn("above", wide("n") * wide("total") * F.lit(1000).cast("decimal(4,0)")).withColumn("below", wide("l") * wide("r"))
        .groupBy("lang", "phrase", "n", "total").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    )
    # A longer phrase that occurs as often has a part, one word longer than this one, that does too.
    longer = candidates.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    best = scored.join(longer.distinct(), ["lang", "phrase", "n"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= limit).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
