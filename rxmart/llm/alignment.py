"""Aligning the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level vocabulary of the ``tokenizers`` library, the
other a ``sentencepiece`` model with byte fallback. Both report which part of
the text a token covers. These spans give the places where tokens end, except
inside characters: where several tokens share a character, or a token stands
for a single byte, the places are counted from the tokens' decoded bytes. Where
tokens of both end, the text is cut, which leaves small groups of tokens that
cover the same bytes.

Neither tokenizer joins text across a single space between words, so each
process remembers the groups of the words it has met.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxmart.llm.graph import saved
from rxmart.llm.rows import beside
from rxmart.sources.workspace import materialize

REMEMBERED_WORDS = 400_000
"""Words a process keeps: half of them the latest ones, half those of the time before."""
LONGEST_REMEMBERED = 100
ROWS_AT_ONCE = 128

_two_spaces = re.compile(r"\s\s")
_lone_space = re.compile(r"(?<=\S)(?= \S)")
# Words that no tokenizer changes or joins to others, so that many can be encoded as one text.
_plain_words = re.compile("(?:[ \n][!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)+")
_loaded: dict[int, Aligner] = {}


class Aligned(NamedTuple):
    """A word's tokens: counts, the groups as text, and the linked id pairs of each group with their numbers of links."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    pairs: bytes
    times: bytes


class Tokens(NamedTuple):
    """Tokens of a text: the bytes where they end by their spans, whether that is inside a character, and their numbers of bytes."""

    ids: np.ndarray
    ends: np.ndarray
    inside: np.ndarray
    lengths: np.ndarray


def _counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, in order of groups, and how often each occurs there."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


class Aligner:
    """A pair of tokenizers with the words this process has aligned so far."""

    def __init__(self, vocabulary: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a, self.b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their names in a text are text
        # How the vocabulary writes each byte that valid text can hold: one character of every leading byte shows them all.
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        shown = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x10000, 0x400), *range(0x10000, 0x110000, 0x10000)]))
        spelling = dict(zip(level.pre_tokenize_str(shown)[0][0], shown.encode(), strict=True))
        bytes_a = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab().items():
            if set(token) <= set(spelling):
                bytes_a[i] = bytes(spelling[c] for c in token)
        self.size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.size)]
        self.single = np.array([self.b.is_byte(i) for i in range(self.size)])
        bytes_b = [bytes([int(piece[3:5], 16)]) if one else piece.replace("▁", " ").encode() for piece, one in zip(pieces, self.single)]
        # Each id as it is written inside a group, as its last id of the first tokenizer, and as its last one of the second.
        written = [b"%d%c" % (i, mark) for i in range(max(self.size, len(bytes_a))) for mark in b",|;"]
        self.bytes_a, self.bytes_b, self.written = (np.array(parts, object) for parts in (bytes_a, bytes_b, written))
        self.length_a, self.length_b, self.length_written = (np.array([len(part) for part in parts]) for parts in (bytes_a, bytes_b, written))
        self.shared: dict[bytes, bytes] = {}
        self.known: dict[str, Aligned | None] = {}
        self.earlier: dict[str, Aligned | None] = {}

    def _words(self, text: str) -> list[str]:
        text = " " + text
        if _two_spaces.search(text) or text[-1].isspace():
            return _lone_space.split(text)
        return [" " + word for word in text[1:].split(" ")]

    def _tokens(self, texts: list[str], byte_at: np.ndarray) -> tuple[Tokens, Tokens]:
        """Both tokenizers' tokens of texts that follow each other; ``byte_at`` has the byte where each character begins."""
        starts = [0, *accumulate(map(len, texts))]
        ids, spans = [], []
        for start, found in zip(starts, self.a.encode_batch(texts, add_special_tokens=False)):
            ids += found.ids
            spans.append(np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2) + start)
        ids, (begins, ends) = np.array(ids, np.int64), np.concatenate(spans).T
        # Tokens that share a character report the whole of it, so such ends are inside.
        a = Tokens(ids, byte_at[ends], np.append(begins[1:] < ends[:-1], False)[: len(ids)], self.length_a[ids])
        protos = self.b.encode([text[1:] for text in texts], return_type="proto", num_threads=1)
        # These spans count bytes and leave out the leading space.
        pieces = [list(proto.pieces) for proto in protos]
        ids = np.array([piece.id for own in pieces for piece in own], np.int64)
        ends = np.array([piece.end for own in pieces for piece in own], np.int64) + np.repeat(byte_at[starts[:-1]] + 1, [len(own) for own in pieces])
        return a, Tokens(ids, ends, self.single[ids], self.length_b[ids])

    def _learn(self, words: list[str]) -> None:
        """Align words that haven't been met, all at once; None for those that a tokenizer doesn't keep byte by byte."""
        plain, others = [], []
        for word in words:
            (plain if _plain_words.fullmatch(word) else others).append(word)
        words, texts = plain + others, ["".join(plain), *others] if plain else others
        codes, data = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), "".join(words).encode()
        byte_at = np.append(0, np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)))
        edges = byte_at[np.append(0, np.cumsum([len(word) for word in words]))]
        sides, good, places = self._tokens(texts, byte_at), np.ones(len(words), bool), []
        for side, decoded in zip(sides, (self.bytes_a, self.bytes_b)):
            owner = np.searchsorted(edges[1:], side.ends)
            made, at = b"".join(decoded[side.ids].tolist()), np.append(0, np.cumsum(side.lengths))
            own = at[np.searchsorted(owner, np.arange(len(words) + 1))]
            if made != data or not np.array_equal(own, edges):
                bounds = zip(pairwise(own.tolist()), pairwise(edges.tolist()))
                good &= np.array([made[i:j] == data[k:m] for (i, j), (k, m) in bounds], bool)
            places.append((owner, np.where(side.inside, at[1:] + (edges[:-1] - own[:-1])[owner], side.ends)))
        (ids_a, ends_a, n_a), (ids_b, ends_b, n_b) = (
            (side.ids[good[owner]], ends[good[owner]], np.bincount(owner, minlength=len(words))) for side, (owner, ends) in zip(sides, places))

        # Groups lie between places where tokens of both end.
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b, groups = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b), np.searchsorted(cuts, edges, "right")
        side = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate((ids_a, ids_b))[order]
        last = np.append(side[1:] != side[:-1], True)[: len(side)]
        written = 3 * ids + last * (1 + side % 2)
        text, sizes = b"".join(self.written[written].tolist()), np.append(0, np.cumsum(self.length_written[written]))
        texts = sizes[np.searchsorted(side, 2 * groups)].tolist()

        (in_a, a, times_a), (in_b, b, times_b) = (_counted(group, ids) for group, ids in ((group_a, ids_a), (group_b, ids_b)))
        first, after = np.searchsorted(in_b, in_a), np.searchsorted(in_b, in_a, "right")
        partners = after - first
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pairs, times = (a[left] * self.size + b[right]).tobytes(), (times_a[left] * times_b[right]).tobytes()
        links = (8 * np.searchsorted(in_a[left], groups)).tolist()
        share = self.shared.setdefault
        for word, kept, i, j, n, (t, u), (k, m) in zip(words, good.tolist(), n_a.tolist(), n_b.tolist(), np.diff(groups).tolist(), pairwise(texts), pairwise(links)):
            own = times[k:m]
            self.known[word] = Aligned(i, j, n, text[t : u - 1], pairs[k:m], share(own, own) if m - k < 72 else own) if kept else None

    def align(self, texts: list[str]) -> Iterator[list[Aligned]]:
        """The aligned words of each text; none for an empty text and one that a tokenizer doesn't keep byte by byte."""
        rows = [self._words(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = [word for word in {word for words in rows for word in words} if word not in known]
        known.update({word: earlier[word] for word in missing if word in earlier})
        new = [word for word in missing if word not in known]
        if new:
            self._learn(new)
        for words in rows:
            aligned = [known[word] for word in words]
            yield [] if None in aligned else aligned
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]


def send_tokenizers(spark: SparkSession, vocabulary: str, model: str) -> Broadcast:
    """The text of a vocabulary file and the bytes of a model file, sent to every executor."""
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _aligner(tokenizers: Broadcast) -> Aligner:
    vocabulary, model = tokenizers.value
    key = zlib.crc32(vocabulary.encode(), zlib.crc32(model))
    if key not in _loaded:
        _loaded[key] = Aligner(vocabulary, model)
    return _loaded[key]


def model_size(tokenizers: Broadcast) -> int:
    """Number of pieces of the second tokenizer."""
    return _aligner(tokenizers).size


def aligned_documents(docs: DataFrame, tokenizers: Broadcast, id_col: str = "doc_id", text_col: str = "text",
                      summary: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Align both tokenizers' tokens of every text.

    Returns ``<id_col>``, a number ``row``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` and the distinct linked id pairs as ``pairs`` (the first id times
    the model's size plus the second) with ``times``, their numbers of links: two
    tokens are linked if they share a group. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``, or is what ``summary`` makes of that text while it is
    in the task. Texts that are null, empty or changed by a tokenizer have no
    tokens, an empty ``groups`` and no links. Repeated rows stay apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(tokenizers), TaskContext.get().partitionId() << 40
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            counts, texts, pairs, times = [], [], [], []
            for words in aligner.align(batch.column(1).to_pylist()):
                n_a, n_b, n_groups, groups, own, n = zip(*words) if words else ((),) * 6
                distinct, place = np.unique(np.frombuffer(b"".join(own), np.int64), return_inverse=True)
                total = np.zeros(len(distinct), np.int64)
                np.add.at(total, place, np.frombuffer(b"".join(n), np.int64))
                counts.append((sum(n_a), sum(n_b), sum(n_groups)))
                texts.append(summary(b";".join(groups)) if words else "")
                pairs.append(distinct)
                times.append(total)
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.arange(row, row + len(counts))), *[pa.array(c, pa.int64()) for c in zip(*counts)], pa.array(texts, pa.string()),
                 *[pa.ListArray.from_arrays(offsets, np.concatenate(c)) for c in (pairs, times)]],
                ["id", "row", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
            row += len(counts)

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    schema = "id long, row long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    # Rows keep their numbers only as long as they stay in their task, so they are written once.
    return materialize(texts.mapInArrow(run, schema), "alignment").withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame, model_size: int) -> DataFrame:
    """For each linked id pair of a corpus: ``pair``, ``n`` (documents that hold it linked) and ``best``, whether no pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # A first id has at most `model_size` pairs.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.expr(f"pair div {model_size}"))))


def rated_documents(aligned: DataFrame, model_size: int) -> DataFrame:
    """Aligned documents with ``n_links``, ``n_best`` (links of a best pair) and ``count_sum`` (over links, the documents that hold their pair)."""
    counts = beside(saved(link_counts(aligned, model_size)))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    rated = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(rated, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
