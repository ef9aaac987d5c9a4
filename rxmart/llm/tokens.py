"""Tokenizing texts in Spark tasks with the ``tokenizers`` library.

Natural text repeats its words, so each Python worker remembers the ids of
the pieces it has met. A text is cut only where the vocabulary's own rules
start a new token in any case, so ids equal those of encoding it whole. As the
library does by default, a special token's name in a text becomes that token.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

REMEMBERED_PIECES = 500_000
"""Pieces a process keeps: half of them the latest ones, half those of the time before."""
LONGEST_REMEMBERED = 100
ROWS_AT_ONCE = 256
MARKS_REMEMBERED = 10_000

_accented = "".join(map(chr, range(0xC0, 0x100))).replace("\xd7", "").replace("\xf7", "")
_word_and_marks = re.compile(rf"( ?[A-Za-z{_accented}]+)([!-&(-/:-@\[-`{{-~]*)")
_two_spaces = re.compile(r"\s\s")
_lone_space = re.compile(r"(?<=\S)(?= \S)")
_loaded: dict[int, Encoder] = {}


class Encoder:
    """A vocabulary with the pieces this process has encoded so far."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids(" a \n b ") == ids("a b")
        self.drops_case = ids("AbC") == ids("abc")
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}
        # Most new pieces are a word of plain letters with marks after it, which these vocabularies always take apart.
        self.marks = {"": b""}
        spelt = lambda c: "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
        self.spelling = {ord(c): spelt(c) for c in " " + _accented}
        self.model = self.tokenizer.model
        self.takes_apart = all(ids(a + b + c) == self._word_ids(a + b) + ids(c) for a in ["", " "][: 2 - self.drops_space]
                               for b in ("of", "Undulating", _accented) for c in ("", ".", ",!?", "_*|"))

    def _word_ids(self, word: str) -> list[int]:
        word = word.lower() if self.drops_case else word
        word = word.replace(" ", self.spelling[32]) if word.isascii() else word.translate(self.spelling)
        return [token.id for token in self.model.tokenize(word)]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array(self.dtype.char, row.ids).tobytes() for row in found]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of pieces that haven't been met."""
        others = []
        for piece in new:
            parts = _word_and_marks.fullmatch(piece) if self.takes_apart else None
            if parts is None:
                others.append(piece)
                continue
            word, marks = parts.groups()
            if marks not in self.marks:
                if len(self.marks) > MARKS_REMEMBERED:
                    self.marks = {"": b""}
                self.marks[marks] = self._encode([marks])[0]
            self.known[piece] = array(self.dtype.char, self._word_ids(word)).tobytes() + self.marks[marks]
        self.known.update(zip(others, self._encode(others)))

    def _pieces(self, text: str) -> list[str]:
        lower = text.lower()
        if any(name in lower for name in self.special):
            return [text]
        if self.drops_space:
            return (lower if self.drops_case and text.isascii() else text).replace("\n", " ").split(" ")
        if _two_spaces.search(text):
            return _lone_space.split(text)
        pieces = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            pieces += ("\n", first)
            pieces += [" " + word for word in rest]
        return pieces[1:]

    def _recall(self, pieces: set[str]) -> list[str]:
        """Make known what the process has met; returns pieces that are new or too long to keep."""
        if len(self.known) > REMEMBERED_PIECES // 2:
            self.known, self.earlier = {"": b""}, self.known
        missing = [piece for piece in pieces if piece not in self.known]
        self.known.update({piece: self.earlier[piece] for piece in missing if piece in self.earlier})
        self._learn([piece for piece in missing if piece not in self.known])
        return [piece for piece in missing if len(piece) > LONGEST_REMEMBERED]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens around it."""
        for at in range(0, len(texts), ROWS_AT_ONCE):
            rows = [self._pieces(text) for text in texts[at : at + ROWS_AT_ONCE]]
            long = self._recall({piece for pieces in rows for piece in pieces})
            known = self.known
            for pieces in rows:
                yield np.frombuffer(b"".join([known[piece] for piece in pieces]), self.dtype)
            for piece in long:
                del known[piece]


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's text, sent to every executor, which need not see the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(vocabulary: Broadcast) -> Encoder:
    """This process's encoder for a vocabulary."""
    text = vocabulary.value
    key = zlib.crc32(text.encode())
    if key not in _loaded:
        _loaded[key] = Encoder(text)
    return _loaded[key]


def encoded_rows(column: pa.Array, vocabulary: Broadcast) -> Iterator[np.ndarray]:
    """Ids of each row of a string column without nulls."""
    known = encoder(vocabulary)
    for at in range(0, len(column), ROWS_AT_ONCE):
        yield from known.encode(column.slice(at, ROWS_AT_ONCE).to_pylist())


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
