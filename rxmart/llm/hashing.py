"""Vectorised hashing of words and word shingles over Arrow string columns.

Texts are hashed as UTF-8 bytes, many rows at a time. ASCII letters are
lower-cased and words are runs of bytes other than ASCII white space. Hashes
are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Rows are hashed together until they hold about this many bytes."""

_RNG = np.random.default_rng(20240229)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8, so that its powers have the longest period
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def row_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)


def row_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of runs of rows of about ``BLOCK_BYTES``."""
    if not len(column):
        return
    data, offsets = row_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last byte of all words of some rows, and the number of words before each row."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    before = np.empty(len(data) + 1, bool)  # True where no word runs over from the byte before
    before[0] = before[-1] = True
    np.logical_not(inside[:-1], out=before[1:-1])
    before[offsets] = True
    starts = np.flatnonzero(inside & before[:-1])
    after = np.empty(len(data), bool)
    after[-1] = True
    np.logical_not(inside[1:], out=after[:-1])
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & after)
    powers, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[_LOWER[data]] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends + 1] - sums[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, each from its first word up to its end; the work doesn't depend on their lengths."""
    powers, inverse = _powers_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def shingles(column: pa.Array, words: int, short: bool) -> Iterator[np.ndarray]:
    """For each row the hashes of its shingles of ``words`` words, in text order.

    A row with fewer words has its whole sequence as one shingle if ``short``,
    else none; a row without words has none.
    """
    for _, data, offsets in row_blocks(column):
        hashes, _, _, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * _WORD_FACTORS[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield runs[a : b - words + 1]
            elif short and b > a:
                total = np.sum(hashes[a:b] * _WORD_FACTORS[: b - a], dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([total], np.uint64))
            else:
                yield runs[:0]
