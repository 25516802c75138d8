"""Words of many texts at once: positions and hashes from the UTF-8 bytes with numpy.

Words are runs of characters other than space and the controls 9 to 13. None of
these bytes occurs inside a longer UTF-8 sequence, so bytes can be scanned directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BYTE_FACTOR = 0x9E3779B97F4A7C15 | 5
_WORD_FACTOR = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of some rows in order: row of each, hash, and byte range in ``data``."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    rows: int


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64."""

    def __init__(self, factor: int):
        self.factors = factor, pow(factor, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, f, np.uint64))))
                                  for f in self.factors)
        return self.up, self.down


_bytes_at, _words_at = _Powers(_BYTE_FACTOR), _Powers(_WORD_FACTOR)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts in runs of rows of about ``CHUNK_BYTES``; nulls count as empty.

    Yields the first row, the UTF-8 bytes and the rows' offsets in them. A single
    longer text is a chunk of its own.
    """
    if len(texts):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
            yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
            first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts at ``offsets`` in ``data``; ``lower`` folds A-Z first."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    new = np.zeros(n + 1, bool)
    new[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | new[:-1]))
    end = np.flatnonzero(inside & (~after | new[1:])) + 1
    rows = np.searchsorted(offsets, start, "right") - 1
    return Words(rows, byte_hashes(data, start, end), start, end, data, len(offsets) - 1)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``start:end``."""
    up, down = _bytes_at.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``start:end`` (positions in ``hashes``)."""
    up, down = _words_at.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per row, as sorted rows and hashes.

    A row with fewer words has its whole sequence as its one shingle, a row without words none.
    """
    count = np.bincount(words.row, minlength=words.rows)
    first = np.concatenate(([0], np.cumsum(count)))
    start = np.arange(len(words.row))
    last = first[1:][words.row]
    start = start[(start + size <= last) | (start == first[:-1][words.row]) & (count[words.row] < size)]
    row = words.row[start]
    hashes = sequence_hashes(words.hash, start, np.minimum(start + size, last[start]))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[keep], hashes[keep]


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the values between neighbouring ``cuts``."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts, np.int64) * values.dtype.itemsize)
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """All values of a packed column, one after the other."""
    return np.frombuffer(b"".join(x.as_py() or b"" for x in column), dtype)
