"""Stretches of text that repeat themselves: the same words over and over.

An enhanced suffix array (sorted suffixes, their ranks and common prefixes) of the words finds them without
a tree. Suffixes that share exactly ``d`` words form an interval. If a suffix and the one ``d`` words further
on both lie there, in different branches, the text has a square: ``d`` words twice, which can't move on to the
right. It is enough to test the suffixes of all branches but the largest, as either of the two lies in one of these.
Every square is turned back to the left as far as it goes, and squares of one stretch become one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from basketindex.llm import words as w
from basketindex.llm.byte_pairs import _ranges

TESTED_AT_ONCE = 2_000_000


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the runs of every text and drop all but their first round.

    A run is a stretch of words with the smallest period ``q`` (words ``q`` apart are equal) that holds ``min_words`` words and
    ``min_repeats`` periods at least and goes on to neither side. Returns per row ``id_col, n_words, runs`` (an array of ``start, length,
    period`` by start, then period; words count from 0) and ``text``: the words that stay, joined by one space. A word goes if any run holds
    it after that run's first ``q`` words. Null and empty texts have no words. Equal rows give equal results.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in w.text_chunks(batch.column(1)):
                words = w.find_words(data, offsets)
                ends = np.cumsum(np.bincount(words.row, minlength=words.rows))
                row, start, length, period = _runs(words, ends, min_words, min_repeats)
                at = start + (ends - np.diff(ends, prepend=0))[row]
                gone = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(gone, at + period, 1)
                np.add.at(gone, at + length, -1)
                cuts = np.searchsorted(row, np.arange(words.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, words.rows), pa.array(np.diff(ends, prepend=0)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                         [pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])),
                     _joined(words, np.flatnonzero(np.cumsum(gone)[:-1] == 0))], names=[id_col, "n_words", "runs", "text"])

    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    schema = StructType([docs.schema[id_col], StructField("n_words", LongType()), StructField("runs", ArrayType(run)), StructField("text", StringType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(collapsed, schema)


def _joined(words: w.Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each row with one space between them."""
    start, end = words.start[kept], words.end[kept]
    last = np.append(np.diff(words.row[kept]) != 0, True)[: len(kept)]
    size = end - start + ~last
    # The character after a word, where there is one, is white space; it becomes the space.
    data = np.append(words.data, np.uint8(32))[_ranges(start, size)]
    data[(np.cumsum(size) - 1)[~last]] = 32
    offsets = np.concatenate(([0], np.cumsum(np.bincount(words.row[kept], weights=size, minlength=words.rows).astype(np.int64))))
    return pa.Array.from_buffers(pa.large_string(), words.rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _runs(words: w.Words, ends: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Row, start, length and period of all runs in some texts, in order."""
    none = (np.zeros(0, np.int64),) * 4
    # A run of L words has L - L / min_repeats pairs of equal words one period apart, so its text holds
    # some sequence of this many words twice, and such sequences cover the run.
    size = min_words - min_words // min_repeats
    at = np.flatnonzero(np.arange(len(words.row)) + size <= ends[words.row])
    if not len(at):
        return none
    hashes = w.mixed(w.sequence_hashes(words.hash, at, at + size) + words.row[at].astype(np.uint64))
    order = np.sort(hashes)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return none
    found = np.searchsorted(again, hashes)
    found[found == len(again)] = 0
    at = at[again[found] == hashes]
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    covered = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
    row = words.row[covered]
    zone = np.cumsum(np.append(True, (np.diff(covered) != 1) | (np.diff(row) != 0))) - 1
    data = words.data.tobytes()
    text = pa.array([data[a:b] for a, b in zip(words.start[covered].tolist(), words.end[covered].tolist(), strict=True)], pa.large_binary())
    # Different zones share no symbol, so none of their suffixes are compared for long.
    symbol = zone * len(covered) + text.dictionary_encode().indices.to_numpy()
    start, length, period = periodic_stretches(symbol, zone, min_repeats)
    kept = (length >= min_words) & (length >= min_repeats * period)
    start, length, period = start[kept], length[kept], period[kept]
    row = row[start]
    start = covered[start] - (ends - np.diff(ends, prepend=0))[row]
    order = np.lexsort((period, start, row))
    return row[order], start[order], length[order], period[order]


def periodic_stretches(symbols: np.ndarray, zone: np.ndarray, min_repeats: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all stretches that hold their period twice and can't be made longer.

    ``zone`` numbers separate sequences, which share no symbols. Periods over a ``min_repeats``-th of a zone are left out.
    """
    n = len(symbols)
    levels = _prefix_ranks(symbols)
    rank = levels.pop()
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    common = np.append(_common_prefix(levels, suffix[:-1], suffix[1:]), 0)  # of suffixes k and k + 1
    left, right = _intervals(common)
    inner = np.flatnonzero((common > 0) & (common <= (np.bincount(zone) // min_repeats)[zone[suffix]]))
    if not len(inner):
        return (np.zeros(0, np.int64),) * 3
    # The branches of an interval end where the common prefix is shortest.
    inner = inner[np.lexsort((inner, common[inner], left[inner]))]
    new = np.append(True, (np.diff(left[inner]) != 0) | (np.diff(common[inner]) != 0))
    group = np.cumsum(new) - 1
    leaders = inner[new]
    branch_of = np.concatenate((np.arange(len(leaders)), group))
    begin = np.concatenate((left[leaders], inner + 1))
    order = np.lexsort((begin, branch_of))
    branch_of, begin = branch_of[order], begin[order]
    final = np.append(np.diff(branch_of) != 0, True)
    end = np.where(final, right[leaders][branch_of] + 1, np.append(begin[1:], 0))
    largest = np.lexsort((end - begin, branch_of))[final]
    small = np.ones(len(begin), bool)
    small[largest] = False
    branch_of, begin, end = branch_of[small], begin[small], end[small]
    squares = []
    at = 0
    sizes = np.cumsum(end - begin)
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TESTED_AT_ONCE, "right")))
        own, low, high = branch_of[at:to], begin[at:to], end[at:to]
        member = suffix[_ranges(low, high - low)]
        own, low, high = (np.repeat(x, high - low) for x in (own, low, high))
        depth, first, last = common[leaders][own], left[leaders][own], right[leaders][own]
        for other in (member + depth, member - depth):
            there = (other >= 0) & (other < n)
            place = rank[np.where(there, other, 0)]
            hit = there & (place >= first) & (place <= last) & ((place < low) | (place >= high))
            squares.append(np.stack((np.minimum(member, other)[hit], depth[hit])))
        at = to
    start, period = np.unique(np.concatenate(squares, axis=1), axis=1)
    stop = start + 2 * period
    start = start - _common_suffix(levels, start, start + period)
    # Squares of several periods end up as the same stretch; the smallest one counts.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    first = np.append(True, (np.diff(start) != 0) | (np.diff(stop) != 0))[: len(start)]
    return start[first], (stop - start)[first], period[first]


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ."""
    n = len(symbols)
    levels = [np.unique(symbols, return_inverse=True)[1]]
    size = 1
    while levels[-1].max() < n - 1:
        rank = levels[-1]
        key = rank * (n + 1)
        key[: n - size] += rank[size:] + 1
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        levels.append(rank)
        size *= 2
    return levels


def _common_prefix(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from positions ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < len(levels[k])
        length += (inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])) << k
    return length


def _common_suffix(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal before positions ``a`` and ``b``, with ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a - length - (1 << k), b - length - (1 << k)
        inside = x >= 0
        length += (inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])) << k
    return length


def _intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of neighbours, the first and last suffix that share as many symbols as they do."""
    values = common.tolist()
    left, right = [0] * len(values), [len(values) - 1] * len(values)
    stack: list[int] = []
    for k, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = k
        if not stack:
            left[k] = 0
        else:
            left[k] = left[stack[-1]] if values[stack[-1]] == value else stack[-1] + 1
        stack.append(k)
    return np.array(left), np.array(right)
