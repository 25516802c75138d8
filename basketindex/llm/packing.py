"""Fill training windows with documents that belong together.

Documents are cut in shards of a bounded size. Each shard has an inverted index with BM25 weights of
its own, as the shards of a search engine do. An unused document opens a window and asks the index
for its nearest unused neighbours, which fill the window; the last one is cut where the window ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from basketindex.llm.byte_pairs import _ranges
from basketindex.llm.word_tokens import WordVocabulary
from basketindex.llm.words import packed

END_TOKEN = 1
SHARD_BYTES = 8_000_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A query asks for the tokens that weigh most in its text.
QUERY_TOKENS = 64
NEIGHBOURS = 32


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048) -> DataFrame:
    """Cut all documents in pieces and place them in sequences of at most ``window`` tokens.

    A document's tokens are those of ``vocabulary_file`` and an end token; null and empty texts have only that one.
    Returns one row per piece: ``id_col, start, length, token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens, sequence_id, offset``. Every token lies in exactly one piece, and the pieces of a sequence follow one
    another from offset 0. All sequences are full, but for what is left of a shard, whose sequences have a power
    of two as length and so need no padding in batches of such a length. A text longer than the window fills sequences of its
    own first. Rows that repeat an id are documents of their own. Each shard is packed where it is read, so nothing is
    shuffled and memory depends on ``SHARD_BYTES`` and the longest text only.
    """
    known = docs.sparkSession.sparkContext.broadcast(WordVocabulary(vocabulary_file))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for shard in _shards(batches):
            ids, counts = known.value.encode(shard.column(1))
            ids = np.insert(ids, np.cumsum(counts), END_TOKEN)
            counts = counts + 1
            row, start, length, sequence, offset = place(ids, counts, window)
            first = (np.cumsum(counts) - counts)[row] + start
            values = ids.astype("<u4")[_ranges(first, length)]
            yield pa.RecordBatch.from_arrays(
                [shard.column(0).take(pa.array(row)), pa.array(start), pa.array(length), packed(values, np.concatenate(([0], np.cumsum(length)))),
                 pa.array(counts[row]), pa.array(made + sequence), pa.array(offset)], names=names)
            made += int(sequence.max()) + 1

    names = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([docs.schema[id_col], *(StructField(name, BinaryType() if name == "token_ids" else LongType()) for name in names[1:])])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SHARD_BYTES`` of text; small batches are joined, and a longer text is alone."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = lengths[first - 1] if first else 0
            last = max(first + (not held), int(np.searchsorted(lengths, before + SHARD_BYTES - size, "right")))
            if last > first:
                held.append(batch.slice(first, last - first))
                size += lengths[last - 1] - before
            if last < batch.num_rows:
                yield pa.concat_batches(held)
                held, size = [], 0
            first = last
    if held:
        yield pa.concat_batches(held)


def place(ids: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Place the documents of one shard: row, start, length, sequence and offset of every piece.

    ``ids`` holds the tokens of all documents one after the other, ``counts`` how many each has (1 at least).
    """
    whole = counts // window
    row = np.repeat(np.arange(len(counts)), whole)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    pieces = [np.stack((row, start, np.full(len(row), window), np.arange(len(row)), np.zeros(len(row), np.int64)))]
    tails = np.flatnonzero(counts % window)
    left = (counts % window)[tails]
    if len(tails):
        index = _Index(ids[_ranges((np.cumsum(counts) - counts % window)[tails], left)], left)
        placed = np.array(_cut_last(_fill(index, left, window), window), np.int64).T
        unit = placed[0]
        pieces.append(np.stack((tails[unit], (whole * window)[tails][unit] + placed[1], placed[2], len(row) + placed[3], placed[4])))
    return tuple(np.concatenate(pieces, axis=1))


class _Index:
    """An inverted index over a shard: per token the texts that hold it, with their BM25 weights."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.texts = len(lengths)
        key, often = np.unique(ids * self.texts + np.repeat(np.arange(self.texts), lengths), return_counts=True)
        token, text = key // self.texts, key % self.texts
        held = np.bincount(token)
        # A token that half of the texts hold tells nothing about them.
        rarity = np.log(np.maximum(1, (self.texts - held + 0.5) / (held + 0.5)))
        kept = rarity[token] > 0
        token, self.text, often = token[kept], text[kept], often[kept]
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean())
        self.weight = rarity[token] * often * (SATURATION + 1) / (often + norm[self.text])
        self.count = np.bincount(token, minlength=len(held))
        self.first = np.cumsum(self.count) - self.count
        order = np.argsort(self.text, kind="stable")
        self.tokens, self.own = token[order], self.weight[order]
        self.ends = np.cumsum(np.bincount(self.text, minlength=self.texts))

    def scores(self, text: int) -> np.ndarray:
        """How well each text of the shard answers ``text`` as a query."""
        own = slice(self.ends[text - 1] if text else 0, self.ends[text])
        asked = self.tokens[own]
        if len(asked) > QUERY_TOKENS:
            asked = asked[np.argpartition(-self.own[own], QUERY_TOKENS)[:QUERY_TOKENS]]
        at = _ranges(self.first[asked], self.count[asked])
        return np.bincount(self.text[at], self.weight[at], self.texts)


def _fill(index: _Index, left: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Fill window after window: text, start, length, sequence and offset of each piece."""
    total, used, left = left.tolist(), np.zeros(len(left), bool), left.tolist()
    placed: list[tuple[int, int, int, int, int]] = []
    sequence = seed = 0
    while seed < len(left):
        if used[seed]:
            seed += 1
            continue
        room = window

        def put(text: int) -> None:
            nonlocal room
            size = min(room, left[text])
            placed.append((text, total[text] - left[text], size, sequence, window - room))
            room -= size
            left[text] -= size
            used[text] = not left[text]

        put(seed)
        if room:
            scores = index.scores(seed)
            scores[used] = -1
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
            best = [text for text in best[np.argsort(-scores[best], kind="stable")].tolist() if not used[text]]
            for text in best:
                if left[text] <= room:
                    put(text)
            for text in best:
                if room and not used[text]:
                    put(text)
            follows = seed
            while room and follows < len(left):
                if not used[follows]:
                    put(follows)
                follows += 1
        sequence += 1
    return placed


def _cut_last(placed: list[tuple[int, int, int, int, int]], window: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the last sequence, if it isn't full, in sequences whose lengths are powers of two, the longest first."""
    sequence = placed[-1][3]
    size = placed[-1][4] + placed[-1][2]
    if size == window:
        return placed
    full = [piece for piece in placed if piece[3] < sequence]
    rest = placed[len(full):]
    at = 0
    for power in reversed(range(size.bit_length())):
        if size >> power & 1:
            room = 1 << power
            while room:
                text, start, length, _, _ = rest[at]
                taken = min(room, length)
                full.append((text, start, taken, sequence, (1 << power) - room))
                room -= taken
                rest[at] = (text, start + taken, length - taken, 0, 0)
                at += taken == length
            sequence += 1
    return full
