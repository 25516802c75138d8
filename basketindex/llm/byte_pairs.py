"""Byte-level BPE encoding with a word transducer, and decoding.

The words that the corpus uses most are compiled to a minimal acyclic transducer: an
automaton that shares equal endings, whose outputs along a path add up to the word's
number, and so to its token ids. It is one array file, sent to the executors once and
memory-mapped there by all their Python workers. Words of many texts walk through it
together, one byte a step. Words that it lacks are merged exactly by the vocabulary's
rules, also many at a time, so the lexicon never changes a result.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm import words as w
from basketindex.llm.storage import unused_name

OTHER, LETTER, NUMBER, SPACE = range(4)
COUNTED_WORDS = 300_000
_NO_RANK = np.int64(1) << 40


class Vocabulary:
    """Token bytes, merges and special tokens of a byte-level BPE file in the ``tokenizers`` format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        # Printable Latin-1 stands for itself, the other bytes for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for char, b in byte_of.items():
            self.first[b] = ids[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        key = (pairs[:, 0] << 32) | pairs[:, 1]
        # An open-addressed table, so that many pairs can be looked up in a few steps.
        self.bits = max(4, int(np.ceil(np.log2(len(key) * 8 + 1))))
        self.slots = np.full((1 << self.bits) + 64, -1, np.int64)
        self.rank = np.full(len(self.slots), _NO_RANK)
        self.merged = np.zeros(len(self.slots), np.int64)
        for rank, (k, at, new) in enumerate(zip(key.tolist(), self._slot(key).tolist(), pairs[:, 2].tolist(), strict=True)):
            while self.slots[at] >= 0:
                at += 1
            self.slots[at], self.rank[at], self.merged[at] = k, rank, new

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, key: np.ndarray) -> np.ndarray:
        """Where each pair stands in the table; a free slot if it has no merge."""
        at = self._slot(key)
        open_ = np.flatnonzero((self.slots[at] != key) & (self.slots[at] >= 0))
        while len(open_):
            at[open_] += 1
            found = self.slots[at[open_]]
            open_ = open_[(found != key[open_]) & (found >= 0)]
        return at

    def merge(self, data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as their bytes and each byte's word (ascending): token ids and their words."""
        ids = self.first[data]
        done_ids, done_words = [], []
        while len(ids) > 1:
            inner = word[1:] == word[:-1]
            at = self._find((ids[:-1] << 32) | ids[1:])
            rank = np.append(np.where(inner, self.rank[at], _NO_RANK), _NO_RANK)
            start = np.flatnonzero(np.concatenate(([True], ~inner)))
            length = np.diff(start, append=len(ids))
            best = np.repeat(np.minimum.reduceat(rank, start), length)
            ended = best == _NO_RANK
            done_ids.append(ids[ended])
            done_words.append(word[ended])
            hit = np.flatnonzero((rank == best) & ~ended)
            # Of overlapping pairs such as in "aaa", every second one counts.
            new = np.diff(hit, prepend=-2) != 1
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
            ids = ids.copy()
            ids[hit] = self.merged[at[hit]]
            keep = ~ended
            keep[hit + 1] = False
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            a, b = ord(every[m.start()]), ord(every[m.end() - 1])
            table[a: b + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


def split_words(data: np.ndarray, offsets: np.ndarray, special: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts as byte-level BPE does: contractions, letters, numbers and other signs with one space before, white space.

    Returns the start, end and row of each word in bytes, and the id of special tokens (-1 for other words).
    """
    text = data.tobytes()
    code = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    n = len(code)
    kind = _classes()[code]
    at = np.concatenate(([0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))))
    new = np.zeros(n + 1, bool)
    new[np.searchsorted(at, offsets)] = True
    marks = []
    for token, i in special.items():
        found = text.find(token.encode())
        while found >= 0:
            first = int(np.searchsorted(at, found))
            marks.append((first, first + len(token), i))
            new[[first, first + len(token)]] = True
            found = text.find(token.encode(), found + len(token.encode()))
    if not n:
        return (np.zeros(0, np.int64),) * 4
    follows = ~new[:-1]
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start |= new[:-1]
    solid = start & (kind != SPACE)
    after_space = np.zeros(n, bool)
    after_space[1:] = kind[:-1] == SPACE
    after_space &= solid & follows
    begins = np.flatnonzero(after_space)
    start[begins - 1] = True
    start[begins[code[begins - 1] == 32]] = False
    quote = np.flatnonzero(start & (code == 39))
    if len(quote):
        ahead = np.concatenate((np.where(new[:-1], 0, code), [0, 0, 0]))
        one, two = ahead[quote + 1], np.where(ahead[quote + 1] > 0, ahead[quote + 2], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)
        for found, size in ((quote[short], 2), (quote[long & ~short], 3)):
            start[found + 1] = False
            start[found[found + size < n] + size] = True
    for first, end, _ in marks:
        start[first + 1: end] = False
    begin = np.flatnonzero(start)
    token = np.full(len(begin), -1)
    for first, _, i in marks:
        token[np.searchsorted(begin, first)] = i
    begin = at[begin]
    return begin, np.append(begin[1:], at[-1]), np.searchsorted(offsets, begin, "right") - 1, token


def compile_lexicon(words: list[bytes]) -> np.ndarray:
    """Compile distinct words to a minimal acyclic transducer.

    A table of states by bytes: the high half of a cell is the next state (0: none), the low
    half what the step adds to the word's number in sorted order. Column 256 tells final states.
    """
    words = sorted(words)
    known: dict[tuple, int] = {}
    cells: list[tuple] = [()]
    count = [0]

    def frozen(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(cells)
            cells.append(key)
            count.append(node[0] + sum(count[to] for _, to in node[1]))
        return known[key]

    path, before = [[0, []]], b""
    for word in [*words, None]:
        common = len(os.path.commonprefix([before, word])) if word is not None else 0
        while len(path) > common + 1:
            node = path.pop()
            path[-1][1].append((before[len(path) - 1], frozen(node)))
        if word is not None:
            path += [[0, []] for _ in word[common:]]
            path[-1][0] = 1
            before = word
    root = frozen(path[0])
    table = np.zeros((len(cells), 257), np.uint64)
    for state, cell in enumerate(cells[1:], 1):
        smaller = cell[0]
        table[state, 256] = cell[0]
        for byte, to in cell[1]:
            table[state, byte] = (to << 32) | smaller
            smaller += count[to]
    table[0, 256] = root
    return table


def look_up(table: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The number of each word ``data[start:end]`` in the transducer, -1 for words that it lacks."""
    number = np.full(len(start), -1)
    flat = table.reshape(-1)
    live, at, stop = np.arange(len(start)), start, end
    state, total = np.full(len(start), int(table[0, 256])), np.zeros(len(start), np.int64)
    while len(live):
        cell = flat[state * 257 + data[at]].astype(np.int64)
        at, state, total = at + 1, cell >> 32, total + (cell & 0xFFFFFFFF)
        over = (at == stop) & (state > 0)
        if over.any():
            ended = over.copy()
            ended[over] = flat[state[over] * 257 + 256] == 1
            number[live[ended]] = total[ended]
        on = (state > 0) & ~over
        live, at, stop, state, total = live[on], at[on], stop[on], state[on], total[on]
    return number


def frequent_words(texts: DataFrame, special: dict[str, int], size: int) -> list[bytes]:
    """The ``size`` words used most in a column of texts, by lossy counting: a task forgets words it met once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def told() -> pa.RecordBatch:
            often = {k: n for k, n in counts.items() if n > 1}
            return pa.RecordBatch.from_arrays([pa.array(often, pa.binary()), pa.array(often.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for _, data, offsets in w.text_chunks(batch.column(0)):
                start, end, _, token = split_words(data, offsets, special)
                start, end = start[token < 0], end[token < 0]
                _, first, n = np.unique(w.byte_hashes(data, start, end), return_index=True, return_counts=True)
                text = data.tobytes()
                for a, b, k in zip(start[first].tolist(), end[first].tolist(), n.tolist(), strict=True):
                    if b - a <= 64:
                        counts[text[a:b]] += k
                if len(counts) > COUNTED_WORDS:
                    yield told()
                    counts.clear()
        yield told()
    rows = (texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(size).collect())
    return [bytes(row["word"]) for row in rows]


def encode(docs: DataFrame, vocabulary_file: str, text_col: str = "text", lexicon_words: int = 50_000) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) to every row.

    Equal to the ``tokenizers`` library's ids for the same file without special tokens added;
    special tokens written in a text get their id. Null and empty texts have no tokens.
    ``lexicon_words`` bounds the transducer that every executor maps.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(vocabulary_file)
    lexicon = sorted(frequent_words(docs.select(text_col), vocabulary.special, lexicon_words))
    folder = tempfile.mkdtemp(prefix="lexicon-")
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder, name), compile_lexicon(lexicon))
    spark.sparkContext.addFile(os.path.join(folder, name))
    data = np.frombuffer(b"".join(lexicon), np.uint8)
    ids, word = vocabulary.merge(data, np.repeat(np.arange(len(lexicon)), [len(x) for x in lexicon]))
    known = spark.sparkContext.broadcast((vocabulary, ids, np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(lexicon)))))))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.load(SparkFiles.get(name), mmap_mode="r")
        for batch in batches:
            for first, data, offsets in w.text_chunks(batch.column(batch.num_columns - 1)):
                ids, counts = _encode_chunk(data, offsets, table, *known.value)
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(counts), w.packed(ids.astype("<u4"), np.concatenate(([0], np.cumsum(counts))))],
                    names=[*batch.schema.names[:-1], "n_tokens", "token_ids"])
    kept = docs.drop("n_tokens", "token_ids")
    schema = kept.select("*").schema.add("n_tokens", "long").add("token_ids", "binary")
    return kept.withColumn(unused_name(kept, "text"), F.col(text_col)).mapInArrow(encoded, schema)


def _encode_chunk(data, offsets, table, vocabulary, ids, cuts) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows of a chunk, and how many each row has."""
    start, end, row, token = split_words(data, offsets, vocabulary.special)
    number = look_up(table, data, start, end)
    number[token >= 0] = -1
    rare = np.flatnonzero((number < 0) & (token < 0))
    _, first, inverse = np.unique(w.byte_hashes(data, start[rare], end[rare]), return_index=True, return_inverse=True)
    a, length = start[rare[first]], (end - start)[rare[first]]
    rare_ids, word = vocabulary.merge(data[_ranges(a, length)], np.repeat(np.arange(len(a)), length))
    pool = np.concatenate((ids, rare_ids, token[token >= 0]))
    at, count = np.zeros(len(start), np.int64), np.ones(len(start), np.int64)
    seen = number >= 0
    at[seen], count[seen] = cuts[number[seen]], np.diff(cuts)[number[seen]]
    per = np.bincount(word, minlength=len(a))
    at[rare], count[rare] = (len(ids) + np.cumsum(per) - per)[inverse], per[inverse]
    at[token >= 0] = len(ids) + len(rare_ids) + np.arange((token >= 0).sum())
    return pool[_ranges(at, count)], np.bincount(row, weights=count, minlength=len(offsets) - 1).astype(np.int64)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length`` of all ranges, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def decode(encoded: DataFrame, vocabulary_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the token ids of each row stand for; null ids give null, bytes that are no UTF-8 the replacement character."""
    known = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file).tokens)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array([*known.value, None], object)[:-1]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if x is None else b"".join(tokens[np.frombuffer(x, "<u4")].tolist()).decode(errors="replace")
                         for x in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())],
                                                 names=[*part.schema.names[:-1], text_col])
    kept = encoded.drop(text_col)
    schema = kept.select("*").schema.add(text_col, "string")
    return kept.withColumn(unused_name(kept, "ids"), F.col(ids_col)).mapInArrow(decoded, schema)
