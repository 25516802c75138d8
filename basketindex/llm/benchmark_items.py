"""Benchmark items inside training documents, with a few edits, by the pigeonhole principle.

An item that may have ``e`` errors is cut into ``e + 1`` pieces. Whatever the errors are,
one piece stays whole, so an automaton that looks for all pieces in one pass over a
text meets every occurrence. Myers' bit-parallel edit distance then checks the
text around each hit. Texts are compared as small letters and digits with single spaces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000
_WORD = re.compile(r"[^\W_]+")
_GAP = re.compile(r"[\W_]+")


class ItemIndex:
    """The pieces of a bounded block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        self.items: list[tuple[int, str, int]] = []
        self.min_chars = min_chars
        pieces = defaultdict(list)
        for item_id, text in items:
            text = plain(text)
            if text:
                errors = int(error_share * len(text)) if len(text) >= min_chars else 0
                cuts = [k * len(text) // (errors + 1) for k in range(errors + 2)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    pieces[text[a:b]].append((len(self.items), a))
                self.items.append((item_id, text, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Occurrences in a plain text: item id, errors, start and end, one for each stretch of an item."""
        found, past = [], {}
        if self.items:
            for last, (length, places) in self.automaton.iter(text):
                for k, offset in places:
                    start = last + 1 - length - offset
                    item_id, item, errors = self.items[k]
                    # At the start of a text, as many characters may be missing as there may be errors.
                    if start < past.get(k, -errors):
                        continue
                    if len(item) < self.min_chars and not (text[start - 1: start] in ("", " ") and text[last + 1: last + 2] in ("", " ")):
                        continue
                    if text.startswith(item, max(0, start)) and start >= 0:
                        match = 0, start, start + len(item)
                    else:
                        match = closest(item, text, max(0, start - errors), start + len(item) + errors, errors)
                    if match:
                        found.append((item_id, *match))
                        past[k] = match[2] - errors
        return found


def plain(text: str | None) -> str:
    """Small letters and digits; everything else is a single space between them."""
    return _GAP.sub(" ", text or "").strip().lower()


def closest(pattern: str, text: str, start: int, end: int, limit: int) -> tuple[int, int, int] | None:
    """The part of ``text[start:end]`` with the fewest edits to ``pattern``: errors, start, end; None beyond ``limit``."""
    errors, stop = _search(pattern, text[start:end], limit)
    if errors > limit:
        return None
    _, back = _search(pattern[::-1], text[start: start + stop][::-1], errors)
    return errors, start + stop - back, start + stop


def _search(pattern: str, text: str, limit: int) -> tuple[int, int]:
    """Myers' algorithm: the lowest edit distance of ``pattern`` to any part of ``text``, and where that part ends."""
    m = len(pattern)
    every, high = (1 << m) - 1, 1 << (m - 1)
    has: dict[str, int] = {}
    for i, char in enumerate(pattern):
        has[char] = has.get(char, 0) | 1 << i
    more, less, score, best = every, 0, m, (limit + 1, 0)
    for i, char in enumerate(text, 1):
        same = has.get(char, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        up, drop = less | (every & ~(across | more)), more & across
        score += bool(up & high) - bool(drop & high)
        up, drop = (up << 1) & every, (drop << 1) & every
        more, less = drop | (every & ~(down | up)), up & down
        if score < best[0]:
            best = score, i
        elif score - (len(text) - i) > limit:
            break
    return best


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text",
                         error_share: float = 0.05, min_chars: int = 40) -> DataFrame:
    """All occurrences of benchmark items in the documents with up to ``error_share`` of their characters edited.

    Returns ``id_col, item_id, errors, first_char, end_char`` (code points of the original text, end
    exclusive). Null texts match nothing. Items under ``min_chars`` plain characters count only without edits and as whole words.
    Items are searched in blocks of bounded size, so a large benchmark takes more passes, not more memory.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).dropna().distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        known = spark.sparkContext.broadcast([tuple(row) for row in rows])

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(known.value, error_share, min_chars)
            for batch in batches:
                out = []
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    text = text.as_py() or ""
                    hits = index.find(plain(text))
                    if hits:
                        place = _places(text)
                        out += [(doc_id.as_py(), item, errors, place[a], place[b - 1] + 1) for item, errors, a, b in hits]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                    zip(*out, strict=True) if out else [()] * 5, (pa.int64(), pa.int64(), *[pa.int32()] * 3), strict=True)],
                    names=["id", "item_id", "errors", "first_char", "end_char"])
        return texts.mapInArrow(found, "id long, item_id long, errors int, first_char int, end_char int")
    return reduce(DataFrame.union, map(search, range(blocks))).withColumnRenamed("id", id_col)


def _places(text: str) -> list[int]:
    """Where each character of the plain text stands in the original."""
    places: list[int] = []
    for m in _WORD.finditer(text):
        if places:
            places.append(m.start() - 1)
        for i, char in enumerate(m[0], m.start()):
            places += [i] * len(char.lower())
    return places


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    hit = find_benchmark_items(docs, items, id_col, **options).select(id_col).distinct()
    return docs.join(hit, id_col, "left_anti").select(docs.columns)
