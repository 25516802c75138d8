"""Language identification with sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed n-grams of one to three letters. Document
frequencies cover all labelled texts; the model itself is fitted on a sample of bounded
size, with the follow-the-regularised-leader rule and elastic-net penalties, and a
temperature fitted on the part of the sample it hasn't seen turns its scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketindex.llm import words as w
from basketindex.llm.storage import unused_name

FEATURES = 1 << 16
SPACE = 32
SCALE = 100.0
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """``weights`` has a row for each hashed n-gram and a column for each language; they include IDF and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The small letter for each code point that is a letter, a space for all others."""
    small = [ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) if c.isalpha() else SPACE for c in map(chr, range(0x110000))]
    return np.array(small, np.uint32)


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: the hashed n-grams from every letter on (0 across texts), and the first of each text.

    Every text is followed by one space, so that none is empty.
    """
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    text = np.insert(_letters()[code], ends[1:], np.uint32(SPACE))
    start = ends[:-1] + np.arange(len(offsets) - 1)
    stop = ends[1:] + np.arange(1, len(offsets))
    value = np.zeros(len(text), np.uint32)
    for n in range(3):
        value[: len(text) - n] += (text[n:] + np.uint32(1)) * np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[n])
        index = (value ^ (value >> np.uint32(15))) >> np.uint32(16) ^ (value & np.uint32(0xFFFF))
        index = np.maximum(index, 1)
        for k in range(n):
            index[stop - 1 - k] = 0
        if n == 0:
            index[text == SPACE] = 0
        yield index, start


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each hashed n-gram, and the number of texts at 0."""
    found = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for _, data, offsets in w.text_chunks(batch.column(0)):
            for first in range(0, len(offsets) - 1, 256):
                cut = offsets[first: first + 257]
                has = np.zeros((len(cut) - 1) * FEATURES, bool)
                for index, start in _grams(data[cut[0]: cut[-1]], cut - cut[0]):
                    row = np.repeat(np.arange(len(start)), np.diff(start, append=len(index)))
                    has[row * FEATURES + index] = True
                has[::FEATURES] = True
                found += has.reshape(-1, FEATURES).sum(axis=0)
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"gram": at.astype(np.int32), "texts": found[at]})


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relative frequency of each n-gram of a labelled text."""
    for batch in batches:
        for first, data, offsets in w.text_chunks(batch.column(1)):
            rows: list[dict] = [{} for _ in offsets[1:]]
            for i in range(len(rows)):
                index, share = [], []
                for grams, _ in _grams(data[offsets[i]: offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]])):
                    gram, n = np.unique(grams[grams > 0], return_counts=True)
                    index.append(gram)
                    share.append(n / max(1, len(grams)))
                rows[i] = {"lang": batch.column(0)[first + i].as_py(), "grams": np.concatenate(index).astype(np.int32).tobytes(),
                           "shares": np.concatenate(share).astype(np.float32).tobytes()}
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("lang", pa.string()), ("grams", pa.binary()), ("shares", pa.binary())]))


def train(labelled: DataFrame, sample_rows: int = 2000, epochs: int = 4, l1: float = 0.02, l2: float = 0.1) -> LanguageModel | None:
    """Fit a model on a DataFrame of ``lang, text``; rows where either is null are left out.

    About ``sample_rows`` different texts are fitted at most, picked by their hash. Without any, returns None.
    """
    labelled = labelled.select("lang", "text").dropna()
    grams = dict(labelled.select("text").mapInArrow(_frequencies, "gram int, texts long").groupBy("gram").agg(F.sum("texts")).collect())
    total = grams.pop(0, 0)
    if not total:
        return None
    idf = np.zeros(FEATURES)
    idf[list(grams)] = np.log((1 + total) / (1 + np.array(list(grams.values())))) + 1
    different = labelled.agg(F.approx_count_distinct("text")).first()[0]
    picked = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(different)) < sample_rows).distinct()
    rows = picked.mapInArrow(_samples, "lang string, grams binary, shares binary").collect()
    if not rows:
        rows = labelled.limit(sample_rows).mapInArrow(_samples, "lang string, grams binary, shares binary").collect()
    # Languages must take turns in training, whatever letters they share.
    rows.sort(key=lambda row: (zlib.crc32(row["grams"]), row["lang"], row["grams"]))
    languages = sorted({row["lang"] for row in rows})
    examples = []
    for row in rows:
        gram = np.frombuffer(row["grams"], np.int32)
        examples.append((gram, SCALE * np.frombuffer(row["shares"], np.float32) * idf[gram], languages.index(row["lang"])))
    weights, bias = _follow_leader([x for i, x in enumerate(examples) if i % 5 or len(examples) < 50], len(languages), epochs, l1, l2)
    unseen = examples[::5]
    scores = np.array([x @ weights[gram] + bias for gram, x, _ in unseen])
    right = np.array([k for _, _, k in unseen])
    sharpness = min(np.geomspace(0.05, 5, 60), key=lambda t: -_log_softmax(t * scores)[np.arange(len(right)), right].sum())
    return LanguageModel(languages, (SCALE * sharpness * idf[:, None] * weights).astype(np.float32), sharpness * bias)


def _follow_leader(examples: list, classes: int, epochs: int, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal for softmax regression; the last row of the state is the bias, which has no penalty."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    rate = 0.1

    def weight(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == FEATURES, 0, l1)[:, None]
        return np.where(np.abs(z[at]) > penalty, (np.sign(z[at]) * penalty - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2), 0)

    for _ in range(epochs):
        for gram, x, k in examples:
            at, x = np.append(gram, FEATURES), np.append(x, 1)
            now = weight(at)
            error = np.exp(_log_softmax((x @ now)[None]))[0]
            error[k] -= 1
            slope = x[:, None] * error
            # The same n-gram hash can stand twice in a row, for two lengths.
            np.add.at(z, at, slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * now)
            np.add.at(n, at, slope**2)
    final = weight(np.arange(FEATURES + 1))
    return final[:-1], final[-1]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row, from the whole text alone.

    A null text or one without letters is ``und`` with score 0, as is every text if there is no model.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rest = batch.column(batch.num_columns - 1), batch.columns[:-1]
            for first, data, offsets in w.text_chunks(texts):
                languages, scores = _identify_chunk(data, offsets, known.value)
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(scores)) for c in rest), pa.array(languages), pa.array(scores)],
                                                 names=[*batch.schema.names[:-1], "lang_pred", "score"])
    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*").schema.add("lang_pred", "string").add("score", "double")
    return kept.withColumn(unused_name(kept, "text"), F.col(text_col)).mapInArrow(identified, schema)


def _identify_chunk(data: np.ndarray, offsets: np.ndarray, model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    rows = len(offsets) - 1
    if model is None:
        return [UNDETERMINED] * rows, np.zeros(rows)
    total = np.tile(model.bias, (rows, 1))
    letters = None
    for index, start in _grams(data, offsets):
        length = np.diff(start, append=len(index))
        if letters is None:
            letters = np.add.reduceat(index > 0, start, dtype=np.int64) > 0
        total += np.add.reduceat(model.weights[index], start, axis=0) / length[:, None]
    share = np.exp(_log_softmax(total))
    best = share.argmax(axis=1)
    return ([model.languages[k] if has else UNDETERMINED for k, has in zip(best.tolist(), letters.tolist(), strict=True)],
            np.where(letters, np.minimum(share[np.arange(rows), best], 1.0), 0.0))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of all ids that is kept from training, to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def identify_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **options) -> DataFrame:
    """Train on the labelled documents that aren't held out, then identify all of them; adds ``held_out`` too."""
    learnt = docs.filter(~held_out(id_col)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return identify(docs.withColumn("held_out", F.coalesce(held_out(id_col), F.lit(False))), train(learnt, **options), text_col)
