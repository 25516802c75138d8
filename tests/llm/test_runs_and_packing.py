"""Runs of words, packed windows and source comparisons against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketindex.llm.packing import pack_documents
from basketindex.llm.queries import run_digest
from basketindex.llm.source_terms import _beaten_by_few, source_divergence
from basketindex.llm.word_runs import collapse_runs

SCHEMA = "doc_id long, text string, lang string, source string, runs string, offset string"
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, places=(("en", "a"),)):
    """A table of texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, *places[i % len(places)], "x", None) for i, text in enumerate(texts)], SCHEMA)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = max(i + 1, j)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_all_periods(spark):
    chance = random.Random(7)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "x " + "b c\t" * 40 + "b", "é " * 30 + "e " * 30, "a b " * 11 + "a b",
             "long " * 30_000, " ".join(map(str, range(3000)))]
    for _ in range(200):
        words: list[str] = []
        while len(words) < 120:
            words += chance.choices("abc", k=chance.randint(1, 9)) * chance.randint(1, 14)
        texts.append("  ".join(words))
    docs = documents(spark, texts)
    kept = {}
    for row in collapse_runs(docs).collect():
        words = (texts[row["doc_id"]] or "").split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept[row["doc_id"]] = row["text"]
        assert [tuple(run) for run in row["runs"]] == runs
        assert (row["n_words"], row["text"]) == (len(words), " ".join(word for i, word in enumerate(words) if i not in gone))
    assert kept[9] == "long" and len(kept) == len(texts)
    digest = {row["doc_id"]: row for row in run_digest(docs).collect()}
    assert tuple(digest[6])[1:6] == (1, 1, 81, 2, 40_500) and tuple(digest[4])[1:6] == (0, None, None, None, None)


@pytest.fixture(scope="module")
def sentences() -> list[str | None]:
    chance = random.Random(9)
    parts = ["the cat's", "Zé́ ", "12½", "!!'s", "<|endoftext|>", "<|ENDOFTEXT|>", "ΑΣ", "İx", "中文", "\x85", "　", "😀", "don't", " ", "\n"]
    return [None, "", "a" * 5000, "word " * 9000, *("".join(chance.choices(parts, k=chance.randint(1, 400))) for _ in range(150))]


def test_pieces_hold_every_token_once_in_full_windows(spark, sentences):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(WORDS)
    docs = documents(spark, sentences).repartition(2)
    pieces, filled = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, WORDS, window=256).collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert len(ids) == row["length"] > 0
        pieces[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(sentences):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part, _ in sorted(pieces[i]) for x in part] == ids
        assert {total for _, _, total in pieces[i]} == {len(ids)}
    short = 0
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
        short += end < 256
    assert short <= 2 * 8


def test_windows_take_related_texts_first(spark):
    topics = [" ".join(f"{topic}{chr(97 + k % 13)}" for k in range(40)) for topic in ("ship", "bread", "stone", "glass")]
    docs = documents(spark, [topics[i % 4] for i in range(64)]).coalesce(1)
    windows = defaultdict(set)
    for row in pack_documents(docs, WORDS, window=512).collect():
        windows[row["sequence_id"]].add(row["doc_id"] % 4)
    assert sum(len(topics) <= 2 for topics in windows.values()) >= 0.7 * len(windows)


def test_sources_are_compared_exactly(spark):
    chance = random.Random(1)
    places = [("en", "a"), ("en", "b"), (None, "a"), ("en", None), ("de", "a"), ("en", "c")]
    texts = [None, "", *(" ".join(chance.choices(["The", "the", "né", "x1y", "Z-z", "rare", *(f"w{chr(97 + i)}" for i in range(12))], k=chance.randint(0, 30))) for _ in range(90))]
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for i, text in enumerate(texts):
        lang, source = (x or "" for x in places[i % 6])
        terms = "".join(c.lower() if "A" <= c <= "Z" else c if "a" <= c <= "z" or c > "\x7f" else " " for c in text or "").split()
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    expected = set()
    for lang in held:
        terms = [term for term, n in held[lang].items() if n >= 3]

        def shares(count, terms=terms):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count[x] for x in terms) + len(terms)) for t in terms}
        sources = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        whole = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, p in sources.items():
            away = {other: sum((p[t] - q[t]) ** 2 // q[t] for t in terms) for other, q in sources.items() if other != source}
            telling = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in terms if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", away, None), ("term", telling, 4)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                expected |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)}
    docs = documents(spark, texts, places)
    assert {tuple(row) for row in source_divergence(docs, top=4).collect()} == expected
    nothing = source_divergence(documents(spark, ["", None], places))
    assert {tuple(row) for row in nothing.collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_skyband_drops_only_what_enough_others_beat():
    chance = np.random.default_rng(5)
    n, lang_n = chance.integers(0, 30, 900), chance.integers(0, 30, 900)
    beaten = [((n[:i] >= n[i]) & (lang_n[:i] <= lang_n[i])).sum() for i in range(900)]
    assert _beaten_by_few(n, lang_n, 5).tolist() == [count < 5 for count in beaten]


def test_empty_tables_stay_empty(spark):
    docs = documents(spark, ["x"]).limit(0)
    for made in (collapse_runs(docs), run_digest(docs), pack_documents(docs, WORDS), source_divergence(docs)):
        assert made.count() == 0
