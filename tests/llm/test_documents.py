"""Operators on documents against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketindex.llm.benchmark_items import ItemIndex, find_benchmark_items, plain, remove_contaminated
from basketindex.llm.byte_pairs import decode, encode
from basketindex.llm.language_id import identify_documents
from basketindex.llm.language_id import train as train_languages
from basketindex.llm.near_lines import remove_repeated_lines, repeated_lines
from basketindex.llm.ngram_join import keep_one_per_class, near_duplicate_classes
from basketindex.llm.personal_data import _CANDIDATES, base_spans, candidate_spans, find_personal_data, mask_personal_data, written
from basketindex.llm.queries import personal_data
from basketindex.llm.repeated_passages import remove_repeated_passages
from corpus_pipeline import drop_repeated_lines, keep_known_languages

SCHEMA = "doc_id long, text string, id string, path string, gone string, _text string"


def documents(spark, texts):
    """A table of texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "x", None, "y", None) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def copies() -> list[str | None]:
    """Texts with exact and edited copies, odd ones included."""
    chance = random.Random(4)
    bases = [[chance.choice("abcdefghij") * chance.randint(1, 4) + str(chance.randint(0, 60)) for _ in range(80)] for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "é É", "a " * 90]
    for _ in range(70):
        words = list(chance.choice(bases))
        for _ in range(chance.choice([0, 0, 1, 1, 2, 3, 5])):
            words[chance.randrange(len(words))] = f"new{chance.randint(0, 9)}"
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def half_alike() -> list[str | None]:
    """Edited and cut copies of one text: most share much of it, but few reach the similarity."""
    chance = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts: list[str | None] = []
    for i in range(150):
        words = base[chance.choice([0, 0, 5, 12]): len(base) - chance.choice([0, 0, 4, 15])]
        for _ in range(chance.randint(1, 7)):
            words[chance.randrange(len(words))] = f"new{i}x{chance.randint(0, 9)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("group", ["copies", "half_alike"])
def test_near_duplicates_equal_all_pairs(spark, group, request):
    copies = request.getfixturevalue(group)
    sets = []
    for text in copies:
        words = [x for x in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if x and 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    docs = documents(spark, copies)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicate_classes(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert 20 < len(root) - len(set(root)) < len(root) - 5
    kept = keep_one_per_class(docs)
    assert {row["doc_id"] for row in kept.collect()} == set(root)
    assert kept.columns == docs.columns


def test_repeated_passages_equal_a_count_of_all_windows(spark, copies):
    texts = [*copies, " ".join(str(i % 40) for i in range(130))]
    words = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(x[i:i + 35]) for x in words for i in range(len(x) - 34))
    expected = {}
    for k, x in enumerate(words):
        gone = {j for i in range(len(x) - 34) if windows[tuple(x[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = len(x), len(gone), b" ".join(word for i, word in enumerate(x) if i not in gone).decode()
    got = {row["doc_id"]: (row["n_words"], row["n_removed"], row["text"]) for row in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == expected


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chance = random.Random(3)
    parts = ["'s", "'re", "'ll", "'S", " ", "  ", "\n", "\x1c", "\x85", "　", "a", "Zé", "12", "½", "!!", "'", "<|endoftext|>", "中文", "😀", "́", "the"]
    texts = [None, "", "a" * 3000, " " * 500, *("".join(chance.choices(parts, k=chance.randint(1, 14))) for _ in range(600))]
    known = Tokenizer.from_file(path)
    for row in decode(encode(documents(spark, texts), path), path).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert (row["n_tokens"], row["decoded"]) == (len(ids), row["text"] or "")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines_equal_all_edit_distances(spark):
    chance = random.Random(2)
    bases = ["".join(chance.choices("abcdé ", k=chance.randint(18, 40))) for _ in range(12)]

    def edited(line: str) -> str:
        for _ in range(chance.randint(0, 4)):
            at = chance.randrange(len(line))
            line = line[:at] + chance.choice(["", "x", "x" + line[at]]) + line[at + 1:]
        return line
    texts = [None, "", "short\nshort", *("\n".join(edited(chance.choice(bases)) for _ in range(4)) for _ in range(40))]
    lines = [(i, k, line) for i, text in enumerate(texts) for k, line in enumerate((text or "").split("\n")) if len(line) >= 20]
    expected = {(i, k) for n, (i, k, line) in enumerate(lines) if any(_distance(line, other) <= 2 for _, _, other in lines[:n])}
    earlier: set[str] = set()
    for i, text in enumerate(texts):
        short = {k: line for k, line in enumerate((text or "").split("\n")) if len(line) < 20 and line.strip()}
        if earlier.issuperset(short.values()) and all((i, k) in expected for j, k, _ in lines if j == i):
            expected |= {(i, k) for k in short}
        earlier.update(short.values())
    docs = documents(spark, texts)
    assert {tuple(row) for row in repeated_lines(docs).collect()} == expected
    left = {row["doc_id"]: row["text"] for row in remove_repeated_lines(docs).collect()}
    assert left == {i: text and "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in expected) for i, text in enumerate(texts)}


def test_later_copies_lose_their_short_lines_too(spark):
    long, other = "a line that is long enough to compare", "something else that no other text says"
    texts = [f"Title\n\n{long}\nEnd", f"Title\n\n{long}\nEnd", f"Title\n{other}\nEnd", f"Title\n{long}\nNew", "End", "Twice\nTwice", None, "\n"]
    docs = documents(spark, texts)
    left = {row["doc_id"]: (row["text"], row["n_removed"]) for row in remove_repeated_lines(docs).collect()}
    assert left == {0: (texts[0], 0), 1: ("", 3), 2: (texts[2], 0), 3: ("Title\nNew", 1), 4: ("", 1), 5: (texts[5], 0), 6: (None, 0), 7: ("\n", 0)}
    assert {row["doc_id"] for row in drop_repeated_lines(spark, docs.withColumn("n_chars", F.lit(0)), "").collect()} == {0, 2, 3, 5, 6, 7}


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    texts = [None, "", "nothing here at all", f"Before. {item.upper()}! after", f"x {item.replace('brown', 'brawn')} y", item[:30]]
    docs, items = documents(spark, texts), spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = {row["doc_id"]: row for row in find_benchmark_items(docs, items).collect()}
    assert {i: (row["item_id"], row["errors"]) for i, row in found.items()} == {3: (5, 0), 4: (5, 1)}
    assert texts[3][found[3]["first_char"]: found[3]["end_char"]] == item.upper()
    assert {row["doc_id"] for row in remove_contaminated(docs, items).collect()} == {0, 1, 2, 5}


def test_edited_items_are_found_wherever_they_stand():
    chance = random.Random(11)
    letters = "abcdefgh "
    for _ in range(1500):
        item = plain("x" + "".join(chance.choices(letters, k=chance.randint(45, 70))) + "y")
        edited = item
        for _ in range(chance.randint(0, 3)):
            at = chance.choice([0, chance.randrange(len(edited)), len(edited) - 1])
            edited = edited[:at] + chance.choice(["", "z", "z" + edited[at]]) + edited[at + 1:]
        before, after = ("".join(chance.choices(letters, k=chance.choice([0, 0, 1, 30]))) for _ in range(2))
        text = plain(before + edited + after)
        row = list(range(len(item) + 1))  # edits from the start of the item to any part of the text that ends here
        fewest = row[-1]
        for char in text:
            last, row = row, [0]
            for i, other in enumerate(item, 1):
                row.append(min(last[i] + 1, row[-1] + 1, last[i - 1] + (char != other)))
            fewest = min(fewest, row[-1])
        found = ItemIndex([(1, item)], 0.05, 40).find(text)
        assert bool(found) == (fewest <= int(0.05 * len(item))), (item, text)


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Who wrote Faust?", "So: who wrote  Faust? Goethe", "who wrote fausto", "xwho wrote faust", "who wrote fast", "xwho wrote faust, who wrote Faust"]
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "?!")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(0, 1, 0, 0, 15), (1, 1, 0, 4, 20), (5, 1, 0, 18, 33)]


def test_strict_personal_data_equals_the_plain_patterns():
    chance = random.Random(5)
    parts = ["a", "b.", "@", "x@y.zz", "_", "1", "23", "255", ".", "+", "+1", " ", "-", "(942) 555-3625", "4111 1111 1111 1111", "é", "٣", "001"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 12)))
        mails = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        phones = [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [span for span in base_spans(text) if span[1] != 2] == sorted(mails + addresses + phones)


def test_weak_candidates_need_no_hint_elsewhere():
    # People and addresses made up for the test.
    chance = random.Random(6)
    parts = ["john", " at ", "gmail", ".com", " dot ", "com", "(at)", " [at] ", "[dot]", "Dr", "Dr.", "Mr ", "Mrs. ", "Prof", " ", "Anna", " Smith", "942-55-3625", "x"]
    texts = ["write to john at gmail.com", "Dr Anna Smith said", *("".join(chance.choices(parts, k=chance.randint(1, 9))) for _ in range(20_000))]
    for text in texts:
        for kind in (5, 7):
            every = [(m.start(), m.end()) for m in _CANDIDATES[kind][1].finditer(text)]
            assert [(start, end) for start, found, end, _ in candidate_spans(text, []) if found == kind] == every
    assert [span[:3] for text in texts[:2] for span in candidate_spans(text, [])] == [(9, 5, 26), (0, 7, 13)]


def test_personal_data_is_written_and_masked(spark):
    docs = documents(spark, [None, "", "Mail x@y.de or card 4111 1111 1111 1111."])
    assert [row[0] for row in find_personal_data(docs).orderBy("doc_id").select(written(F.col("spans"))).collect()] == ["", "", "email:5:11,card:20:39"]
    assert [row["text"] for row in mask_personal_data(docs).orderBy("doc_id").collect()] == [None, "", "Mail <email> or card <card>."]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    texts = [None, "from 10.0.0.1", "a@b.de, c@d.de, e@f.de from 10.0.0.1 and 10.0.0.2, card 4111 1111 1111 1111", "call +49 30 12345678 or a@b.de"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) for row in rows] == [(0, 0, 0, 0), (0, 1, 0, 0), (3, 2, 1, 0), (1, 0, 0, 1)]


def test_languages_of_held_out_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 !", "de")], docs.schema)
    rows = identify_documents(docs.union(odd)).collect()
    held = [row for row in rows if row["held_out"] and row["doc_id"] >= 0]
    assert sum(row["lang"] == row["lang_pred"] for row in held) >= 0.95 * len(held) > 0
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {-1, -2, -3}


def test_copies_of_one_text_leave_room_for_other_languages(spark):
    rows = [("en", "the same words again and again")] * 300 + [("de", f"ein anderer Satz {'x' * i}") for i in range(10)]
    assert train_languages(spark.createDataFrame(rows, "lang string, text string"), sample_rows=20).languages == ["de", "en"]


def test_documents_stay_where_no_language_is_known(spark):
    docs = documents(spark, [None, "", "12 !", "plain words", "é"]).withColumn("lang", F.lit(None).cast("string"))
    assert {row["doc_id"] for row in keep_known_languages(spark, docs, "").collect()} == {3, 4}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    for made in (near_duplicate_classes(docs), remove_repeated_passages(docs), remove_repeated_lines(docs), find_personal_data(docs),
                 identify_documents(docs.withColumn("lang", F.lit("en"))), encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))):
        assert made.count() == 0
