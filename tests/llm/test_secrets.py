"""Secrets in texts: candidates against a plain search, judged findings, odd rows. All keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from basketindex.llm.secrets import ALONE, BLOCK_CHARS, GIVEN, OPENING, candidates, find_secrets, found_at, learn_language, review_findings, train

SCHEMA = "doc_id long, text string, id string, path string, value string, row string"
SPANS = "doc_id long, start int, end int, is_secret boolean"


def documents(spark, texts):
    """A table of texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "x", "src/app.py", None, "y") for i, text in enumerate(texts)], SCHEMA)


def key(seed: int, size: int = 40) -> str:
    return "".join(random.Random(seed).choices("0123456789abcdef", k=size))


def test_secrets_are_told_from_checksums(spark):
    docs = documents(spark, [f'token = "{key(i)}" and' if i % 2 else f"the sha1 checksum is {key(i)} for" for i in range(60)] + [None, ""])
    findings = candidates(docs).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    found = find_secrets(docs, train(findings.filter("doc_id < 40"), learn_language(docs))).collect()
    assert {row["doc_id"] for row in found} == set(range(1, 60, 2))
    assert all(row["value"] == key(row["doc_id"]) for row in found)


def test_quoted_bare_and_short_values_are_candidates(spark):
    texts = [f"api_key={key(1)}\n", "PASSWD: 'Harbor#7'", "run --auth_token ambersaddlegarnet now", "https://ann:s3cretpw@db.example/x", f"\U0001f511 {key(2)}", "plain words only, 12:30"]
    rows = candidates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["value"]) for row in rows] == [(0, key(1)), (1, "Harbor#7"), (2, "ambersaddlegarnet"), (3, "s3cretpw"), (4, key(2))]


def test_candidates_equal_a_plain_search(spark):
    chance = random.Random(3)
    bits = ["token", "=", ": ", '"', "'", " ", "\n", "--flag ", "é漢", "\U0001f511", "\x01", "https://", "a:", "@", key(5), "Pass-word9", "/etc/app/key.pem", "=="]
    texts = [None, "", *("".join(chance.choices(bits, k=chance.randint(1, 60))) for _ in range(300))]
    pattern = re.compile(f"(?:{OPENING})({GIVEN})|({ALONE})")
    expected = {(i, *m.span(m.lastindex), m[m.lastindex]) for i, text in enumerate(texts) for m in pattern.finditer((text or "").replace("\x01", " "))}
    rows = candidates(documents(spark, texts)).collect()
    assert len(rows) == len(expected) > 300
    assert {(row["doc_id"], row["start"], row["end"], row["value"]) for row in rows} == expected


def test_time_grows_with_the_text(spark):
    def seconds(count: int) -> float:
        docs = documents(spark, ["\n".join(f"hash: {key(i)}" for i in range(count))])
        started = time.monotonic()
        assert candidates(docs).agg(F.count("*"), F.max("end"), F.max("before")).first()[0] == count
        return time.monotonic() - started
    seconds(1000)
    assert seconds(32_000) < 8 * seconds(8000) + 2


def test_findings_are_read_across_blocks(spark):
    text = "漢" * (BLOCK_CHARS - 3) + "\U0001f511" + key(1) + "." * BLOCK_CHARS + key(2, 9000) + "end"
    second = 2 * BLOCK_CHARS + 38
    spans = [(0, BLOCK_CHARS - 2, BLOCK_CHARS + 38, True), (0, second, second + 9000, False), (0, second, second + 9000, False), (0, 0, 5, True),
             (0, 5, 5, True), (0, -2, 3, True), (0, second, 99_999, True), (0, 99_990, 99_999, True), (1, 0, 3, True), (7, 0, 3, False)]
    rows = {(row["doc_id"], row["start"], row["end"]): row for row in found_at(spark.createDataFrame(spans, SPANS), documents(spark, [text, None])).collect()}
    assert len(rows) == len(set(spans))
    for (doc, start, end), row in rows.items():
        readable = doc == 0 and 0 <= start < end <= len(text)
        assert row["value"] == (text[start:end] if readable else None)
        if readable:
            assert (row["before"], row["after"]) == (text[max(0, start - 40):start], text[end:end + 12])


@pytest.fixture(scope="module")
def judged(spark):
    texts = [f"auth_token: {key(i)}\nchecksum: {key(i + 500)}\n" for i in range(60)]
    spans = [(i, text.index(k), text.index(k) + 40, k == key(i)) for i, text in enumerate(texts) for k in (key(i), key(i + 500))]
    return texts, spans


def test_review_ignores_judgements_of_the_same_text(spark, judged):
    texts, spans = judged
    docs = documents(spark, texts)

    def scores(spans):
        return {(row["doc_id"], row["start"]): row for row in review_findings(spark.createDataFrame(spans, SPANS), docs).collect()}
    before = scores([*spans, (3, 9_000, 9_010, True)])
    assert before.pop((3, 9_000))["score"] is None
    assert all(row["removed"] != row["is_secret"] for row in before.values())
    turned = scores([(doc, start, end, secret != (doc == 3)) for doc, start, end, secret in spans])
    for place in before:
        if place[0] == 3:
            assert turned[place]["score"] == before[place]["score"] and turned[place]["is_secret"] != before[place]["is_secret"]


def test_nothing_is_removed_without_both_kinds_of_judgement(spark, judged):
    texts, spans = judged
    docs = documents(spark, texts)
    alike = review_findings(spark.createDataFrame([(*span[:3], False) for span in spans], SPANS), docs).collect()
    assert len(alike) == len(spans) and not any(row["removed"] for row in alike)
    assert review_findings(spark.createDataFrame([], SPANS), docs.limit(0)).collect() == []
    assert find_secrets(docs.limit(0), None).collect() == []
