"""Secrets such as keys and passwords in texts, with a random forest that removes false positives.

Values given to a name and long strings that mix letters and digits are candidates. Digests, identifiers,
placeholders and paths look alike, so a forest trained from judged findings rates each by its length, the
transitions between its characters, how much of it is dictionary words, the path of its text, and the words beside it.
The dictionary and the transitions are learnt from texts, the weight of neighbouring words and folders from judgements.
Everything is built-in column functions and Spark's own forest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketindex.llm.storage import saved

BEFORE, AFTER = 40, 12
#: What a value can follow: the user in an address, a name with ``:`` or ``=``, or a flag.
OPENING = r"""://[^\s:/@"']{0,40}:|(?<=[^\s:/])["']?[ \t]{0,3}[:=](?!//)[ \t]{0,3}["']?|(?<!\S)--?[^\s=:"']{2,40}[ \t]+["']?"""
GIVEN = r"""(?!https?://)[^\s"'`,;\\&@]{6,}"""
#: A string that stands alone needs 16 characters, a letter and a digit.
ALONE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}={0,2}"
MARK = "\x01"
BLOCK_CHARS = 4096
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DICTIONARY_WORDS = 50_000
TRAINING_FINDINGS = 50_000
#: A word's weight starts from the general share of secrets, as if seen in this many findings.
PRIOR_FINDINGS = 10

#: SQL for the features that need only a finding's columns ``value``, ``before`` and ``after``.
FEATURES = {
    "length": "length(value)",
    "kind_changes": "regexp_count(value, '[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])') / length(value)",
    "digit_share": "regexp_count(value, '[0-9]') / length(value)",
    "sign_share": "regexp_count(value, '[^0-9A-Za-z]') / length(value)",
    "variety": "size(array_distinct(split(value, ''))) / length(value)",
    "hex_only": "cast(value rlike '^[0-9a-fA-F-]+$' as int)",
    "slashes": "regexp_count(value, '/')",
    "assigned": "cast(before rlike '[:=] *[\"\\']?$' as int)",
    "quoted": "cast(before rlike '[\"\\']$' and after rlike '^[\"\\']' as int)",
}
LEARNT = ["transitions", "dictionary_share", "near", "nearest", "path", "worst_folder"]


class Language(NamedTuple):
    """A dictionary (column ``word``) and the log probability of each letter after another, as an SQL array."""

    words: DataFrame
    transitions: str


class SecretModel(NamedTuple):
    forest: RandomForestClassificationModel
    #: ``kind`` (value, near or path), ``word`` and ``weight``.
    words: DataFrame
    transitions: str


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every value given to a name (6 characters or more) and every long string of letters and digits.

    Returns the id, ``start`` and ``end`` (code points, end exclusive), ``value``, the characters ``before`` and ``after`` it
    back to the last candidate and up to the next, and the ``path``. Null and empty texts have none. Each text is searched once.
    """
    path = F.col(path_col) if path_col else F.lit(None)
    marked = F.regexp_replace(F.translate(text_col, MARK, " "), f"({OPENING})({GIVEN})|({ALONE})", f"$1{MARK}$2$3{MARK}")
    pieces = docs.select(F.col(id_col).alias("id"), path.cast("string").alias("path"), F.monotonically_increasing_id().alias("row"),
                         F.split(marked, MARK).alias("pieces")).filter(F.size("pieces") > 1)
    found = pieces.select("id", "path", "row", F.expr(f"""inline(if(size(pieces) > 1, transform(sequence(1, size(pieces) - 1, 2), k -> struct(
        k, length(pieces[k - 1]) as gap, pieces[k] as value, right(pieces[k - 1], {BEFORE}) as before, left(pieces[k + 1], {AFTER}) as after)), array()))"""))
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    return (found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .select(F.col("id").alias(id_col), "start", "end", "value", "before", "after", "path"))


def found_at(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct ``spans`` (``doc_id, start, end, is_secret``) with what :func:`candidates` returns for its own.

    ``texts`` has ``doc_id, text, path``. A span without a text, empty or not inside its text has a null ``value``. Texts are cut in
    blocks, and a span meets only those it touches, so that one text with very many spans isn't copied for each.
    """
    spans = spans.groupBy("doc_id", "start", "end").agg(F.bool_or("is_secret").alias("is_secret"))
    blocks = (texts.select("doc_id", "path", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))).alias("block", "part"))
              .dropDuplicates(["doc_id", "block"]))
    inside = (F.col("start") >= 0) & (F.col("end") > F.col("start"))
    first = F.greatest(F.col("start") - BEFORE, F.lit(0))
    touched = spans.filter(inside).withColumn("block", F.explode(F.sequence(
        F.floor(first / BLOCK_CHARS).cast("int"), F.floor((F.col("end") + (AFTER - 1)) / BLOCK_CHARS).cast("int"))))
    around = (touched.join(blocks, ["doc_id", "block"]).groupBy("doc_id", "start", "end")
              .agg(F.array_sort(F.collect_list(F.struct("block", "part"))).alias("parts"), F.first("path").alias("path"))
              .withColumn("near", F.array_join("parts.part", "")).withColumn("at", F.expr(f"start - parts[0].block * {BLOCK_CHARS}"))
              .withColumn("value", F.expr("substring(near, at + 1, end - start)"))
              .filter((F.length("value") == F.col("end") - F.col("start")) & (F.expr("parts[0].block") * BLOCK_CHARS <= F.col("start")))
              .select("doc_id", "start", "end", "value", F.expr(f"substring(near, greatest(1, at - {BEFORE - 1}), least(at, {BEFORE}))").alias("before"),
                      F.expr(f"substring(near, at + end - start + 1, {AFTER})").alias("after"), "path"))
    return spans.join(around, ["doc_id", "start", "end"], "left")


def learn_language(texts: DataFrame, text_col: str = "text", min_texts: int = 3) -> Language:
    """The most frequent words of at least ``min_texts`` texts, up to ``DICTIONARY_WORDS``, and their letter transitions."""
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit("(?<![a-z0-9])[a-z]{3,20}(?![a-z0-9])"), F.lit(0))))
    words = saved(texts.select(word.alias("word")).groupBy("word").count().filter(F.col("count") >= min_texts)
                  .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).select("word"))
    pairs = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair")).groupBy("pair").count()
    counts = {row["pair"]: row["count"] for row in pairs.collect()}  # at most 26 * 26
    after = {a: sum(counts.get(a + b, 0) for b in LETTERS) for a in LETTERS}
    # Position 0 stands for any other character.
    chances = [math.log((counts.get(a + b, 0) + 0.5) / (after[a] + 13)) if a != " " and b != " " else math.log(1 / 27)
               for a in " " + LETTERS for b in " " + LETTERS]
    return Language(words, f"array({', '.join(f'{x:.4f}D' for x in chances)})")


def _parts(text: str) -> str:
    """SQL for the lower-case words of a name, which may be written in camel case; Chinese names are one word."""
    return f"transform(regexp_extract_all({text}, '[A-Z]?[a-z]+|[A-Z]+|[^\\\\x00-\\\\x7F]+', 0), w -> lower(w))"


#: The words beside a finding, of each kind that has learnt weights.
BESIDE = {"near": _parts("regexp_extract(before, '([^\\\\s\"\\':=]+)[\\\\s\"\\':=]*$', 1)"), "path": _parts("coalesce(path, '')")}


def _weights(findings: DataFrame) -> DataFrame:
    """How much more often than others the findings beside a word are secrets."""
    share = findings.agg(F.avg(F.col("is_secret").cast("double"))).first()[0]
    beside = findings.select("is_secret", F.explode(F.expr(
        "concat(" + ", ".join(f"transform(array_distinct({words}), w -> struct('{kind}' as kind, w as word))" for kind, words in BESIDE.items()) + ")")).alias("w"))
    secrets, count = F.sum(F.col("is_secret").cast("double")), F.count("*")
    return (beside.groupBy("w.kind", "w.word").agg(((secrets + PRIOR_FINDINGS * share) / (count + PRIOR_FINDINGS) - share).alias("weight"), count.alias("n"))
            .filter("n >= 3").select("kind", "word", "weight"))


def _with_features(findings: DataFrame, words: DataFrame, transitions: str, key: list[str]) -> DataFrame:
    """One row per ``key`` with all columns of ``findings`` and ``_features``."""
    chance = f"""aggregate(split(lower(value), ''), struct(0 as last, 0D as total), (a, c) -> struct(locate(c, '{LETTERS}') as last,
        a.total + {transitions}[a.last * 27 + locate(c, '{LETTERS}')] as total), a -> a.total / length(value))"""
    kinds = {"value": _parts("value")} | BESIDE
    listed = "concat(" + ", ".join(f"transform({sql}, w -> struct('{kind}' as kind, w as word))" for kind, sql in kinds.items()) + ")"
    numbers = [F.coalesce(F.expr(sql).cast("double"), F.lit(0.0)).alias(name) for name, sql in (FEATURES | {"transitions": chance}).items()]
    spread = (findings.select(F.struct(*findings.columns).alias("finding"), F.struct(*numbers).alias("numbers"), F.explode_outer(F.expr(listed)).alias("w"))
              .select("finding", "numbers", F.col("w.kind").alias("kind"), F.col("w.word").alias("word")))

    def of(kind: str) -> F.Column:
        return F.when(F.col("kind") == kind, F.col("weight"))
    learnt = [F.sum(F.when(of("value").isNotNull(), F.length("word"))).alias("dictionary_share"), F.avg(of("near")).alias("near"),
              F.max_by(of("near"), F.abs(of("near"))).alias("nearest"), F.avg(of("path")).alias("path"), F.min(of("path")).alias("worst_folder")]
    rated = (spread.join(F.broadcast(words), ["kind", "word"], "left").groupBy(*[F.col("finding")[k].alias(f"key_{i}") for i, k in enumerate(key)])
             .agg(F.first("finding").alias("finding"), F.first("numbers").alias("numbers"), *learnt)
             .withColumn("dictionary_share", F.col("dictionary_share") / F.length("finding.value")))
    flat = rated.select("finding", "numbers.*", *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in LEARNT if name != "transitions"])
    return (VectorAssembler(inputCols=[*FEATURES, *LEARNT], outputCol="_features").transform(flat)
            .select(*[F.col("finding")[c].alias(c) for c in findings.columns], "_features"))


def train(findings: DataFrame, language: Language, id_col: str = "doc_id", trees: int = 30, depth: int = 8) -> SecretModel | None:
    """Fit the forest on findings with a boolean ``is_secret``, or on ``TRAINING_FINDINGS`` of them; None unless both kinds occur.

    Findings that nobody judged (null) are left out.
    """
    key = [id_col, "start", "end"]
    judged = saved(findings.filter("is_secret is not null and length(value) > 0").orderBy(F.xxhash64(*key), *key).limit(TRAINING_FINDINGS))
    if judged.select("is_secret").distinct().count() < 2:
        return None
    words = saved(_weights(judged).union(language.words.select(F.lit("value"), "word", F.lit(1.0))))
    # Training passes over the findings once per level of the trees.
    rows = saved(_with_features(judged, words, language.transitions, key).select("_features", F.col("is_secret").cast("double").alias("label")))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=5).fit(rows)
    return SecretModel(forest, words, language.transitions)


def rate(findings: DataFrame, model: SecretModel, id_col: str = "doc_id") -> DataFrame:
    """Findings with ``score``, the estimated probability that each is a secret; equal places count once."""
    rows = _with_features(findings, model.words, model.transitions, [id_col, "start", "end"])
    return model.forest.transform(rows).select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, model: SecretModel | None, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets: id, ``start``, ``end``, ``value`` and ``score``.

    Null and empty texts have none; repeated rows of one document count once. Without a model all candidates are returned, with a null score.
    """
    found = candidates(docs, id_col, text_col, path_col)
    rated = found.withColumn("score", F.lit(None).cast("double")) if model is None else rate(found, model, id_col).filter(F.col("score") >= threshold)
    return rated.select(id_col, "start", "end", "value", "score")


def review_findings(spans: DataFrame, texts: DataFrame, folds: int = 3, threshold: float = 0.25) -> DataFrame:
    """Rate judged findings by forests that saw no judgement of the same text, to measure what the forest removes.

    Takes the tables of :func:`found_at`. Returns ``doc_id, start, end, is_secret, score, removed``; ``removed`` findings score below
    ``threshold``. Findings that can't be read in their text stay, with a null score. So do those of a fold whose training
    findings are all alike.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(folds))
    found = saved(found_at(spans, texts).withColumn("fold", fold))
    language = learn_language(texts)
    unrated = found.filter("value is null").withColumn("score", F.lit(None).cast("double"))
    for k in range(folds):
        own = found.filter((F.col("fold") == k) & F.col("value").isNotNull())
        model = train(found.filter(F.col("fold") != k), language)
        unrated = unrated.unionByName(own.withColumn("score", F.lit(None).cast("double")) if model is None else rate(own, model))
    return unrated.select("doc_id", "start", "end", "is_secret", "score", F.coalesce(F.col("score") < threshold, F.lit(False)).alias("removed"))
