"""Prepare documents for training a language model: five stages, each a written table.

Every stage takes ``(spark, docs, folder)``, works on all that its predecessor kept, and returns
the columns of ``documents``; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketindex.llm.benchmark_items import remove_contaminated
from basketindex.llm.byte_pairs import encode
from basketindex.llm.language_id import UNDETERMINED, held_out, identify_documents
from basketindex.llm.near_lines import remove_repeated_lines
from basketindex.llm.ngram_join import keep_one_per_class
from basketindex.llm.queries import byte_pair_file
from basketindex.llm.storage import saved

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters, null ones included, and those that fit no language with some confidence.

    If no document to train on has a language, there is no model, and only those that are null or have no letters are rejected.
    """
    if docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return identify_documents(docs).filter(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each longer line only where it comes first; a document with nothing but blank lines left goes."""
    left = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``."""
    return encode(docs, byte_pair_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
