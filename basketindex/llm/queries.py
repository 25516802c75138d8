"""Named queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketindex.llm.benchmark_items import find_benchmark_items
from basketindex.llm.byte_pairs import decode, encode
from basketindex.llm.chat_format import format_chats, learnt_texts, read_turns
from basketindex.llm.language_id import identify_documents
from basketindex.llm.near_lines import remove_repeated_lines
from basketindex.llm.ngram_join import near_duplicate_classes
from basketindex.llm.packing import pack_documents
from basketindex.llm.personal_data import BASE_KINDS, find_personal_data, written
from basketindex.llm.repeated_passages import remove_repeated_passages
from basketindex.llm.secrets import find_secrets, found_at, learn_language, review_findings, train
from basketindex.llm.source_terms import source_divergence
from basketindex.llm.vector_neighbours import near_duplicate_vectors
from basketindex.llm.word_runs import collapse_runs


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_pair_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_file() -> str:
    """The lower-case word vocabulary in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without the lines that repeat an earlier one, up to small edits."""
    return remove_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "n_removed")


def _of_kind(k: int) -> Callable[[Column], Column]:
    """A condition on one span; a second parameter would receive the span's position."""
    return lambda span: span["kind"] == k


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each strict format it has, and all spans."""
    found = find_personal_data(_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _scanned(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/judged_findings.parquet"), spark.read.parquet(f"{folder}/scanned_texts.parquet")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by a forest trained on the judged findings of the settings and scripts."""
    judged, texts = _scanned(spark, folder)
    return find_secrets(_documents(spark, folder), train(found_at(judged, texts), learn_language(texts)))


def reviewed_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Each judged finding with the forest's score and whether it would remove it, to count false positives and secrets removed."""
    return review_findings(*_scanned(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its tokens, and the digest of the text they decode to."""
    path = byte_pair_file()
    texts = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return decode(encode(texts, path).select("doc_id", "n_tokens", "token_ids"), path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of documents that share most of its word sequences."""
    return near_duplicate_classes(_documents(spark, folder))


def chat_digest(records: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the text under the loss mask, read back from the formatted chat."""
    chats = format_chats(records).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learnt_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links to nearly equal vectors of the same label, and its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left without the passages that occur more than once."""
    return remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, by a model that never saw the held-out ones."""
    return identify_documents(_documents(spark, folder)).select("doc_id", "held_out", "lang_pred", "score")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one with most rounds, and digests of all runs and of the text without them."""
    rounds = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("top", F.array_max(rounds))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
                    (-F.col("top.period")).alias("period"), F.expr("(1000 * top.length) div -top.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def source_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of each language: its distance to the other sources, and the terms that it uses more than its language does."""
    return source_divergence(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training windows, with a checksum of each one's tokens."""
    return pack_documents(_documents(spark, folder), word_file()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
