"""Lines that repeat an earlier line of the corpus, up to a few edits.

If two lines differ by at most ``e`` edits and one is cut into ``e + 1`` segments, one
segment stays whole in the other, near its old place. So every distinct line is indexed
by its segments, and probed with those of its own substrings that could match a segment of
a line of equal or slightly smaller length. Lines that meet and have almost the same letters are
verified by banded edit distance. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm.storage import saved

BROADCAST_ROWS = 1_000_000


def _segment(length: str, k: int, segments: int) -> tuple[str, str]:
    """SQL for the start (from 0) and size of segment ``k`` (from 0) of a line; later segments take the remainder."""
    base, extra = f"({length} div {segments})", f"({length} % {segments})"
    return f"({k} * {base} + greatest(0, {k - segments} + {extra}))", f"({base} + if({k - segments} + {extra} >= 0, 1, 0))"


def segment_keys(max_edits: int, line: str = "line", length: str = "length") -> tuple[list[str], list[str]]:
    """SQL for the index keys of a line, and for its probe keys.

    A probe looks for segment ``k`` of a line that is ``shorter`` characters shorter. With at most ``k`` edits before
    the segment or at most ``max_edits - k`` after it, its place moves by no more than that from the front or the back.
    """
    count = max_edits + 1

    def key(other: str, k: int, move: int) -> str:
        start, size = _segment(other, k, count)
        return f"xxhash64({other}, {k}, substring({line}, {start} + {1 + move}, {size}))"
    index = [key(length, k, 0) for k in range(count)]
    probes = [key(f"({length} - {shorter})", k, move) for shorter in range(count) for k in range(count)
              for move in range(max(-k, shorter - (max_edits - k)), min(k, shorter + max_edits - k) + 1)]
    return index, probes


#: A bit for each character (modulo 64) that a line has an odd number of times. An edit changes at most two.
ODD_CHARACTERS = "aggregate(split(line, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c) & 63))"


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    return (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
            .withColumn("length", F.length("line")).filter(F.col("length") >= min_chars).withColumn("key", F.xxhash64("line")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Every line that equals an earlier one or differs from it by at most ``max_edits`` characters.

    Earlier means a smaller id, or the same id and a smaller line number. Returns ``id_col, line_no`` (from 0). A line counts
    even if the earlier one is itself a repetition, so the first of each kind always stays. Shorter lines than ``min_chars``
    recur by themselves, so they stay in a document that has anything new. They count if all longer lines of their document
    do and each of them equals a line of an earlier document. Blank lines and null texts are left alone.
    """
    lines = _lines(docs, id_col, text_col, min_chars)
    index, probes = segment_keys(max_edits)
    distinct = (lines.select("key", F.expr(f"array({', '.join([*index, *probes, ODD_CHARACTERS, 'cast(length as long)'])})").alias("keys"))
                .groupBy("key").agg(F.first("keys").alias("keys")))
    listed = distinct.select(F.explode(F.slice("keys", 1, len(index))).alias("segment"), F.col("key").alias("a"),
                             F.element_at("keys", -2).alias("a_odd"), F.element_at("keys", -1).alias("a_length"))
    probing = distinct.select(F.explode(F.slice("keys", len(index) + 1, len(probes))).alias("segment"), F.col("key").alias("b"),
                              F.element_at("keys", -2).alias("b_odd"), F.element_at("keys", -1).alias("b_length"))
    # Lines of equal length find each other from both sides, so one of them is enough.
    met = listed.join(probing, "segment").filter(f"(a < b or a_length < b_length) and a != b and bit_count(a_odd ^ b_odd) <= {2 * max_edits}")
    pairs = saved(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    texts = saved(lines.join(_small(wanted), "key", "left_semi").groupBy("key")
                  .agg(F.first("line").alias("line"), F.min(F.struct("id", "line_no")).alias("at")))
    near = (pairs.join(texts.toDF("a", "a_line", "a_at"), "a").join(texts.toDF("b", "b_line", "b_at"), "b")
            .filter(F.levenshtein("a_line", "b_line", max_edits) >= 0)
            .select(F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b")).alias("key")).distinct())
    first = lines.groupBy("key").agg(F.min(F.struct("id", "line_no")).alias("at"), F.count("*").alias("copies")).filter("copies > 1").select("key", "at")
    dropped = saved(first.join(near.withColumn("near", F.lit(True)), "key", "full"))
    longer = saved(lines.select("id", "line_no", "key").join(_small(dropped), "key")
                   .filter(F.col("near") | (F.struct("id", "line_no") != F.col("at"))).select("id", "line_no"))
    return longer.union(_short_lines_of_copies(docs, id_col, text_col, min_chars, longer)).withColumnRenamed("id", id_col)


def _short_lines_of_copies(docs: DataFrame, id_col: str, text_col: str, min_chars: int, repeated: DataFrame) -> DataFrame:
    """The short lines of documents whose longer lines are all ``repeated`` and whose short ones all stand in earlier documents."""
    lines = F.split(text_col, "\n")
    short = F.transform(lines, lambda line, i: F.when((F.length(line) < min_chars) & line.rlike(r"\S"), F.struct(i.alias("line_no"), F.xxhash64(line).alias("key"))))
    listed = saved(docs.select(F.col(id_col).alias("id"), F.size(F.filter(lines, lambda line: F.length(line) >= min_chars)).alias("longer"),
                               F.array_compact(short).alias("short")).filter(F.size("short") > 0))
    first = saved(listed.select("id", F.explode("short.key").alias("key")).groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .filter("first < last").select("key", "first"))
    left = (listed.join(repeated.groupBy("id").agg(F.count("*").alias("gone")), "id", "left")
            .filter(F.col("longer") == F.coalesce("gone", F.lit(0))).select("id", F.inline("short")))
    return (left.join(_small(first), "key", "left").groupBy("id")
            .agg(F.collect_list("line_no").alias("line_no"), F.bool_and(F.coalesce(F.col("first") < F.col("id"), F.lit(False))).alias("copied"))
            .filter("copied").select("id", F.explode("line_no").alias("line_no")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines, with all their columns and ``n_removed``; a text may end up empty."""
    gone = (repeated_lines(docs, id_col, text_col, **options).groupBy(F.col(id_col).alias("id")).agg(F.collect_set("line_no").alias("gone")))
    columns = [c for c in docs.columns if c != "n_removed"]
    kept = F.filter(F.split(F.col("row")[text_col], "\n"), lambda line, i: ~F.array_contains("gone", i))
    left = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    return (docs.select(F.col(id_col).alias("id"), F.struct(*columns).alias("row")).join(gone, "id", "left")
            .select(*[left.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns], F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")))


def _small(table: DataFrame) -> DataFrame:
    """Ask for a broadcast if the written table is small enough for any executor; Spark joins a larger one by shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
