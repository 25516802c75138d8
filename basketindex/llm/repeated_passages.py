"""Long passages that occur more than once, found by compacting a de Bruijn graph of words.

Every window of ``window_words`` consecutive words is an edge of the graph. A window
belongs to the block of the smallest n-gram inside it, so equal windows always meet in
one block, and neighbouring windows mostly share theirs and travel as one run. Blocks
return the stretches of repeated edges as paths. Paths that always follow one another
are then compacted by Spark joins into passages, and the coordinates of their sources
give the exact spans of words to report or remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketindex.llm import words as w
from basketindex.llm.components import connected_components
from basketindex.llm.storage import saved

ANCHOR_WORDS = 12
BLOCK_BYTES = 4_000_000


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 35) -> DataFrame:
    """Spans of words covered by windows that also start anywhere else, in the same or another document.

    Returns ``id_col, first_word, end_word`` (exclusive), ``passage``: one row per stretch of a
    compacted passage in a document. Stretches of different passages may overlap. Null
    and short texts have none. Rows that repeat an id count as more copies of their text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = texts.mapInArrow(_runs(window_words, 1 + size // BLOCK_BYTES),
                            "block int, windows binary, ids binary, starts binary, counts binary, state binary")
    paths = saved(runs.groupBy("block").applyInArrow(_repeated_paths, "id long, start int, n int, path long").distinct())

    # Two paths become one where neither is ever followed or preceded by anything else.
    after = paths.selectExpr("id", "start", "path next")
    steps = paths.withColumn("start", F.expr("start + n")).join(after, ["id", "start"], "left").select("path", "next")
    before = steps.filter("next is not null").groupBy("next").agg(F.min("path").alias("path"), F.max("path").alias("other"))
    chain = (steps.groupBy("path").agg(F.min("next").alias("next"), F.max("next").alias("far"),
                                       F.count_if(F.col("next").isNull()).alias("ends"))
             .filter("next = far and ends = 0 and next != path").select("path", "next")
             .join(before.filter("path = other").select("path", "next"), ["path", "next"]))
    passages = connected_components(chain).toDF("path", "passage")
    located = paths.join(passages, "path", "left").withColumn("passage", F.coalesce("passage", "path"))
    order = Window.partitionBy("id").orderBy("start")
    fresh = (F.lag(F.col("start") + F.col("n")).over(order) != F.col("start")) | (F.lag("passage").over(order) != F.col("passage"))
    return (located.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("fresh").over(order)).groupBy("id", "stretch")
            .agg(F.min("start").alias("first_word"), (F.max(F.col("start") + F.col("n")) + window_words - 1).alias("end_word"),
                 F.first("passage").alias("passage"))
            .select(F.col("id").alias(id_col), "first_word", "end_word", "passage"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 35) -> DataFrame:
    """Remove every word that a repeated window covers, all occurrences included.

    Returns per input row the id, ``n_words``, ``n_removed`` and the text of the words that stay,
    joined by one space (empty if none do or the text is null).
    """
    spans = (repeated_spans(docs, id_col, text_col, window_words).groupBy(F.col(id_col).alias("id"))
             .agg(F.collect_list("first_word").alias("starts"), F.collect_list("end_word").alias("ends")))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(spans, "id", "left")
            .select("id", "text", "starts", "ends").mapInArrow(_without_spans, "id long, n_words long, n_removed long, text string")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def _runs(size: int, blocks: int):
    """Runs of neighbouring windows with the same smallest n-gram, packed by block.

    state 0: to be compared; 1: known to repeat, and stands for its copies in this
    task's chunk; 2: such a copy, which needs no comparison and goes to any block.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-1 << 63).to_numpy(zero_copy_only=False)
            for row0, data, offsets in w.text_chunks(batch.column(1)):
                words = w.find_words(data, offsets)
                n = len(words.row)
                last = np.cumsum(np.bincount(words.row, minlength=words.rows))
                at = np.flatnonzero(np.arange(n) + size <= last[words.row])
                if not len(at):
                    continue
                every = np.arange(n)
                anchor = _lowest(w.sequence_hashes(words.hash, every, np.minimum(every + ANCHOR_WORDS, n)),
                                 size - ANCHOR_WORDS + 1)[at]
                windows = w.sequence_hashes(words.hash, at, at + size)
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
                start = np.flatnonzero(new)
                count = np.diff(start, append=len(at))
                content = w.sequence_hashes(words.hash, at[start], at[start] + count + size - 1)
                _, first, inverse, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                state = np.where(copies[inverse] > 1, 2, 0).astype(np.uint8)
                state[first[copies > 1]] = 1
                # The smallest hashes are all close to 0, so they are mixed again to fill the blocks evenly.
                block = ((w.mixed(anchor[start]) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
                spread = state == 2
                block[spread] = (np.flatnonzero(spread) + row0) % blocks
                order = np.argsort(block, kind="stable")
                cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
                row = words.row[at[start]]
                place = at[start] - (last - np.bincount(words.row, minlength=words.rows))[row]
                # Copies only need their first and last window, which name the path.
                sent = np.where(spread, 2, count)
                ends = np.cumsum(sent[order])
                shift = np.arange(ends[-1]) - np.repeat(ends - sent[order], sent[order])
                shift = np.where(np.repeat(spread[order], sent[order]), shift * np.repeat(count[order] - 1, sent[order]), shift)
                moved = windows[np.repeat(start[order], sent[order]) + shift]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(block[order][cuts[:-1]]),
                    "windows": w.packed(moved, np.concatenate(([0], ends))[cuts]),
                    "ids": w.packed(ids[row0 + row][order], cuts), "starts": w.packed(place[order].astype(np.int32), cuts),
                    "counts": w.packed(count[order].astype(np.int32), cuts), "state": w.packed(state[order], cuts)})
    return runs


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of each ``size`` neighbours from a position on (cut off at the end)."""
    low, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        low[:-step] = np.minimum(low[:-step], low[step:])
        width += step
    return low


def _repeated_paths(block: pa.Table) -> pa.Table:
    """Stretches of repeated windows in each run; a path is named by its first and last window and its length."""
    windows, ids = w.unpacked(block["windows"], np.uint64), w.unpacked(block["ids"], np.int64)
    starts, counts = w.unpacked(block["starts"], np.int32), w.unpacked(block["counts"], np.int32)
    state = w.unpacked(block["state"], np.uint8)
    sent = np.where(state == 2, 2, counts)
    run = np.repeat(np.arange(len(ids)), sent)
    first = np.cumsum(sent) - sent
    compared = np.flatnonzero(state[run] < 2)
    order = compared[np.argsort(windows[compared], kind="stable")]
    value = windows[order]
    again = state[run[order]] == 1
    same = value[1:] == value[:-1]
    again[1:] |= same
    again[:-1] |= same
    repeated = np.zeros(len(windows), bool)
    repeated[order] = again
    repeated[state[run] > 0] = False
    # Runs known to repeat are whole paths; the others give one path per stretch.
    whole = np.flatnonzero(state > 0)
    edge = np.flatnonzero(repeated)
    begins = edge[(edge == 0) | ~repeated[edge - 1] | (run[edge] != run[edge - 1])]
    after = np.minimum(edge + 1, len(windows) - 1)
    stops = edge[(after == edge) | ~repeated[after] | (run[edge] != run[after])]
    of = np.concatenate((run[begins], whole))
    head = np.concatenate((windows[begins], windows[first[whole]]))
    tail = np.concatenate((windows[stops], windows[first[whole] + sent[whole] - 1]))
    n = np.concatenate((stops - begins + 1, counts[whole])).astype(np.int32)
    offset = np.concatenate((begins - first[run[begins]], np.zeros(len(whole), np.int64)))
    path = w.mixed(head ^ (tail * np.uint64(3)) ^ n.astype(np.uint64)).view(np.int64)
    return pa.table({"id": ids[of], "start": (starts[of] + offset).astype(np.int32), "n": n, "path": path})


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words inside the spans; ``bytes.split`` knows exactly the separators that delimit words here."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            total, removed, kept = [], [], []
            for text, starts, ends in zip(part.column(1).cast(pa.large_binary()), part.column(2), part.column(3), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                stop = len(words)
                for first, end in sorted(zip(starts.as_py() or (), ends.as_py() or (), strict=True), reverse=True):
                    del words[first: max(first, min(end, stop))]
                    stop = first
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])
