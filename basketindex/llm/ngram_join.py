"""Near-duplicate documents: a Jaccard join on word n-grams as a blocked sparse matrix product.

Documents are rows and n-grams columns of a sparse incidence matrix. Its product
with its transpose holds the overlap of every two documents. Only a part of it is
needed: if two sets reach the similarity, they share one of the rarest n-grams of
each, so a document enters only the columns of its rarest n-grams. A few more columns
than that needs make sure that such sets meet in a tenth of their size. The matrix is cut
into blocks of columns that Spark spreads over the tasks; the overlaps that they count are
added up, and what stays below the bound for its size is discarded. The overlaps
of the others are then counted over their whole sets.

How rare an n-gram is comes from counts over all documents in a table of fixed size.
Any order gives the same links; a good one keeps the columns short. Documents with
equal sets count as one throughout, and within a column everything is first compared
with one member only, the one with the fewest n-grams of its own before that column.
What that leaves in different components is compared in full, so a large group of near
copies never becomes all of its pairs, and no link is lost. The first column that two
sets share bounds their overlap: all they share lies at or after its place in both.
That keeps texts that are only half alike apart without fetching their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm import words as w
from basketindex.llm.components import connected_components
from basketindex.llm.storage import saved

COUNTERS = 1 << 20
SLICE = 1 << 14
#: One in so many n-grams of a set is an extra column.
EXTRA = 10
BLOCK_ENTRIES = 1_500_000


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links. A-Z count as a-z. A text with fewer
    words than ``shingle_words`` is one n-gram; an empty or null text has none, links
    with nothing and is its own component. Other columns are ignored; ids are integers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profile = saved(texts.mapInArrow(_profile(shingle_words), "id long, n long, set_key long, slice int, counts binary"))
    rare, total = _rarity(profile.filter("slice is not null"))
    profile = profile.filter("slice is null").select("id", "n", "set_key")
    blocks = 1 + total * (100 - percent + 100 // EXTRA) // 100 // BLOCK_ENTRIES
    shared = saved(
        texts.select("text").mapInArrow(_incidence(shingle_words, percent, blocks, rare),
                                        "block int, grams binary, members binary, places binary, sets binary, sizes binary")
        .groupBy("block").applyInArrow(_shared_columns, "column long, set_key long, n long, place long, overlap long"))
    # A partner has at least this share of the set's size, and so many extra columns.
    able = shared.groupBy("set_key", "n").agg(F.sum("overlap").alias("met")).filter(f"met > {percent} * n div {100 * EXTRA}")
    columns = saved(shared.filter(f"100 * (n - place) >= {percent} * n").join(able.select("set_key"), "set_key", "left_semi")
                    .groupBy("column", "set_key", "n").agg(F.min("place").alias("place")))

    members = columns.select("set_key").distinct()
    one_each = profile.join(members, "set_key").groupBy("set_key").agg(F.min("id").alias("id"))
    sets = saved(texts.join(one_each, "id").select("set_key", "text").mapInArrow(_sets(shingle_words), "set_key long, grams binary"))
    # What two sets can share at most, from their first common column on, against what they need.
    close = f"{100 + percent} * least(a_n - a_place, b_n - b_place) >= {percent} * (a_n + b_n)"
    leads = columns.groupBy("column").agg(F.min(F.struct("place", "set_key", "n")).alias("lead"))
    pairs = (columns.join(leads, "column").filter("set_key != lead.set_key")
             .selectExpr("lead.set_key a", "set_key b", "lead.n a_n", "n b_n", "lead.place a_place", "place b_place").filter(close))
    links = saved(_linked(pairs, sets, percent))
    roots = connected_components(links)

    # Columns whose members are still in several components: compare those that differ.
    placed = saved(columns.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                   .select("column", "set_key", "n", "place", F.coalesce("root", "set_key").alias("root")))
    split = placed.groupBy("column").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("m"))
    open_columns = placed.join(split.filter("low != high and m > 2"), "column").select("column", "set_key", "n", "place", "root")
    left, right = (open_columns.toDF("column", *(f"{side}{x}" for x in ("", "_n", "_place", "_root"))) for side in "ab")
    # The smaller set of a pair has the column among its very first.
    rest = (left.filter(f"{100 + percent} * (a_n - a_place) >= {2 * percent} * a_n").join(right, "column")
            .filter(f"a_root != b_root and (a_n < b_n or a_n = b_n and a < b) and {close}"))
    more = saved(_linked(rest, sets, percent))
    if more.take(1):
        roots = connected_components(links.union(more))

    rooted = profile.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("root", "set_key")).alias("root"))
    first = rooted.filter("root is not null").groupBy("root").agg(F.min("id").alias("first"))
    return rooted.join(first, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns."""
    classes = near_duplicate_classes(docs, id_col, **options)
    dropped = classes.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def _profile(size: int):
    """Per document the size and a key of its set; per task the counts of all n-grams."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in w.text_chunks(batch.column(1)):
                row, grams = w.shingle_sets(w.find_words(data, offsets, lower=True), size)
                counts += np.bincount(grams & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)
                n = len(offsets) - 1
                size_of, keys = _set_keys(row, grams, n)
                yield _batch(id=ids.slice(first, n), n=size_of, set_key=keys.view(np.int64),
                             slice=pa.nulls(n, pa.int32()), counts=pa.nulls(n, pa.binary()))
        slices = COUNTERS // SLICE
        if counts.any():
            empty = pa.nulls(slices, pa.int64())
            yield _batch(id=empty, n=empty, set_key=empty, slice=np.arange(slices, dtype=np.int32),
                         counts=w.packed(counts, np.arange(0, COUNTERS + 1, SLICE)))
    return profile


def _set_keys(row: np.ndarray, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a 64-bit key of each row's sorted set."""
    size_of = np.bincount(row, minlength=n)
    ends = np.cumsum(size_of)
    return size_of, w.sequence_hashes(grams, ends - size_of, ends)


def _rarity(slices: DataFrame) -> tuple:
    """Broadcast the counts over all documents (``COUNTERS`` numbers, whatever the input) and their sum."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
        if sums:
            yield _batch(slice=np.array(list(sums), np.int32),
                         counts=w.packed(np.concatenate(list(sums.values())), np.arange(0, len(sums) * SLICE + 1, SLICE)))
    rows = (slices.select("slice", "counts").repartition(16, "slice")
            .mapInArrow(added, "slice int, counts binary").collect())
    table = np.zeros(COUNTERS, np.int64)
    for row in rows:
        table[row["slice"] * SLICE: (row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], np.int64)
    rank = np.unique(table, return_inverse=True)[1].astype(np.uint32)
    return slices.sparkSession.sparkContext.broadcast(rank), int(table.sum())


def _incidence(size: int, percent: int, blocks: int, rare):
    """The rarest n-grams of each distinct set, packed by block of columns."""
    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in w.text_chunks(batch.column(0)):
                row, grams = w.shingle_sets(w.find_words(data, offsets, lower=True), size)
                size_of, keys = _set_keys(row, grams, len(offsets) - 1)
                new = np.array([n > 0 and k not in seen and not seen.add(k)
                                for k, n in zip(keys.tolist(), size_of.tolist(), strict=True)], bool)
                row, grams = row[new[row]], grams[new[row]]
                if len(row):
                    order = np.lexsort((grams, rare.value[grams & np.uint64(COUNTERS - 1)], row))
                    row, grams = row[order], grams[order]
                    counted = np.bincount(row, minlength=len(size_of))
                    place = np.arange(len(row)) - (np.cumsum(counted) - counted)[row]
                    # A partner lacks at most this share of the set, so it is met in the columns beyond that.
                    keep = place <= (100 - percent) * size_of[row] // 100 + size_of[row] // EXTRA
                    row, grams, place = row[keep], grams[keep], place[keep]
                    block = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
                    order = np.argsort(block, kind="stable")
                    row, grams, place, block = row[order], grams[order], place[order], block[order]
                    place = np.minimum(place, np.iinfo(np.uint16).max).astype(np.uint16)
                    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
                    for at, end in zip(cuts[:-1], cuts[1:], strict=True):
                        used, member = np.unique(row[at:end], return_inverse=True)
                        yield _batch(block=block[at:at + 1], grams=_one(grams[at:end]), members=_one(member.astype(np.uint32)),
                                     places=_one(place[at:end]), sets=_one(keys[used]), sizes=_one(size_of[used]))
    return incidence


def _shared_columns(block: pa.Table) -> pa.Table:
    """Columns with two members or more, and the place of each among the rarest n-grams of its members.

    Those with the same members are one, with their number as ``overlap`` and the first place.
    """
    grams, place = w.unpacked(block["grams"], np.uint64), w.unpacked(block["places"], np.uint16)
    keys, sizes = w.unpacked(block["sets"], np.int64), w.unpacked(block["sizes"], np.int64)
    shift = np.cumsum([0] + [len(x.as_py()) // 8 for x in block["sets"]])[:-1]
    member = w.unpacked(block["members"], np.uint32) + np.repeat(shift, [len(x.as_py()) // 8 for x in block["grams"]])
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    shared = np.zeros(len(grams), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    order = order[np.lexsort((keys[member[order]], grams[order]))]
    grams, place, key, n = grams[order], place[order].astype(np.int64), keys[member[order]], sizes[member[order]]
    once = np.ones(len(grams), bool)
    once[1:] = (grams[1:] != grams[:-1]) | (key[1:] != key[:-1])
    grams, place, key, n = grams[once], place[once], key[once], n[once]
    start = np.flatnonzero(np.diff(grams, prepend=~grams[:1])) if len(grams) else np.zeros(0, np.int64)
    count = np.diff(start, append=len(grams))
    names = w.sequence_hashes(key.view(np.uint64), start, start + count)
    # All sets order their n-grams alike, so the first place for one member is the first for all.
    order = np.lexsort((place[start], names))
    first = np.flatnonzero(np.diff(names[order], prepend=~names[order][:1])) if len(names) else order
    overlap = np.zeros(len(start), np.int64)
    overlap[order[first]] = np.diff(first, append=len(order))
    overlap = np.repeat(np.where(count > 1, overlap, 0), count)
    keep = overlap > 0
    return pa.table({"column": np.repeat(names, count)[keep].view(np.int64), "set_key": key[keep], "n": n[keep],
                     "place": place[keep], "overlap": overlap[keep]})


def _sets(size: int):
    """The whole sets of the texts, sorted."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in w.text_chunks(batch.column(1)):
                row, grams = w.shingle_sets(w.find_words(data, offsets, lower=True), size)
                cuts = np.searchsorted(row, np.arange(len(offsets)))
                yield _batch(set_key=batch.column(0).slice(first, len(offsets) - 1), grams=w.packed(grams, cuts))
    return sets


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the similarity."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                at = np.searchsorted(a, b)
                both = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (pairs.join(sets.toDF("a", "a_grams"), "a").join(sets.toDF("b", "b_grams"), "b")
            .select("a", "b", "a_grams", "b_grams").mapInArrow(overlap, "a long, b long"))


def _one(values: np.ndarray) -> pa.Array:
    return w.packed(values, np.array([0, len(values)]))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})
