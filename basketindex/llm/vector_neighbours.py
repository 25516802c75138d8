"""Near-duplicate embeddings through an inverted multi-index.

The two halves of a vector have codebooks of their own, whose product is a fine grid
from two small tables. Every vector is listed in its cell. A search visits cells by the sum
of their distances in both halves, nearest first, and as many as reach the target
recall for neighbours right at the similarity threshold. All it meets is verified
by cosine in double precision. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm.components import connected_components
from basketindex.llm.storage import saved

PART_ROWS = 2000
CELL_ROWS = 100


class MultiIndex(NamedTuple):
    """Codebooks of both halves, and how many cells a search visits."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half of each vector to each of its codewords."""
        half = self.codebooks[0].shape[1]
        return [((part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)[None])
                for part, book in zip((x[:, :half], x[:, half:]), self.codebooks, strict=True)]

    def cells(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        A cell of rank (i, j) in the two sorted halves has (i + 1)(j + 1) - 1 nearer ones, which bounds the ranks to merge.
        """
        k = len(self.codebooks[0])
        count = min(count, k * k)
        orders, sums = [], []
        for d in self.distances(x):
            order = np.argsort(d, axis=1, kind="stable")[:, :count]
            orders.append(order)
            sums.append(np.take_along_axis(d, order, axis=1))
        i, j = np.array([(i, j) for i in range(min(k, count)) for j in range(min(k, count // (i + 1)))]).T
        nearest = np.argsort(sums[0][:, i] + sums[1][:, j], axis=1, kind="stable")[:, :count]
        return orders[0][np.arange(len(x))[:, None], i[nearest]] * k + orders[1][np.arange(len(x))[:, None], j[nearest]]


def train_index(sample: np.ndarray, codewords: int, cosine: float, recall: float) -> MultiIndex:
    """Fit the codebooks by k-means, then count the cells that hold ``recall`` of random neighbours at exactly ``cosine``."""
    random = np.random.default_rng(7)
    half = (sample.shape[1] + 1) // 2
    books = []
    for part in (sample[:, :half], sample[:, half:]):
        book = part[random.permutation(len(part))[:codewords]].copy()
        for _ in range(12):
            near = np.argmin(-2 * part @ book.T + (book**2).sum(1)[None], axis=1)
            for k in np.unique(near):
                book[k] = part[near == k].mean(axis=0)
        books.append(book)
    index = MultiIndex((books[0], books[1]), 1)
    some = sample[random.permutation(len(sample))[:500]]
    other = random.normal(size=some.shape) * (some != 0).any(axis=0)
    other -= (other * some).sum(1, keepdims=True) * some
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    beside = cosine * some + np.sqrt(max(0, 1 - cosine**2)) * other
    rank = (index.cells(some, codewords**2) == index.cells(beside, 1)).argmax(axis=1)
    return index._replace(visits=1 + int(np.quantile(rank, recall, method="higher")))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = 0.93, recall: float = 0.97, train_rows: int = 10_000) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Returns one row per input row: id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (it is that one). Null, empty and zero vectors, those with null or
    non-finite parts, and those without a label link with nothing. Vectors of different length don't
    compare. The codebooks are fitted on about ``train_rows`` vectors; all vectors are indexed and searched.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = F.expr("label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                   " and exists(vector, x -> x != 0)")
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    distinct = saved(rows.filter("sound").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(total)) < train_rows).select("vector").limit(2 * train_rows).collect()
    sample = sample or distinct.select("vector").limit(train_rows).collect()
    codewords = int(np.clip(np.sqrt(total / CELL_ROWS), 1, min(4096, len(sample))))
    index = vectors.sparkSession.sparkContext.broadcast(
        train_index(_unit([row["vector"] for row in sample], width), codewords, cosine, recall))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                cells = index.value.cells(_unit(part.column(1).to_pylist(), width), index.value.visits)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64()))], names=["id", "cells"])
    cells = saved(distinct.select("id", "vector").mapInArrow(located, "id long, cells array<long>"))
    whole = distinct.withColumn("size", F.size("vector")).join(cells, "id")
    listed = whole.withColumn("cell", F.col("cells")[0])
    # Crowded cells are cut in parts, and every search of the cell goes to each of them.
    crowd = listed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    keys = ["label", "size", "cell", "part", "searches"]
    listed = (listed.join(crowd, keys[:3]).withColumn("part", part)
              .withColumn("searches", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("listed", F.lit(True)))
    seeking = (whole.withColumn("cell", F.explode("cells")).join(crowd, keys[:3]).withColumn("searches", part)
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("listed", F.lit(False)))
    columns = [*keys, "listed", "id", "copies", "vector", "cells"]

    def compared(group: pa.Table) -> pa.Table:
        return _compare(group, width, cosine)
    met = saved(listed.select(columns).union(seeking.select(columns)).groupBy(keys)
                .applyInArrow(compared, "id long, links long, other long"))
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(met.select("id", "other").filter("id != other")).toDF("id", "root")
    found = (distinct.join(links, "id", "left").join(roots, "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
             .withColumn("sound", F.lit(True)))
    return (rows.join(found, ["label", "vector", "sound"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _unit(vectors: list, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare(group: pa.Table, width: int, cosine: float) -> pa.Table:
    """For the searches in one part of a cell: the number of links, and a node that stands for all that hang together.

    A link also counts for the listed vector if that one's own search doesn't visit the cell of the other.
    """
    listed = group["listed"].to_numpy()
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    x = _unit(group["vector"].to_pylist(), width)
    have, have_ids = x[listed], ids[listed]
    seek, seek_ids = x[~listed], ids[~listed]
    links, other = np.zeros(len(seek), np.int64), seek_ids.copy()
    root, back = have_ids.copy(), np.zeros(len(have), np.int64)
    if len(have):
        near = [(seek[at: at + PART_ROWS] @ have.T >= cosine) for at in range(0, len(seek), PART_ROWS)]
        near = np.concatenate(near) if near else np.zeros((0, len(have)), bool)
        links = (near & (seek_ids[:, None] != have_ids[None])) @ copies[listed]
        visited = np.array(group["cells"].filter(group["listed"]).to_pylist())
        home = np.array([cells[0] for cells in group["cells"].to_pylist()])[~listed]
        for cell in np.unique(home):
            missed = ~(visited == cell).any(axis=1)
            back[missed] += copies[~listed][home == cell] @ near[home == cell][:, missed]
        i, j = np.nonzero(near)
        while len(i):
            before = root.copy(), other.copy()
            np.minimum.at(other, i, root[j])
            np.minimum.at(root, j, other[i])
            if (before[0] == root).all() and (before[1] == other).all():
                break
    return pa.table({"id": np.concatenate((seek_ids, have_ids)), "links": np.concatenate((links, back)),
                     "other": np.concatenate((other, root))})
