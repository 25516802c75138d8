"""Which words set a source apart from its language, and how far the sources of a language lie from each other.

Word shares are whole numbers of billionths, so that results don't depend on the order of sums. A term
can only rank high in a source if few others beat it in all that counts: being more frequent there,
rarer in the language and earlier in the alphabet. Tasks drop the terms that ``k`` others beat
(what is left is called a skyband), the skybands are merged, and only what is left then is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketindex.llm.storage import saved

SCALE = 1_000_000_000
COUNTED_TERMS = 400_000
BLOCK_CELLS = 4_000_000
#: A-Z become lower case; the other ASCII characters but a-z part terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = 3, top: int = 200) -> DataFrame:
    """Compare each source of a language with the other ones and with the language as a whole.

    Terms are runs of letters and non-ASCII characters with A-Z in lower case; a language keeps those that ``min_documents`` of its
    documents hold. A term's share in a source or language is ``p = 1 + floor(1e9 * (count + 1) / (all + terms))``, and ``p`` departs from
    ``q`` by ``floor((p - q)^2 / q)``. Returns ``lang, source, part, item, value, rank``. In part ``pair``, items are all other sources
    of the language, and the value sums the departures from them over all terms. In part ``term``, items are the ``top`` terms that are
    more frequent in the source than in its language. Nulls count as empty. Rows are counted one by one, repeated ones too.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = saved(_kept_terms(texts, min_documents))
    groups = saved(_groups(texts, counts))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [(_source_distances(counts, groups), "pair", None), (_telling_terms(counts, groups, top), "term", top)]
    found = [rows.withColumn("rank", F.row_number().over(ranked)).filter(F.lit(True) if most is None else F.col("rank") <= most)
             .select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for rows, part, most in parts]
    return found[0].union(found[1])


def _kept_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n`` for the terms that a language keeps, with ``lang_n`` and a mark on one row of each."""
    counted = (texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (counted.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
                           (F.col("source") == F.min("source").over(term)).alias("first"))
            .filter(F.col("lang_docs") >= min_documents).drop("lang_docs"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per source and term, told whenever ``COUNTED_TERMS`` are held; Spark adds them up."""
    often: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in often.items():
            held = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(terms.values(), pa.int64()), pa.array(map(held.__getitem__, terms), pa.int64())], names=["lang", "source", "term", "n", "docs"])
        often.clear()
        docs.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            for lang, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).cast(pa.binary()).to_pylist(), strict=True):
                terms = text.translate(_TERM_BYTES).split()
                often.setdefault((lang, source), Counter()).update(terms)
                docs.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, often.values())) > COUNTED_TERMS:
                yield from told()
    yield from told()


def _groups(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source of every language: the sum of its counts, and the language's sum, terms and sources."""
    every = texts.select("lang", "source").distinct()
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = counts.filter("first").groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    return (every.join(own, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0, ["total", "lang_total", "terms"])
            .withColumn("sources", F.count("*").over(Window.partitionBy("lang"))))


def _share(count: str, total: str) -> Column:
    """``1 + floor(1e9 * (count + 1) / (total + terms))``, in decimals, as the product may not fit in 64 bits."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(19, 0)) * {SCALE}BD) div greatest({total} + terms, 1)")


def _telling_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value`` of all terms that can be among the ``top``, and of few others."""
    schema = "lang string, source string, term string, n long, lang_n long"
    band = counts.select("lang", "source", "term", "n", "lang_n").mapInArrow(_skybands(top), schema)
    merged = band.repartition("lang", "source").mapInArrow(_skybands(top), schema)
    return (merged.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "lang_total"))
            .filter("p > q").selectExpr("lang", "source", "term item", "((p - q) * (p - q)) div q value"))


def _skybands(k: int):
    """Per source, the terms that fewer than ``k`` others beat in all three respects."""
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kept = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            # Whoever has k betters also has k of them in the skyband, so it can be taken again and again.
            if size > max(BLOCK_CELLS // 8, 2 * kept):
                held = _band(pa.Table.from_batches(held), k).to_batches()
                size = kept = sum(part.num_rows for part in held)
        if held:
            yield from _band(pa.Table.from_batches(held), k).to_batches()
    return bands


def _band(rows: pa.Table, k: int) -> pa.Table:
    # Arrow sorts strings by their UTF-8 bytes.
    rows = rows.take(pc.sort_indices(rows, [("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])).combine_chunks()
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    group = np.cumsum(np.append(False, _changes(rows["lang"]) | _changes(rows["source"]))[: len(n)])
    # Terms with equal counts beat each other by the alphabet alone, which leaves k of them.
    order = np.lexsort((lang_n, n, group))
    new = np.ones(len(n), bool)
    new[1:] = (np.diff(group[order]) != 0) | (np.diff(n[order]) != 0) | (np.diff(lang_n[order]) != 0)
    place = np.arange(len(n))
    left = np.sort(order[place - np.maximum.accumulate(np.where(new, place, 0)) < k])
    cuts = np.flatnonzero(np.diff(group[left], prepend=-1, append=-1))
    kept = [left[a:b][_beaten_by_few(n[left[a:b]], lang_n[left[a:b]], k)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return rows.take(pa.array(np.concatenate(kept) if kept else left))


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    return np.diff(column.combine_chunks().dictionary_encode().indices.to_numpy()) != 0


def _beaten_by_few(n: np.ndarray, lang_n: np.ndarray, k: int, step: int = 256) -> np.ndarray:
    """Mark the terms, given in alphabetical order, that fewer than ``k`` earlier ones equal or beat in both counts."""
    few = np.zeros(len(n), bool)
    band_n, band_lang = n[:0], lang_n[:0]
    for at in range(0, len(n), step):
        a, b = n[at: at + step], lang_n[at: at + step]
        betters = ((band_n >= a[:, None]) & (band_lang <= b[:, None])).sum(1)
        inner = np.tril((a >= a[:, None]) & (b <= b[:, None]), -1).sum(1)
        few[at: at + step] = betters + inner < k
        band_n, band_lang = np.append(band_n, a[few[at: at + step]]), np.append(band_lang, b[few[at: at + step]])
    return few


def _source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    Terms are dealt out in blocks. A block has a table of its terms by the language's sources, and adds up their
    departures; every source is told to all blocks of its language, as terms that it lacks have a share there, too.
    """
    groups = groups.filter("sources > 1").withColumn("blocks", F.expr(f"1 + (terms * sources) div {BLOCK_CELLS}"))
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", _share("n", "total").alias("p"))
    told = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                         F.lit(None).cast("string").alias("term"), _share("0", "total").alias("p"))
    return (shares.union(told).groupBy("lang", "block").applyInArrow(_block_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _block_distances(block: pa.Table) -> pa.Table:
    known = pc.is_valid(block["term"])
    sources = block.filter(pc.invert(known))
    names = sources["source"].combine_chunks()
    rows = block.filter(known)
    term = rows["term"].combine_chunks().dictionary_encode()
    share = np.repeat(sources["p"].to_numpy()[:, None], len(term.dictionary), 1)
    share[pc.index_in(rows["source"], names).to_numpy(), term.indices.to_numpy()] = rows["p"].to_numpy()
    value = [((own - other) ** 2 // other).sum() for own in share for other in share]
    own, other = np.divmod(np.arange(len(names) ** 2), len(names))
    found = pa.table({"lang": pa.repeat(block["lang"][0], len(value)), "source": names.take(pa.array(own)), "item": names.take(pa.array(other)),
                      "value": pa.array(value, pa.int64())})
    return found.filter(pa.array(own != other))
