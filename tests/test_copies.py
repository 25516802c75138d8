"""Copies of price lines: removed exactly, without moving the lines that have none."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketindex.intermediate import written
from basketindex.operators import files
from basketindex.plans import jobs
from basketindex.plans.store import Store, new_store_folder

from test_indices import CATEGORIES, GOLDEN_PRODUCTS, golden_lines
from feeds_builder import feeds


def test_copies_are_removed_as_by_distinct(spark):
    once = [(1, n, f"a{n}") for n in range(1, 200)] + [(2, n, "b") for n in range(1, 300)]
    again = [(1, 5, "a5")] + [(1, 70, "a70")] * 2 + [(1, 71, "a71")] * 3 + [(1, 6, "other text")]  # pairs, triples, no copy
    rows = once + again + [(2, n, "b") for n in range(1, 250)]  # most of a file twice
    rows += [(None, 1, "c"), (None, 1, "c"), (3, None, "d"), (3, None, "d")]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, name string")
    assert Counter(map(tuple, files.without_copies(lines).collect())) == Counter(set(rows))
    repeats = {r[0]: r[1] for r in files.repeated_lines(lines.where("file_id is not null")).collect()}
    assert sorted(repeats[1]) == [5, 6, *range(64, 128)]  # a triple makes all 64 neighbours count
    assert repeats[2] == [] and 3 not in repeats


def test_only_repeated_lines_are_shuffled(spark, tmp_path):
    rows = [(1, n, "x" * 50) for n in range(1000)] + [(1, 7, "x" * 50)]
    spark.createDataFrame(rows, "file_id long, line_no int, name string").coalesce(1).write.parquet(str(tmp_path / "lines"))
    out = files.without_copies(spark.read.parquet(str(tmp_path / "lines")))
    assert out.count() == 1000
    plan = out._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "name" in line]
    assert len(shuffled) == 1  # the distinct of the repeated lines
    assert "SortMergeJoin" not in plan


def test_price_rows_are_written_as_read_and_older_folders_keep_their_layout(spark):
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())
    store = Store(spark, new_store_folder(spark, "test-layout"))
    jobs.load_price_files(raw, store)
    assert store.partition_column("product_price") is None
    expected = sorted(store.committed_prices().drop("load_id", "load_time").collect())

    older = Store(spark, new_store_folder(spark, "test-older-layout"))
    empty = older.empty("product_price").drop("change_date")
    empty.unionByName(spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema])) \
        .withColumn("change_date", F.lit("2025-05-01").cast("date")) \
        .write.partitionBy("change_date").parquet(older.location("product_price"))
    jobs.load_price_files(raw, older)
    assert older.partition_column("product_price") == "change_date"
    assert sorted(older.committed_prices().drop("load_id", "load_time").collect()) == expected


def test_stored_and_intermediate_tables_use_the_smaller_codec(spark):
    store = Store(spark, new_store_folder(spark, "test-codec"))
    jobs.load_price_files(feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines()), store)
    for table in (store.read("product_price"), store.read("price_sums"), written(spark.range(3))):
        assert table.count() and all(f.endswith(".zstd.parquet") for f in table.inputFiles())
