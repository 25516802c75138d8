"""Plan shape: native expressions only, pruned scans, one grouping-sets aggregate."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketindex.plans import feed_queries, jobs
from basketindex.plans.store import Store, new_store_folder
from basketindex.sources import read_feed_tables
from basketindex.sources.feeds import land_price_lines

from test_indices import BASE, CATEGORIES, GOLDEN_PRODUCTS, golden_lines, values
from feeds_builder import feeds


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plan_has_no_python_and_one_grouping_sets_aggregate(spark, small_tables):
    plan = _physical(feed_queries.all_indices(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One Expand feeds the (date) / (date, category) grouping sets, the other
    # stacks the three index columns into rows.
    assert plan.count("Expand") == 2
    assert plan.count("spark_grouping_id") >= 1


def test_price_scan_reads_only_needed_columns(spark, small_tables):
    plan = feed_queries.daily_geometric_price(spark, small_tables)._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "price_lines" in line and "ReadSchema" in line]
    assert scan and all("store_code" not in line and "name:" not in line for line in scan)


def test_a_batch_reads_only_the_arrival_days_and_ids_of_its_files(spark, tmp_path):
    lines = [(f, n, p, 101, 2.0 + f, f"2025-05-{16 + f}") for f in range(1, 6) for n, p in ((1, 1001), (2, 1002))]
    files = [(f, f"daily_price/{f}.csv", None if f == 5 else dt.datetime(2025, 5, 16 + f, 22)) for f in range(1, 6)]
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, lines, files)
    root = str(tmp_path)
    for ids in ([1, 2, 3], [4, 5]):
        land_price_lines(raw.price_lines.where(F.col("file_id").isin(ids)), raw.price_files, root)
    for name, table in (("category_feed", raw.categories), ("product_snapshots", raw.products), ("price_files", raw.price_files)):
        table.write.parquet(f"{root}/{name}.parquet")
    landed = read_feed_tables(spark, root)
    for wanted, days in (([2], {"2025-05-18"}), ([3, 4], {"2025-05-19", "2025-05-20"}), ([5], {"__HIVE_DEFAULT_PARTITION__"}), ([], set())):
        part = landed.lines_of(landed.price_files.where(F.col("file_id").isin(wanted)))
        assert {r[0] for r in part.select("file_id").distinct().collect()} == set(wanted)
        read = {r[0].split("arrival_day=")[1].split("/")[0] for r in part.select("_metadata.file_path").distinct().collect()}
        assert read == days
        if wanted:
            plan = _physical(part)
            assert "PartitionFilters: [" in plan and "arrival_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
            assert "GreaterThanOrEqual(file_id" in plan
    store = Store(spark, new_store_folder(spark, "test-landed"))
    jobs.load_price_files(landed, store, landed.price_files.where("file_id <= 2"))
    jobs.load_price_files(landed, store)
    assert store.committed_prices().count() == 10


def test_recomputing_a_date_reads_no_price_lines(spark):
    """Prices of one product and day that arrive in two loads give the mean of them all."""
    lines = golden_lines() + [(7, 1, 1001, 101, 40.0, "2025-05-18")]
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, lines)
    store = Store(spark, new_store_folder(spark, "test-sums"))
    jobs.import_categories(raw, store)
    jobs.import_all_products(raw, store)
    jobs.load_price_files(raw, store, raw.price_files.where("file_id != 7"))
    jobs.compute_indices_all(store, BASE)
    jobs.recompute_after_load(store, jobs.load_price_files(raw, store), BASE)
    plan = _physical(jobs._index_rows(store, BASE, ["2025-05-18"]))
    assert "price_sums" in plan and "product_price" not in plan
    at_once = Store(spark, new_store_folder(spark, "test-sums-at-once"))
    jobs.full_import(raw, at_once)
    expected = values(jobs.compute_indices_all(at_once, BASE))
    assert values(jobs.stored_result(store)) == pytest.approx(expected, rel=1e-12)
    # A warehouse that was written before the sums existed gets them from its price rows.
    store.spark.sql(f"DROP TABLE {store.name('price_sums')}")
    os.rename(_local(store.location("price_sums")), _local(store.location("price_sums")) + "-away")
    assert values(jobs.compute_indices_all(store, BASE, recompute=True)) == pytest.approx(expected, rel=1e-12)


def test_one_day_recompute_prunes_price_partitions(spark):
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())
    store = Store(spark, new_store_folder(spark, "test-prune"))
    jobs.full_import(raw, store)
    rows = jobs._index_rows(store, BASE, ["2025-05-18"])
    plan = _physical(rows)
    assert "PartitionFilters: [isnotnull(change_date" in plan
