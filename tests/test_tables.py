"""Stored tables: reruns, one-day replacement, exactly-once loads and exports."""

from __future__ import annotations

import datetime as dt

import pytest

from basketindex.plans import jobs
from basketindex.plans.store import Store, new_store_folder

from test_indices import BASE, CATEGORIES, GOLDEN_PRODUCTS, NEXT, golden_lines, values
from feeds_builder import feeds


@pytest.fixture()
def golden(spark):
    return feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())


def _store(spark, tag):
    return Store(spark, new_store_folder(spark, tag))


def test_rerun_of_the_full_job_changes_nothing(spark, golden):
    store = _store(spark, "test-rerun")
    first = {r["name"]: r["value"] for r in jobs.run_full_job(golden, store).collect()}
    second = {r["name"]: r["value"] for r in jobs.run_full_job(golden, store).collect()}
    assert first == second
    assert first == {"category": 4, "product_full": 5, "product_price": 10,
                     "index_result": 24, "index_result_dates": 2}


def test_replacing_a_day_with_nothing_clears_only_that_day(spark, golden):
    store = _store(spark, "test-clear")
    jobs.full_import(golden, store)
    before = values(jobs.compute_indices_all(store, BASE))
    after = values(jobs.replace_result_date(store, NEXT))
    assert after == {k: v for k, v in before.items() if k[0] != NEXT}


def test_price_files_load_once(spark, golden):
    store = _store(spark, "test-once")
    jobs.load_price_files(golden, store)
    jobs.load_price_files(golden, store)
    assert store.committed_prices().count() == 10


def test_uncommitted_rows_stay_invisible(spark, golden):
    store = _store(spark, "test-invisible")
    store.ensure_tables()
    stray = (store.empty("product_price").unionByName(
        spark.createDataFrame([(9, 1, 1001, 101, "x", 1.0, "f.csv", "lost", None,
                                dt.date(2025, 5, 17))], store.empty("product_price").schema)))
    store.append("product_price", stray)
    assert store.committed_prices().count() == 0
    jobs.load_price_files(golden, store)
    assert store.committed_prices().count() == 10


def test_single_day_import_requires_the_file(spark, golden):
    store = _store(spark, "test-missing")
    with pytest.raises(FileNotFoundError):
        jobs.import_prices_for_date(golden, store, "2025-05-17")


def test_snapshot_import_replaces_its_date_only(spark):
    products = [(1, 101, 1.0, BASE), (2, 101, 2.0, "2025-06-01")]
    raw = feeds(spark, CATEGORIES, products, [(1, 1, 1, 101, 1.0, BASE)])
    store = _store(spark, "test-snapshot")
    jobs.import_all_products(raw, store)
    jobs.import_product_snapshot(raw, store, BASE)
    jobs.import_product_snapshot(raw, store, BASE)
    rows = store.read("product_full").groupBy("dt").count().collect()
    assert sorted((r["dt"].isoformat(), r["count"]) for r in rows) == [(BASE, 1), ("2025-06-01", 1)]
    with pytest.raises(ValueError):
        jobs.import_product_snapshot(raw, store, "2025-5-17")


def test_verify_counts_marks_missing_tables(spark):
    store = _store(spark, "test-verify")
    counts = {r["table_name"]: r["row_count"] for r in jobs.verify_counts(store).collect()}
    assert counts == {"category": -1, "product_full": -1, "product_price": -1, "index_result": -1}


def test_unknown_table_is_refused(spark):
    store = _store(spark, "test-unknown")
    with pytest.raises(ValueError):
        store.ensure_tables(["prices_2024"])
