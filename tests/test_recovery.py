"""Loads and computes that stop part-way, land late or are read back end as one clean run."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from basketindex.functions.numbers import parse_long
from basketindex.operators.cleaning import clean_categories
from basketindex.plans import jobs
from basketindex.plans.store import Store, new_store_folder
from feeds_builder import feeds as build_feeds
from test_indices import CATEGORIES, GOLDEN_PRODUCTS, golden_lines


@pytest.fixture
def store(spark):
    made = Store(spark, new_store_folder(spark, "recovery"))
    made.ensure_tables()
    return made


@pytest.fixture
def feeds(spark):
    return build_feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())


def test_full_import_stopped_at_each_write_loses_nothing(spark, store, feeds, monkeypatch):
    jobs.full_import(feeds, store)
    expected = store.committed_prices().count()
    assert expected > 0
    for table in ("price_loads", "product_price"):
        real = Store.overwrite

        def stopping(self, name, df, table=table, real=real):
            real(self, name, df)
            if name == table:
                raise KeyboardInterrupt
        monkeypatch.setattr(Store, "overwrite", stopping)
        with pytest.raises(KeyboardInterrupt):
            jobs.full_import(feeds, store)
        monkeypatch.setattr(Store, "overwrite", real)
        jobs.import_prices(feeds, store)
        assert store.committed_prices().count() == expected


def test_files_are_loaded_once_their_lines_land(store, feeds):
    late = feeds.price_lines.where("false")
    first = jobs.load_price_files(type(feeds)(feeds.categories, feeds.products, feeds.price_files, late), store)
    assert first.agg(F.sum("kept_rows")).first()[0] == 0
    jobs.load_price_files(feeds, store)
    assert store.committed_prices().count() > 0


def test_dates_of_an_interrupted_load_are_recomputed(store, feeds):
    jobs.full_import(feeds, store)
    jobs.compute_indices_all(store)
    expected = sorted(map(tuple, jobs.stored_result(store).collect()))
    # As after a stop between the load and its recompute: the load is committed but not marked as computed.
    store.overwrite("computed_loads", store.empty("computed_loads"))
    last = max(row[0] for row in expected)
    jobs.replace_result_date(store, last.isoformat())
    jobs.recompute_after_load(store, jobs.load_price_files(feeds, store))
    assert sorted(map(tuple, jobs.stored_result(store).collect())) == expected


def test_replacing_a_date_refuses_rows_of_other_dates(store, feeds):
    jobs.full_import(feeds, store)
    rows = jobs.compute_indices_all(store).withColumn("compute_time", F.current_timestamp())
    with pytest.raises(ValueError, match="other dates"):
        jobs.replace_result_date(store, "2025-01-01", rows)
    assert jobs.stored_result(store).count() == rows.count() > 0


def test_integers_keep_every_digit(spark):
    cases = {"9007199254740993.0": 9007199254740993, "9223372036854775807.0": 9223372036854775807, "0.99999999999999999999": 0,
             "-1.9": -1, "-.5": 0, "1.5e3": 1500, "1e-400": 0, "9223372036854775808": None, "9223372036854775808.0": None, "1e19": None, "x": None}
    rows = spark.createDataFrame([(text,) for text in cases], "cell string").select("cell", parse_long("cell").alias("value")).collect()
    assert {row["cell"]: row["value"] for row in rows} == cases


def test_a_large_hierarchy_gets_the_default(spark):
    row = ("7", "Tea", "9999999999", "1", "", "0")
    feed = spark.createDataFrame([row], "category_id string, category string, hierarchy string, weight string, price string, parent string")
    assert clean_categories(feed).first()["hierarchy"] == 0


def test_a_recompute_resolves_the_base_once(store, feeds, monkeypatch):
    jobs.full_import(feeds, store)
    jobs.compute_indices_all(store)
    store.overwrite("computed_loads", store.empty("computed_loads"))
    resolved = []
    real = jobs.resolve_stored_base
    monkeypatch.setattr(jobs, "resolve_stored_base", lambda *args: resolved.append(args) or real(*args))
    assert jobs.recompute_after_load(store, store.read("price_loads")).count() == 2
    assert len(resolved) == 1
