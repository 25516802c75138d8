"""Streaming ingestion: arrival order, restart from the checkpoint, redeliveries."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd

from basketindex.plans import jobs
from basketindex.plans.store import Store, new_store_folder
from basketindex.streaming.ingest import start_price_stream

from feeds_builder import HEADER, feeds
from test_indices import BASE, CATEGORIES, GOLDEN_PRODUCTS, golden_lines, values


def _notice(folder, name, rows, order):
    pdf = pd.DataFrame(rows, columns=["file_id", "path", "encoding", "header", "arrived_at"])
    target = os.path.join(folder, name)
    pdf.to_parquet(target, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    stamp = time.time() - 1000 + order
    os.utime(target, (stamp, stamp))


def _run(spark, folder, raw, store, checkpoint, update):
    query = start_price_stream(spark, folder, raw, store, checkpoint, update_indices=update)
    query.awaitTermination()
    assert query.exception() is None


def _golden_in_two_files(spark):
    lines = golden_lines()
    # Base-date lines in file 1, the next day's lines in file 2.
    split = [(1 if d == BASE else 2, n, p, c, price, d) for _, n, p, c, price, d in lines]
    files = [(1, "daily_price/daily_prices_20250517.csv", dt.datetime(2025, 5, 17, 22)),
             (2, "daily_price/daily_prices_20250518.csv", dt.datetime(2025, 5, 18, 22)),
             (3, "daily_price/daily_prices_20250518.csv", dt.datetime(2025, 5, 25, 8))]
    return feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, split, files), files


def test_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    raw, files = _golden_in_two_files(spark)
    store = Store(spark, new_store_folder(spark, "test-stream"))
    notices, checkpoint = str(tmp_path / "notices"), str(tmp_path / "checkpoint")
    os.makedirs(notices)
    rows = [(f, p, "utf-8", HEADER, at) for f, p, at in files]
    _notice(notices, "day1.parquet", rows[:1], 0)
    _run(spark, notices, raw, store, checkpoint, update=False)
    assert store.committed_prices().count() == 5
    _notice(notices, "day2.parquet", rows[1:2], 1)
    _notice(notices, "day3.parquet", rows[2:], 2)     # a redelivery of the second path
    _run(spark, notices, raw, store, checkpoint, update=False)
    _run(spark, notices, raw, store, checkpoint, update=False)
    assert store.committed_prices().count() == 10
    assert store.read("price_loads").count() == 2


def test_stream_keeps_indices_current(spark, tmp_path):
    raw, files = _golden_in_two_files(spark)
    store = Store(spark, new_store_folder(spark, "test-stream-indices"))
    jobs.import_categories(raw, store)
    jobs.import_all_products(raw, store)
    notices, checkpoint = str(tmp_path / "notices"), str(tmp_path / "checkpoint")
    os.makedirs(notices)
    rows = [(f, p, "utf-8", HEADER, at) for f, p, at in files]
    for i, row in enumerate(rows):
        _notice(notices, f"day{i}.parquet", [row], i)
    _run(spark, notices, raw, store, checkpoint, update=True)
    streamed = values(jobs.stored_result(store))
    reference = Store(spark, new_store_folder(spark, "test-stream-reference"))
    jobs.full_import(raw, reference)
    assert streamed == values(jobs.compute_indices_all(reference, BASE))
    assert len(streamed) == 24
