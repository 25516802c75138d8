"""Builds small raw feeds in memory for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from basketindex.sources import RawFeeds

CATEGORY_SCHEMA = ("category_id string, category string, hierarchy string, weight string, "
                   "price string, parent string")
PRODUCT_SCHEMA = ("product_id string, category_id string, name string, weight string, "
                  "price string, change_count string, dt date")
FILE_SCHEMA = "file_id bigint, path string, encoding string, header string, arrived_at timestamp_ntz"
LINE_SCHEMA = ("product_id string, category_id string, name string, price string, "
               "change_date string, store_code string, file_id bigint, line_no int")
HEADER = "product_id,category_id,name,price,change_date"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def feeds(spark: SparkSession, categories, products, lines, files=None) -> RawFeeds:
    """Raw feeds from plain tuples.

    ``products``: (product_id, category_id, weight, snapshot date);
    ``lines``: (file_id, line_no, product_id, category_id, price, change_date);
    ``files``: (file_id, path, arrived_at) - by default one file per file_id.
    """
    cat_rows = [(str(c), name, "1", "0.1", "", "0") for c, name in categories]
    prod_rows = [(str(p), str(c), f"item {p}", str(w), "", "0", day(d)) for p, c, w, d in products]
    line_rows = [(str(p), str(c), f"item {p}", None if price is None else str(price), d, None,
                  f, n) for f, n, p, c, price, d in lines]
    if files is None:
        ids = sorted({row[0] for row in lines})
        files = [(f, f"daily_price/daily_prices_{f:08d}.csv", dt.datetime(2025, 1, 1, 0, 0, f % 60))
                 for f in ids]
    file_rows = [(f, path, "utf-8", HEADER, at) for f, path, at in files]
    return RawFeeds(
        categories=spark.createDataFrame(cat_rows, CATEGORY_SCHEMA),
        products=spark.createDataFrame(prod_rows, PRODUCT_SCHEMA),
        price_files=spark.createDataFrame(file_rows, FILE_SCHEMA),
        price_lines=spark.createDataFrame(line_rows, LINE_SCHEMA),
    )
