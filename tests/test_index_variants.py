"""Index variants on small feeds, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from basketindex.operators import history, indices
from basketindex.operators.cleaning import clean_products

from feeds_builder import day, feeds

BASE = "2025-05-17"


def lines(prices: dict[tuple[int, str], float | tuple], category=lambda product: 11):
    """Price lines from (product, date): price, or several prices."""
    rows = [(product, date, p) for (product, date), price in prices.items() for p in (price if isinstance(price, tuple) else (price,))]
    return [(1, n, product, category(product), p, date) for n, (product, date, p) in enumerate(rows, 1)]


def tree(spark, links):
    return spark.createDataFrame([(c, f"c{c}", level, weight, parent) for c, parent, level, weight in links],
                                 "category_id long, category string, hierarchy int, weight double, parent long")


def test_history_starts_anew_after_a_gap_or_change(spark):
    dates = ["2025-03-01", "2025-04-01", "2025-05-01", "2025-05-17"]
    listed = [(1, 11, 0, d) for d in dates] + [(2, 11, 1, dates[0]), (2, 12, 1, dates[1]), (2, 11, 1, dates[1]), (2, 12, 1, dates[2])] + [(3, 11, 1, dates[0]), (3, 11, 1, dates[2])]
    rows = history.product_history(clean_products(feeds(spark, [], listed, []).products)).collect()
    assert {(row["product_id"], row["category_id"], row["valid_from"], row["valid_to"], row["snapshots"]) for row in rows} == {
        (1, 11, day(dates[0]), None, 4), (2, 11, day(dates[0]), day(dates[2]), 2), (2, 12, day(dates[2]), day(dates[3]), 1),
        (3, 11, day(dates[0]), day(dates[1]), 1), (3, 11, day(dates[2]), day(dates[3]), 1)}
