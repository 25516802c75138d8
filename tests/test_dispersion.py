"""The spread of store prices, with values worked out by hand."""

from __future__ import annotations

import pytest

from basketindex.operators.prices import store_price_dispersion
from basketindex.plans import feed_queries


def test_spread_of_store_prices(spark):
    rows = [("2025-05-17", 1, 10, 2.0, "A"), ("2025-05-17", 1, 10, 8.0, "a"), ("2025-05-17", 1, 10, 8.0, "a"), ("2025-05-17", 1, 10, 2.0, ""),
            ("2025-05-18", 1, 10, 0.1, ""), ("2025-05-18", 1, 10, 0.1, "")]
    valid = spark.createDataFrame(rows, "change_date string, product_id long, category_id long, price double, store_code string")
    first, second = store_price_dispersion(valid).orderBy("change_date").collect()
    assert tuple(first)[3:] == pytest.approx((4.0, 4, 2.0, 8.0, 0.6, 2))
    assert tuple(second)[4:] == (2, 0.1, 0.1, 0.0, 0)


def test_spread_covers_every_daily_price(spark, small_tables):
    spread = feed_queries.store_price_dispersion(spark, small_tables)
    daily = feed_queries.daily_geometric_price(spark, small_tables)
    keys = ["change_date", "product_id", "category_id", "observations"]
    assert spread.select(keys).exceptAll(daily.select(keys)).count() == 0
    assert spread.count() == daily.count() > 0
