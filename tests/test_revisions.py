"""Revisions of early indices on small feeds, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketindex.operators import indices, revisions
from basketindex.plans.feed_queries import clean_feeds

from feeds_builder import feeds

BASE, NEXT = "2025-05-17", "2025-05-18"


def revised(spark, lines, files):
    raw = feeds(spark, [(11, "tea")], [(1, 11, 1, BASE), (2, 11, 1, BASE)], lines, files)
    clean = clean_feeds(raw)
    sums = revisions.arrival_sums(clean.valid_prices(), raw.price_files)
    final = indices.compute_index_result(revisions.daily_prices(sums), clean.basket(BASE), clean.categories, BASE)
    published = revisions.published_values(sums, clean.basket(BASE), BASE, [1, 2, 7])
    rows = revisions.index_revisions(final, published, [1, 2, 7]).where("index_level = 'total' and index_type = 'laspeyres'").collect()
    return {(row["lag_days"], str(row["date"])): (row["first_value"], row["final_value"], row["revision"]) for row in rows}


def test_late_prices_on_both_sides(spark):
    files = [(1, "a.csv", dt.datetime(2025, 5, 17, 20)), (2, "b.csv", dt.datetime(2025, 5, 18, 23, 59)), (3, "c.csv", dt.datetime(2025, 5, 20)),
             (4, "a.csv", dt.datetime(2025, 5, 30)), (5, "d.csv", dt.datetime(2025, 5, 21, 1))]
    lines = [(1, 1, 1, 11, 10, BASE), (2, 1, 1, 11, 20, NEXT), (2, 2, 2, 11, 30, NEXT), (3, 1, 2, 11, 10, BASE), (4, 1, 1, 11, 10, BASE), (5, 1, 1, 11, 80, NEXT)]
    got = revised(spark, lines, files)
    # In the end: base 10 and 10, next day sqrt(20 * 80) = 40 and 30. Product 2 has no base price before the 21st.
    assert got == {
        (1, BASE): (1, 1, 0), (2, BASE): (1, 1, 0), (7, BASE): (1, 1, 0),
        (1, NEXT): (pytest.approx(2), pytest.approx(3.5), pytest.approx(1.5)),
        (2, NEXT): (pytest.approx(2), pytest.approx(3.5), pytest.approx(1.5)),
        (7, NEXT): (pytest.approx(3.5), pytest.approx(3.5), 0)}


def test_nothing_is_published_before_the_first_file(spark):
    got = revised(spark, [(1, 1, 1, 11, 10, BASE)], [(1, "a.csv", dt.datetime(2025, 5, 18))])
    assert got == {(1, BASE): (None, 1, None), (2, BASE): (1, 1, 0), (7, BASE): (1, 1, 0)}
