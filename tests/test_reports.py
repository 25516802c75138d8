"""Reports over a stored index result."""

from __future__ import annotations

import pytest

from basketindex.operators import reports
from basketindex.plans.feed_queries import clean_feeds

from feeds_builder import day, feeds
from test_indices import BASE, CATEGORIES, GOLDEN_PRODUCTS, NEXT, golden_lines


@pytest.fixture(scope="module")
def result(spark):
    return clean_feeds(feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())).index_result(BASE)


def test_head_and_tail_overlap_below_ten_points(result):
    rows = reports.series_head_tail(reports.total_series(result)).collect()
    assert sorted((r["part"], r["date"].isoformat()) for r in rows) == [
        ("head", BASE), ("head", NEXT), ("tail", BASE), ("tail", NEXT)]


def test_empty_type_list_means_no_filter(result):
    everything = reports.result_slice(result, None, None, None, None, []).count()
    assert everything == result.count() == 24
    two = reports.result_slice(result, "category", 101, BASE, NEXT, ["laspeyres", "fisher"]).collect()
    assert [(r["date"].isoformat(), r["index_type"]) for r in two] == [
        (BASE, "fisher"), (BASE, "laspeyres"), (NEXT, "fisher"), (NEXT, "laspeyres")]


def test_trend_table_has_a_column_per_type(result):
    rows = reports.trend_table(result, "total", 0).collect()
    assert [r["date"] for r in rows] == [day(BASE), day(NEXT)]
    assert rows[1]["paasche"] >= rows[1]["fisher"] >= rows[1]["laspeyres"]
    assert rows[1]["category_name"] == "ALL"


def test_top_categories_and_wide_comparison(result):
    top = reports.top_categories(result, "fisher", 2).collect()
    assert [(r["rank"], r["category_id"]) for r in top] == [(1, 101), (2, 102)]
    long = reports.category_comparison(result, "fisher", 2)
    wide = reports.comparison_table(long, [101, 102]).collect()
    assert len(wide) == 2 and wide[0]["101"] == pytest.approx(1.0)
    everyone = reports.top_categories(result, "fisher", None).collect()
    assert [r["category_id"] for r in everyone] == [101, 102, 201]


def test_summary_range_and_counts(result):
    summary = reports.result_summary(result).first()
    assert (summary["rows"], summary["dates"]) == (24, 2)
    span = reports.result_date_range(result).first()
    assert (span["min_date"], span["max_date"]) == (day(BASE), day(NEXT))
    counts = {r["index_type"]: r["rows"] for r in reports.type_counts(result).collect()}
    assert counts == {"laspeyres": 2, "paasche": 2, "fisher": 2}
    cats = [(r["category_id"], r["category_name"]) for r in reports.available_categories(result).collect()]
    assert cats == [(101, "grain"), (102, "oil"), (201, "drink")]
