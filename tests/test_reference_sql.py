"""Each feed-level query against its reference SQL (DuckDB) on the smallest tables."""

from __future__ import annotations

import pytest

from basketindex.plans import feed_queries, reference_sql, table_queries

from compare import diff_rows, duckdb_over, rows_of_spark, rows_of_sql

FEED_CASES = {
    "conform_columns": "CONFORMED_PRICE_LINES",
    "clean_text": "CLEANED_NAMES",
    "coerce_ints": "COERCED_PRODUCT_IDS",
    "coerce_floats": "COERCED_PRICES",
    "coerce_dates": "COERCED_CHANGE_DATES",
    "clean_categories": "CLEAN_CATEGORIES",
    "clean_products": "CLEAN_PRODUCTS",
    "clean_prices": "CLEAN_PRICES",
    "rejected_price_lines": "REJECTED_PRICE_LINES",
    "snapshot_duplicates": "SNAPSHOT_DUPLICATES",
    "price_file_selection": "PRICE_FILE_SELECTION",
    "price_load_report": "PRICE_LOAD_REPORT",
    "valid_prices": "VALID_PRICES",
    "price_date_range": "PRICE_DATE_RANGE",
    "daily_geometric_price": "DAILY_GEOMETRIC_PRICE",
    "product_category_conflicts": "PRODUCT_CATEGORY_CONFLICTS",
    "base_basket": "BASE_BASKET",
    "matched_sample": "MATCHED_SAMPLE",
    "resolve_base_date": "RESOLVED_BASE_DATES",
    "all_indices": "ALL_INDICES",
    "laspeyres_total": "LASPEYRES_TOTAL",
    "paasche_category": "PAASCHE_CATEGORY",
    "fisher_category": "FISHER_CATEGORY",
    "degenerate_guards": "DEGENERATE_GUARDS",
    "matched_coverage": "MATCHED_COVERAGE",
}

TABLE_CASES = {
    "full_import": "IMPORTED_TABLE_COUNTS",
    "import_prices": "IMPORTED_PRICES_SUMMARY",
    "compute_indices_for_date": "COMPUTE_INDICES_FOR_DATE",
    "replace_result_date": "REPLACED_RESULT_DATE",
    "recompute_affected_dates": "RECOMPUTED_LATE_DATES",
    "export_indices_csv": "ALL_INDICES",
    "result_slice": "RESULT_SLICE",
    "total_trend_table": "TOTAL_TREND_TABLE",
    "top_categories": "TOP_CATEGORIES",
    "category_comparison": "CATEGORY_COMPARISON",
    "series_head_tail": "SERIES_HEAD_TAIL",
    "fisher_from_stored": "FISHER_FROM_STORED",
}


@pytest.fixture(scope="module")
def duck(small_tables):
    return duckdb_over(small_tables)


@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_query_matches_reference(spark, small_tables, duck, name):
    got = rows_of_spark(getattr(feed_queries, name)(spark, small_tables))
    want = rows_of_sql(duck, getattr(reference_sql, FEED_CASES[name]))
    assert diff_rows(got, want) is None


@pytest.mark.parametrize("name", sorted(TABLE_CASES))
def test_table_query_matches_reference(spark, small_tables, duck, name):
    got = rows_of_spark(getattr(table_queries, name)(spark, small_tables))
    want = rows_of_sql(duck, getattr(reference_sql, TABLE_CASES[name]))
    assert diff_rows(got, want) is None


def test_paasche_fisher_laspeyres_order_holds(spark, small_tables):
    assert table_queries.index_order_check(spark, small_tables).count() == 0
