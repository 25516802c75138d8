"""Index values on hand-built feeds with known answers."""

from __future__ import annotations

import math

import pytest

from basketindex.operators import base_date as base_ops
from basketindex.plans import jobs
from basketindex.plans.feed_queries import clean_feeds
from basketindex.plans.store import Store, new_store_folder

from feeds_builder import day, feeds

BASE = "2025-05-17"
NEXT = "2025-05-18"
CATEGORIES = [(101, "grain"), (102, "oil"), (201, "drink"), (1, "food")]
GOLDEN_PRODUCTS = [(1001, 101, 0.05, BASE), (1002, 101, 0.04, BASE), (1003, 102, 0.03, BASE),
                   (1004, 102, 0.02, BASE), (2001, 201, 0.08, BASE)]
GOLDEN_PRICES = {1001: (101, 25.5, 26.0), 1002: (101, 19.0, 18.8), 1003: (102, 5.2, 4.8),
                 1004: (102, 8.0, 8.5), 2001: (201, 99.0, 95.0)}


def golden_lines(skip_next=()):
    lines, n = [], 0
    for pid, (cat, p0, p1) in GOLDEN_PRICES.items():
        n += 1
        lines.append((1, n, pid, cat, p0, BASE))
        if pid not in skip_next:
            n += 1
            lines.append((1, n, pid, cat, p1, NEXT))
    return lines


def values(result):
    return {(r["date"].isoformat(), r["index_level"], r["category_id"], r["index_type"]): r["index_value"]
            for r in result.collect()}


def compute(spark, products=GOLDEN_PRODUCTS, lines=None, categories=CATEGORIES, base=BASE):
    raw = feeds(spark, categories, products, golden_lines() if lines is None else lines)
    return clean_feeds(raw).index_result(base)


def test_golden_values(spark):
    got = values(compute(spark))
    assert len(got) == 24
    assert all(v == pytest.approx(1.0, abs=1e-12) for k, v in got.items() if k[0] == BASE)
    expected = {
        ("total", 0): (0.970304742, 0.970906259, 0.970605454),
        ("category", 101): (1.008353808, 1.008564526, 1.008459161),
        ("category", 102): (0.993670886, 0.998560755, 0.996112820),
        ("category", 201): (0.959595960, 0.959595960, 0.959595960),
    }
    for (level, cat), (lasp, paas, fish) in expected.items():
        assert got[(NEXT, level, cat, "laspeyres")] == pytest.approx(lasp, abs=5e-9)
        assert got[(NEXT, level, cat, "paasche")] == pytest.approx(paas, abs=5e-9)
        assert got[(NEXT, level, cat, "fisher")] == pytest.approx(fish, abs=5e-9)
    assert not any(k[2] in (1, 2, 3) and k[1] == "category" for k in got)


def test_names_and_long_form(spark):
    rows = compute(spark).collect()
    names = {(r["index_level"], r["category_id"]): r["category_name"] for r in rows}
    assert names[("total", 0)] == "ALL"
    assert names[("category", 101)] == "grain"
    assert {r["base_date"].isoformat() for r in rows} == {BASE}


def test_geometric_mean_ignores_unusable_prices(spark):
    # Made-up observations of one product on one day: 4, 9, 0, -1 and a missing price.
    lines = [(1, i + 1, 7, 101, p, BASE) for i, p in enumerate([4, 9, 0, -1, None])]
    raw = feeds(spark, CATEGORIES, [(7, 101, 1.0, BASE)], lines)
    daily = clean_feeds(raw).daily_prices().collect()
    assert len(daily) == 1
    assert daily[0]["price"] == pytest.approx(6.0)
    assert daily[0]["observations"] == 2


def test_two_products_textbook_case(spark):
    products = [(1, 101, 1, BASE), (2, 101, 1, BASE)]
    lines = [(1, 1, 1, 101, 10, BASE), (1, 2, 2, 101, 10, BASE),
             (1, 3, 1, 101, 20, NEXT), (1, 4, 2, 101, 5, NEXT)]
    got = values(compute(spark, products, lines))
    assert got[(NEXT, "total", 0, "laspeyres")] == pytest.approx(1.25)
    assert got[(NEXT, "total", 0, "paasche")] == pytest.approx(1.7)
    assert got[(NEXT, "total", 0, "fisher")] == pytest.approx(1.457737974, abs=1e-9)


def test_missing_current_price_leaves_the_sample(spark):
    got = values(compute(spark, lines=golden_lines(skip_next=(2001,))))
    assert got[(NEXT, "total", 0, "laspeyres")] == pytest.approx(1.006380264, abs=5e-9)
    assert got[(NEXT, "total", 0, "paasche")] == pytest.approx(1.007236891, abs=5e-9)
    assert got[(NEXT, "total", 0, "fisher")] == pytest.approx(1.006808486, abs=5e-9)
    assert (NEXT, "category", 201, "fisher") not in got


def test_zero_weight_missing_base_and_early_dates_are_left_out(spark):
    products = [(1, 101, 0.0, BASE), (2, 101, 1.0, BASE), (3, 101, 1.0, BASE)]
    lines = [(1, 1, 1, 101, 10, BASE), (1, 2, 1, 101, 20, NEXT),      # weight 0
             (1, 3, 2, 101, 10, NEXT),                                # no base price
             (1, 4, 3, 101, 10, BASE), (1, 5, 3, 101, 30, NEXT),
             (1, 6, 3, 101, 99, "2025-05-16")]                        # before the base
    got = values(compute(spark, products, lines))
    assert got[(NEXT, "total", 0, "laspeyres")] == pytest.approx(3.0)
    assert not any(k[0] == "2025-05-16" for k in got)


def test_product_in_two_categories_on_base_date(spark):
    lines = [(1, 1, 1, 101, 10, BASE), (1, 2, 1, 102, 20, BASE)]
    got = values(compute(spark, [(1, 101, 1.0, BASE)], lines))
    assert got[(BASE, "total", 0, "laspeyres")] == pytest.approx(1.0)
    assert got[(BASE, "total", 0, "paasche")] == pytest.approx(1.25)


def test_unknown_and_zero_categories(spark):
    products = [(1, 0, 1.0, BASE), (2, 555, 1.0, BASE)]
    lines = [(1, 1, 1, "bad", 10, BASE), (1, 2, 2, 555, 10, BASE)]
    rows = compute(spark, products, lines).collect()
    cats = {(r["index_level"], r["category_id"]): r["category_name"] for r in rows}
    assert cats[("category", 0)] == ""
    assert cats[("category", 555)] == ""
    assert cats[("total", 0)] == "ALL"


def test_base_resolution(spark):
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())
    clean = clean_feeds(raw)
    early = base_ops.resolve_base(clean.valid_prices(), clean.products, "2025-01-01")
    assert early.resolved_base == day(BASE) and early.usable
    late_snapshot = [(p, c, w, "2025-06-01") for p, c, w, _ in GOLDEN_PRODUCTS]
    raw = feeds(spark, CATEGORIES, late_snapshot, golden_lines())
    clean = clean_feeds(raw)
    moved = base_ops.resolve_base(clean.valid_prices(), clean.products, BASE)
    assert moved.resolved_base == day(BASE) and not moved.usable


def test_compute_refuses_an_unusable_base(spark):
    late_snapshot = [(p, c, w, "2025-06-01") for p, c, w, _ in GOLDEN_PRODUCTS]
    raw = feeds(spark, CATEGORIES, late_snapshot, golden_lines())
    store = Store(spark, new_store_folder(spark, "test-unusable"))
    jobs.full_import(raw, store)
    with pytest.raises(jobs.ComputeError):
        jobs.compute_indices_all(store, BASE)
    assert store.read("index_result").count() == 0


def test_latest_recompute_equals_full_result(spark):
    raw = feeds(spark, CATEGORIES, GOLDEN_PRODUCTS, golden_lines())
    store = Store(spark, new_store_folder(spark, "test-latest"))
    jobs.full_import(raw, store)
    full = values(jobs.compute_indices_all(store, BASE))
    latest = values(jobs.compute_latest(store, BASE))
    assert latest == {k: v for k, v in full.items() if k[0] == NEXT}
    assert values(jobs.stored_result(store)) == full
    assert math.isclose(full[(NEXT, "total", 0, "fisher")], 0.970605454, abs_tol=5e-9)


def test_several_bases_in_one_plan_equal_one_plan_per_base(spark):
    from basketindex.operators import indices

    products = GOLDEN_PRODUCTS + [(p, c, w, NEXT) for p, c, w, _ in GOLDEN_PRODUCTS]
    raw = feeds(spark, CATEGORIES, products, golden_lines())
    clean = clean_feeds(raw)
    together = indices.multi_base_index_result(clean.daily_prices(), clean.products,
                                               clean.categories, [BASE, NEXT])
    one_by_one = clean.index_result(BASE).unionByName(clean.index_result(NEXT))
    key = lambda r: (r["base_date"], r["date"], r["index_level"], r["category_id"], r["index_type"])
    got = {key(r): r["index_value"] for r in together.collect()}
    want = {key(r): r["index_value"] for r in one_by_one.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
