"""Properties of the indices on random small panels (Hypothesis)."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketindex.plans.feed_queries import clean_feeds

from feeds_builder import feeds

BASE, LATER = "2025-05-17", "2025-05-20"
CATEGORIES = [(101, "a"), (102, "b")]

panel = st.lists(
    st.tuples(st.integers(1, 6),                      # product
              st.sampled_from([101, 102]),            # category
              st.floats(0.01, 5.0),                   # weight
              st.floats(0.5, 500.0),                  # base price
              st.floats(0.5, 500.0)),                 # later price
    min_size=1, max_size=8, unique_by=lambda t: t[0])


def _indices(spark, rows, weight_scale=1.0, price_scale=1.0):
    products = [(p, c, w * weight_scale, BASE) for p, c, w, _, _ in rows]
    lines = []
    for i, (p, c, _, p0, p1) in enumerate(rows):
        lines.append((1, 2 * i + 1, p, c, p0, BASE))
        lines.append((1, 2 * i + 2, p, c, p1 * price_scale, LATER))
    result = clean_feeds(feeds(spark, CATEGORIES, products, lines)).index_result(BASE)
    return {(r["date"].isoformat(), r["index_level"], r["category_id"], r["index_type"]): r["index_value"]
            for r in result.collect()}


def _groups(values):
    return {k[:3] for k in values}


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=panel)
def test_paasche_fisher_laspeyres_order(spark, rows):
    got = _indices(spark, rows)
    for g in _groups(got):
        lasp, paas, fish = (got[g + (t,)] for t in ("laspeyres", "paasche", "fisher"))
        assert paas >= fish * (1 - 1e-12)
        assert fish >= lasp * (1 - 1e-12)


@SETTINGS
@given(rows=panel, scale=st.floats(0.1, 10.0))
def test_scaling_weights_changes_nothing(spark, rows, scale):
    base = _indices(spark, rows)
    scaled = _indices(spark, rows, weight_scale=scale)
    assert base.keys() == scaled.keys()
    for k, v in base.items():
        assert scaled[k] == pytest.approx(v, rel=1e-9)


@SETTINGS
@given(rows=panel, k=st.floats(0.2, 5.0))
def test_scaling_current_prices_scales_indices(spark, rows, k):
    base = _indices(spark, rows)
    scaled = _indices(spark, rows, price_scale=k)
    for key, v in base.items():
        expected = v if key[0] == BASE else v * k
        assert scaled[key] == pytest.approx(expected, rel=1e-9)


@SETTINGS
@given(rows=panel)
def test_base_date_is_one(spark, rows):
    got = _indices(spark, rows)
    for key, v in got.items():
        if key[0] == BASE:
            assert v == pytest.approx(1.0, rel=1e-12)
