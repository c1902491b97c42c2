"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

import pytest

from compare import duck
from mercato.plans import approximate


def _by_key(rows, key):
    return {r[key]: r for r in rows}


def _rank_ok(values: list[float], v: float, q: float, slack: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_distinct_customers_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = duck(root).sql(
        """SELECT date_trunc('month', o.order_purchase_ts) AS m, count(*) AS orders,
                  count(DISTINCT c.cust_unique_id) AS people
           FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
           WHERE o.order_sts = 'delivered' AND o.order_purchase_ts IS NOT NULL GROUP BY 1"""
    ).fetchall()
    got = {r.order_month: r for r in approximate.approx_monthly_distinct_customers(spark, root).collect()}
    assert len(got) == len(exact)
    for month, orders, people in exact:
        row = got[month]
        assert row.orders == orders
        assert abs(row.approx_customers - people) <= 0.05 * people
        assert row.approx_customers <= orders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_time_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = duck(root).sql(
        """SELECT date_trunc('month', order_purchase_ts) AS m,
                  CAST(order_dlvrd_cust_ts AS DATE) - CAST(order_purchase_ts AS DATE) AS days
           FROM purchase_orders
           WHERE order_sts = 'delivered' AND order_purchase_ts IS NOT NULL AND order_dlvrd_cust_ts IS NOT NULL"""
    ).fetchall()
    per_month: dict = {}
    for m, days in rows:
        per_month.setdefault(m, []).append(days)
    got = approximate.approx_delivery_time_quantiles(spark, root).collect()
    assert len(got) == len(per_month)
    for r in got:
        values = per_month[r.order_month]
        assert r.orders == len(values)
        assert _rank_ok(values, r.p50_days, 0.5) and _rank_ok(values, r.p90_days, 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_price_quartiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = duck(root).sql(
        """SELECT p.prod_catg_nm, i.price
           FROM order_item i
           JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
           JOIN products p ON p.prod_id = i.prod_id AND p.prod_catg_nm IS NOT NULL
           WHERE i.price IS NOT NULL"""
    ).fetchall()
    per_category: dict = {}
    for c, price in rows:
        per_category.setdefault(c, []).append(float(price))
    got = approximate.approx_category_price_quantiles(spark, root).collect()
    assert len(got) == len(per_category)
    for r in got:
        values = per_category[r.prod_catg_nm]
        assert r.items == len(values)
        assert r.p25_price <= r.p50_price <= r.p75_price
        for q, v in ((0.25, r.p25_price), (0.5, r.p50_price), (0.75, r.p75_price)):
            assert _rank_ok(values, float(v), q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_sellers_are_the_heavy_hitters(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = dict(
        duck(root).sql("SELECT seller_id, count(*) FROM order_item WHERE seller_id IS NOT NULL GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    got = approximate.approx_top_sellers(spark, root).collect()
    ids = [r.seller_id for r in got]
    assert len(ids) == len(set(ids))
    for seller, n in counts.items():
        if n >= 0.02 * total:
            assert seller in ids
        if n < 0.005 * total:
            assert seller not in ids
    for r in got:
        assert abs(r.approx_items - counts[r.seller_id]) <= 0.005 * total
