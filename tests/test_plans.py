"""Plan shape: no Python evaluation, pruned scans, and no single-partition window over unbounded input."""

from __future__ import annotations

import re

import pytest

from mercato.operators import quality
from mercato.plans import approximate, customers, daily, delivery, geo, payments, products, revenue, reviews, sellers
from mercato.sources.tables import Tables

REPORTS = [
    *[getattr(quality, n) for n in quality.AUDITS],
    quality.quarantine_invalid_rows,
    revenue.monthly_revenue_growth, revenue.cumulative_monthly_revenue, revenue.revenue_by_customer_state,
    revenue.order_status_summary, revenue.order_revenue,
    customers.new_vs_repeat_customers, customers.repeat_purchase_rate, customers.customer_lifetime_value,
    customers.revenue_share_by_customer_type, customers.overall_repeat_rate, customers.customer_profile,
    customers.cohort_retention,
    products.category_revenue, products.top_categories, products.top_products_per_category,
    products.category_monthly_revenue, products.freight_share_by_category, products.basket_size_distribution,
    delivery.avg_delivery_time, delivery.delivery_rates, delivery.delivery_time_by_state, delivery.late_rate_by_month,
    delivery.fulfillment_stage_times, delivery.shipping_limit_breaches,
    payments.payment_method_breakdown, payments.split_payments, payments.installment_analysis,
    payments.payment_type_by_month, payments.installment_count_distribution, payments.payment_mismatch_by_month,
    reviews.review_revenue_correlation, reviews.revenue_by_review_score, reviews.late_delivery_review_impact,
    reviews.review_comment_rate_by_score, reviews.review_response_time, reviews.review_score_by_month,
    sellers.seller_scorecard, sellers.multi_seller_orders, sellers.seller_monthly_revenue,
    reviews.category_review_scores, reviews.review_score_by_delivery_time, delivery.delivery_lanes, geo.zip_centroids, geo.seller_customer_distance,
    approximate.approx_monthly_distinct_customers, approximate.approx_delivery_time_quantiles,
    approximate.approx_category_price_quantiles, approximate.approx_top_sellers,
    products.rank_products, products.revenue_concentration, products.revenue_pareto_curve,
    customers.rfm_segments, customers.customer_order_gaps,
    daily.open_orders_by_day, daily.unusual_sales_days, sellers.seller_activity_by_month, reviews.low_review_words,
]

# Reports whose unpartitioned window runs over an already aggregated, bounded input
# (days, months, payment methods, New/Repeat, basket sizes, order statuses).
BOUNDED_WINDOWS = {
    "monthly_revenue_growth", "cumulative_monthly_revenue", "payment_method_breakdown",
    "installment_analysis", "revenue_share_by_customer_type", "basket_size_distribution",
    "order_status_summary", "open_orders_by_day", "unusual_sales_days", "seller_activity_by_month",
    # global row numbers: offsets come from a window over one row per range partition
    "rank_products", "revenue_concentration", "revenue_pareto_curve", "rfm_segments",
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
UNPARTITIONED = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)")


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables.read(spark, sf01)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_and_only_bounded_global_windows(t, fn):
    text = plan(fn(t))
    assert not any(node in text for node in PYTHON_NODES)
    if UNPARTITIONED.search(text):
        assert fn.__name__ in BOUNDED_WINDOWS


def test_filters_and_columns_reach_the_scan(t):
    text = revenue.monthly_revenue_growth(t)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_sts,delivered)" in text
    scans = [line for line in text.split("\n") if "purchase_orders.parquet" in line]
    assert scans and all("order_dlvrd_cust_ts" not in line for line in scans)


def test_repeat_rate_finds_first_orders_without_sorting_orders(t):
    assert "SortAggregate" not in plan(customers.repeat_purchase_rate(t))


def test_window_detector_sees_the_monthly_window(t):
    assert UNPARTITIONED.search(plan(revenue.monthly_revenue_growth(t)))
    assert not UNPARTITIONED.search(plan(products.top_products_per_category(t)))


# Tables a report legitimately reads twice: orders are both a child and a parent of foreign keys,
# and the heavy-hitter threshold is a plain count of the items.
SCANNED_TWICE = {("audit_foreign_keys", "purchase_orders"), ("approx_top_sellers", "order_item")}


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_each_table_is_read_once(t, fn):
    scans = re.findall(r"/(\w+)\.parquet", plan(fn(t)))
    for table in set(scans):
        allowed = 2 if (fn.__name__, table) in SCANNED_TWICE else 1
        assert scans.count(table) <= allowed, (fn.__name__, table, scans.count(table))
