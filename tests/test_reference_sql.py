"""Every report with reference SQL matches it in DuckDB, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from mercato.operators import quality
from mercato.plans import (
    addresses,
    baskets,
    customers,
    daily,
    delivery,
    geo,
    orders,
    payments,
    products,
    revenue,
    reviews,
    sellers,
)

CASES = [
    (revenue.order_revenue, revenue.ORDER_REVENUE_SQL),
    (revenue.monthly_revenue_growth, revenue.MONTHLY_REVENUE_GROWTH_SQL),
    (revenue.cumulative_monthly_revenue, revenue.CUMULATIVE_MONTHLY_REVENUE_SQL),
    (revenue.revenue_by_customer_state, revenue.REVENUE_BY_CUSTOMER_STATE_SQL),
    (customers.new_vs_repeat_customers, customers.NEW_VS_REPEAT_CUSTOMERS_SQL),
    (customers.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.revenue_share_by_customer_type, customers.REVENUE_SHARE_BY_CUSTOMER_TYPE_SQL),
    (customers.overall_repeat_rate, customers.OVERALL_REPEAT_RATE_SQL),
    (customers.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.customer_order_gaps, customers.CUSTOMER_ORDER_GAPS_SQL),
    (products.category_revenue, products.CATEGORY_REVENUE_SQL),
    (products.top_categories, products.TOP_CATEGORIES_SQL),
    (products.rank_products, products.RANK_PRODUCTS_SQL),
    (products.revenue_concentration, products.REVENUE_CONCENTRATION_SQL),
    (products.revenue_pareto_curve, products.REVENUE_PARETO_CURVE_SQL),
    (products.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (products.category_monthly_revenue, products.CATEGORY_MONTHLY_REVENUE_SQL),
    (products.freight_share_by_category, products.FREIGHT_SHARE_BY_CATEGORY_SQL),
    (products.basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL),
    (delivery.avg_delivery_time, delivery.AVG_DELIVERY_TIME_SQL),
    (delivery.delivery_rates, delivery.DELIVERY_RATES_SQL),
    (delivery.delivery_time_by_state, delivery.DELIVERY_TIME_BY_STATE_SQL),
    (delivery.late_rate_by_month, delivery.LATE_RATE_BY_MONTH_SQL),
    (delivery.fulfillment_stage_times, delivery.FULFILLMENT_STAGE_TIMES_SQL),
    (delivery.shipping_limit_breaches, delivery.SHIPPING_LIMIT_BREACHES_SQL),
    (delivery.delivery_lanes, delivery.DELIVERY_LANES_SQL),
    (payments.payment_method_breakdown, payments.PAYMENT_METHOD_BREAKDOWN_SQL),
    (payments.split_payments, payments.SPLIT_PAYMENTS_SQL),
    (payments.installment_analysis, payments.INSTALLMENT_ANALYSIS_SQL),
    (payments.payment_type_by_month, payments.PAYMENT_TYPE_BY_MONTH_SQL),
    (payments.installment_count_distribution, payments.INSTALLMENT_COUNT_DISTRIBUTION_SQL),
    (payments.payment_mismatch_by_month, payments.PAYMENT_MISMATCH_BY_MONTH_SQL),
    (reviews.review_revenue_correlation, reviews.REVIEW_REVENUE_CORRELATION_SQL),
    (reviews.revenue_by_review_score, reviews.REVENUE_BY_REVIEW_SCORE_SQL),
    (reviews.late_delivery_review_impact, reviews.LATE_DELIVERY_REVIEW_IMPACT_SQL),
    (reviews.review_comment_rate_by_score, reviews.REVIEW_COMMENT_RATE_BY_SCORE_SQL),
    (reviews.review_response_time, reviews.REVIEW_RESPONSE_TIME_SQL),
    (reviews.review_score_by_month, reviews.REVIEW_SCORE_BY_MONTH_SQL),
    (sellers.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
    (sellers.multi_seller_orders, sellers.MULTI_SELLER_ORDERS_SQL),
    (sellers.seller_monthly_revenue, sellers.SELLER_MONTHLY_REVENUE_SQL),
    (reviews.category_review_scores, reviews.CATEGORY_REVIEW_SCORES_SQL),
    (reviews.review_score_by_delivery_time, reviews.REVIEW_SCORE_BY_DELIVERY_TIME_SQL),
    (sellers.seller_activity_by_month, sellers.SELLER_ACTIVITY_BY_MONTH_SQL),
    (reviews.low_review_words, reviews.LOW_REVIEW_WORDS_SQL),
    (daily.open_orders_by_day, daily.OPEN_ORDERS_BY_DAY_SQL),
    (daily.unusual_sales_days, daily.UNUSUAL_SALES_DAYS_SQL),
    (baskets.product_pair_counts, baskets.PRODUCT_PAIR_COUNTS_SQL),
    (baskets.product_pair_support, baskets.PRODUCT_PAIR_SUPPORT_SQL),
    (addresses.customer_address_history, addresses.CUSTOMER_ADDRESS_HISTORY_SQL),
    (addresses.location_dimension, addresses.LOCATION_DIMENSION_SQL),
    (orders.order_fact, orders.ORDER_FACT_SQL),
    (orders.audit_order_lifecycle, orders.AUDIT_ORDER_LIFECYCLE_SQL),
    (orders.product_review_scores, orders.PRODUCT_REVIEW_SCORES_SQL),
    (geo.zip_centroids, geo.ZIP_CENTROIDS_SQL),
    (geo.seller_customer_distance, geo.SELLER_CUSTOMER_DISTANCE_SQL),
    (quality.audit_not_null, quality.AUDIT_NOT_NULL_SQL),
    (quality.audit_primary_keys, quality.AUDIT_PRIMARY_KEYS_SQL),
    (quality.audit_foreign_keys, quality.AUDIT_FOREIGN_KEYS_SQL),
    (quality.audit_column_types, quality.AUDIT_COLUMN_TYPES_SQL),
    (quality.audit_soft_references, quality.AUDIT_SOFT_REFERENCES_SQL),
    (quality.audit_zip_duplicates, quality.AUDIT_ZIP_DUPLICATES_SQL),
    (quality.audit_payment_totals, quality.AUDIT_PAYMENT_TOTALS_SQL),
    (quality.audit_review_scores, quality.AUDIT_REVIEW_SCORES_SQL),
    (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sf001(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)
