"""Properties that must hold on any data: agreeing totals, complementary shares, monotone curves,
and independence from session time zone and shuffle partitioning."""

from __future__ import annotations

from decimal import Decimal

import pytest

from compare import spark_rows
from mercato.plans import customers, delivery, payments, products, revenue
from mercato.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, data_dir, request):
    return Tables.read(spark, f"{data_dir}/{request.param}")


def _total(df, col):
    return sum((r[col] for r in df.collect() if r[col] is not None), Decimal(0))


def test_payment_revenue_agrees_across_reports(t):
    expected = _total(revenue.monthly_revenue_growth(t), "total_revenue")
    assert _total(payments.payment_method_breakdown(t), "total_revenue") == expected
    assert _total(payments.installment_analysis(t), "total_revenue") == expected
    assert _total(revenue.order_revenue(t), "order_revenue") == expected


def test_person_level_revenue_agrees(t):
    by_person = _total(customers.customer_lifetime_value(t), "total_revenue")
    assert _total(customers.new_vs_repeat_customers(t), "revenue") == by_person
    assert _total(customers.revenue_share_by_customer_type(t), "revenue") == by_person


def test_on_time_and_late_shares_add_to_100(t):
    row = delivery.delivery_rates(t).first()
    assert abs(row.on_time_dlvry_pct + row.late_dlvry_pct - 100) <= Decimal("0.01")


def test_pareto_curve_never_falls_and_starts_at_concentration(t):
    curve = sorted(products.revenue_pareto_curve(t).collect(), key=lambda r: r.decile)
    values = [r.revenue_pct for r in curve]
    assert all(a <= b + 1e-9 for a, b in zip(values, values[1:]))
    assert values[0] == pytest.approx(products.revenue_concentration(t).first().top_revenue_pct)


def test_results_do_not_depend_on_time_zone_or_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reports = [revenue.monthly_revenue_growth, customers.new_vs_repeat_customers, delivery.delivery_rates,
               products.rank_products, customers.cohort_retention]
    before = [spark_rows(fn(spark, root)) for fn in reports]
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = [spark_rows(fn(spark, root)) for fn in reports]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after
