"""Hand-computed results of the business reports on the eight-order fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

import fixture
from mercato.plans import customers, delivery, payments, products, revenue, reviews


@pytest.fixture(scope="module")
def t(spark):
    return fixture.tables(spark)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def got(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_monthly_revenue_growth(t):
    assert got(revenue.monthly_revenue_growth(t), "order_year", "order_month") == [
        (2017, 12, D("200.01"), 3, pytest.approx(66.67), None),
        (2018, 1, D("100.00"), 1, 100.0, D("-50.00")),
        (2018, 3, D("325.00"), 2, 162.5, D("225.00")),
    ]


def test_new_vs_repeat_customers_breaks_first_order_ties_by_order_id(t):
    assert got(customers.new_vs_repeat_customers(t)) == [
        (ts("2017-12-01"), "New", 2, D("150.01")),
        (ts("2017-12-01"), "Repeat", 1, D("50.00")),
        (ts("2018-01-01"), "New", 1, D("100.00")),
        (ts("2018-03-01"), "New", 1, D("300.00")),
        (ts("2018-03-01"), "Repeat", 1, D("25.00")),
    ]


def test_repeat_purchase_rate_truncates_and_counts_people_once(t):
    assert got(customers.repeat_purchase_rate(t), "order_month") == [
        (ts("2017-12-01"), 1, 3, 33),
        (ts("2018-01-01"), 1, 0, 100),
        (ts("2018-03-01"), 1, 1, 100),
    ]


def test_customer_lifetime_value(t):
    assert got(customers.customer_lifetime_value(t), "cust_unique_id") == [
        ("u1", D("160.00"), ts("2017-12-05 23:00:00"), ts("2017-12-20 10:00:00")),
        ("u2", D("40.01"), ts("2017-12-31 23:59:59"), ts("2017-12-31 23:59:59")),
        ("u3", D("100.00"), ts("2018-01-15 12:00:00"), ts("2018-01-15 12:00:00")),
        ("u4", D("325.00"), ts("2018-03-03 10:00:00"), ts("2018-03-03 10:00:00")),
    ]


def test_category_revenue_rounds_half_away_from_zero(t):
    assert got(products.category_revenue(t)) == [
        ("cat_a", "alpha", 3, 4, D("133.33"), D("400.00")),
        ("cat_b", None, 2, 2, D("45.01"), D("90.01")),
    ]


def test_revenue_concentration(t):
    assert got(products.revenue_concentration(t))[0][0] == pytest.approx(47.153705, abs=1e-6)


def test_avg_delivery_time_uses_calendar_days(t):
    assert got(delivery.avg_delivery_time(t)) == [(D("9.17"),)]


def test_delivery_rates_compare_full_timestamps(t):
    assert got(delivery.delivery_rates(t)) == [(D("60.00"), D("40.00"))]


def test_payment_method_breakdown_sorted_by_revenue_ascending(t):
    assert got(payments.payment_method_breakdown(t)) == [
        ("debit_card", 1, 1, D("50.00"), D("50.00"), D("8.00")),
        ("voucher", 2, 3, D("55.00"), D("27.50"), D("8.80")),
        ("credit_card", 4, 4, D("520.01"), D("130.00"), D("83.20")),
    ]


def test_installment_analysis_counts_zero_and_null_as_single(t):
    assert got(payments.installment_analysis(t), "payment_type") == [
        ("installment", 2, D("410.00"), D("65.60"), D("205.00")),
        ("single-payment", 4, D("215.01"), D("34.40"), D("53.75")),
    ]


def test_review_revenue_correlation(t):
    assert got(reviews.review_revenue_correlation(t))[0][0] == pytest.approx(-0.162390, abs=1e-6)


def test_revenue_by_review_score_counts_review_rows(t):
    assert got(reviews.revenue_by_review_score(t), "review_score") == [
        ("1", 2, 162.5),
        ("2", 1, 50.0),
        ("3", 1, 100.0),
        ("5", 2, 110.0),
    ]


def test_late_delivery_review_impact(t):
    assert got(reviews.late_delivery_review_impact(t), "delivery_tag") == [
        ("late", 2, D("1.50")),
        ("ontime", 2, D("3.67")),
    ]


def test_revenue_figures_agree_across_reports(t):
    total = D("625.01")
    assert sum(r[2] for r in got(revenue.monthly_revenue_growth(t))) == total
    assert sum(r[3] for r in got(customers.new_vs_repeat_customers(t))) == total
    assert sum(r[1] for r in got(customers.customer_lifetime_value(t))) == total
    assert sum(r[3] for r in got(payments.payment_method_breakdown(t))) == total
    assert sum(r[2] for r in got(payments.installment_analysis(t))) == total


def test_constant_scores_give_null_correlation(spark):
    every_five = "\n".join(
        [fixture.CSV["order_review"].splitlines()[0]]
        + [",".join(line.split(",")[:2] + ["5"]) for line in fixture.CSV["order_review"].splitlines()[1:]]
    )
    t = fixture.tables(spark, order_review=every_five)
    assert got(reviews.review_revenue_correlation(t)) == [(None,)]


def test_no_delivered_orders_give_nulls_not_errors(spark):
    cancelled = fixture.CSV["purchase_orders"].replace(",delivered,", ",canceled,")
    t = fixture.tables(spark, purchase_orders=cancelled)
    assert got(products.revenue_concentration(t)) == [(None,)]
    assert got(delivery.avg_delivery_time(t)) == [(None,)]
    assert got(delivery.delivery_rates(t)) == [(None, None)]
    assert got(reviews.review_revenue_correlation(t)) == [(None,)]
    assert got(revenue.monthly_revenue_growth(t)) == []


def test_zero_payment_gives_null_growth_after_it(spark):
    zeroed = fixture.CSV["order_payment"].replace("o5,1,credit_card,0,100.00", "o5,1,credit_card,0,0.00")
    t = fixture.tables(spark, order_payment=zeroed)
    rows = got(revenue.monthly_revenue_growth(t), "order_year", "order_month")
    assert [r[5] for r in rows] == [None, D("-100.00"), None]


def test_null_purchase_time_forms_a_last_month(spark):
    no_time = fixture.CSV["purchase_orders"].replace("o1,c1,delivered,2017-12-05 23:00:00", "o1,c1,delivered,")
    t = fixture.tables(spark, purchase_orders=no_time)
    rows = got(revenue.monthly_revenue_growth(t))
    assert rows[-1][:2] == (None, None)
    tagged = got(customers.new_vs_repeat_customers(t))
    assert (ts("2017-12-01"), "New", 2, D("90.01")) in tagged
    assert (None, "Repeat", 1, D("110.00")) in tagged


@pytest.mark.parametrize("count,kept", [(10, 1), (11, 2)])
def test_top_ten_percent_rounds_the_cut_up(spark, count, kept):
    lines = ["order_id,order_item_id,prod_id,seller_id,price,freight_val"]
    lines += [f"o1,{i},q{i:02d},s1,{10 + i}.00,1.00" for i in range(1, count + 1)]
    t = fixture.tables(spark, order_item="\n".join(lines))
    assert products.top_percent_products(t, 10).count() == kept
