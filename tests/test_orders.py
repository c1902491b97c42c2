"""Order table, lifecycle audit and product reviews on rows worked out by hand; exports by name."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

import fixture
from compare import assert_frames_close
from mercato.plans import orders
from mercato.plans.export import STANDARD_EXPORT, SharedTables, export_reports, reports


def test_order_fact(spark):
    got = {r.order_id: tuple(r)[3:] for r in orders.order_fact(fixture.tables(spark)).collect()}
    assert len(got) == 8
    assert got["o1"] == ("u1", None, 2, 1, D("110.00"), 3, D("110.00"), 2, 5.0, 5, False)
    assert got["o4"] == ("u3", None, 1, 1, None, 0, None, 1, 4.0, 4, None)
    assert got["o6"] == ("u4", None, 1, 1, D("999.00"), 1, D("999.00"), 1, 1.0, None, None)
    assert got["o7"][-2:] == (22, True)


def test_lifecycle_problems(spark):
    made_up = """order_id,cust_id,order_sts,order_purchase_ts,order_approved_ts,order_dlvrd_carrier_ts,order_dlvrd_cust_ts
o1,c1,delivered,2018-01-02 00:00:00,2018-01-01 00:00:00,2018-01-01 00:00:00,2018-01-01 12:00:00
o2,c1,shipped,2018-01-01 00:00:00,2018-01-03 00:00:00,2018-01-02 00:00:00,2018-01-01 12:00:00
o9,c1,delivered,2018-01-01 00:00:00,,,
o3,c1,,2018-01-01 00:00:00,2018-01-01 00:00:00,,"""
    found = orders.audit_order_lifecycle(fixture.tables(spark, purchase_orders=made_up)).collect()
    assert sorted((r.order_id, r.problem) for r in found) == [
        ("o1", "approved_before_purchase"),
        ("o1", "delivered_before_purchase"),
        ("o2", "carrier_before_approval"),
        ("o2", "delivered_before_carrier"),
        ("o2", "time_without_delivered"),
        ("o9", "delivered_without_items"),
        ("o9", "delivered_without_payment"),
        ("o9", "delivered_without_time"),
    ]


def test_reviews_count_for_products_bought_alone(spark):
    got = orders.product_review_scores(fixture.tables(spark)).orderBy("prod_id").collect()
    assert [tuple(r) for r in got] == [
        ("p1", "cat_a", 2, 3, D("4.67"), D("0.00")),
        ("p2", "cat_b", 1, 1, D("2.00"), D("100.00")),
        ("p3", None, 1, 1, D("3.00"), D("0.00")),
        ("p4", "cat_a", 1, 1, D("1.00"), D("100.00")),
    ]


def test_exports_are_written_in_full_and_replaced(spark, tmp_path):
    t, out = fixture.tables(spark), str(tmp_path / "out")
    for _ in range(2):
        done = export_reports(t, names=["order_status_summary", "split_payments"], out=out)
        assert {r.report: r.rows for r in done.collect()} == {"order_status_summary": 2, "split_payments": 3}
    assert spark.read.parquet(f"{out}/order_status_summary").count() == 2
    assert len(STANDARD_EXPORT) == 30 and set(STANDARD_EXPORT) <= set(reports())


def test_an_unknown_name_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(KeyError, match="no_such_report"):
        export_reports(fixture.tables(spark), names=["split_payments", "no_such_report"], out=str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_exported_reports_share_one_shuffle_by_order(spark):
    t = fixture.tables(spark)
    # Made-up repeats: every order and customer row twice, so that keys are not unique.
    t = t.replace(purchase_orders=t.purchase_orders.union(t.purchase_orders), customers=t.customers.union(t.customers))
    shared = SharedTables(t)
    try:
        for name in ("multi_seller_orders", "payment_type_by_month", "customer_profile", "top_categories", "rfm_segments"):
            report = reports()[name]
            assert_frames_close(report(t), report(shared.tables))
        for name in ("multi_seller_orders", "payment_type_by_month", "cumulative_monthly_revenue"):
            plan = reports()[name](shared.tables)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(order_id" not in plan
    finally:
        shared.forget()
    assert not spark.catalog.listTables()
