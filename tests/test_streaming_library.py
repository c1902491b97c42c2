"""Streaming transformations equal their batch meaning; the changelog sink is exactly once on replay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import fixture
from compare import assert_same, duck, spark_rows
from mercato.plans import revenue
from mercato.sources.tables import Tables
from mercato.streaming import jobs
from mercato.streaming.sinks import changelog_writer, latest_rows


def test_stream_transformations_match_batch_reports(spark, sf01):
    t = Tables.read(spark, sf01)
    monthly = jobs.monthly_revenue(t.order_payment, t.purchase_orders)
    expected = revenue.monthly_metrics(t)
    want = expected.select("order_year", "order_month", "total_revenue", "total_orders")
    assert spark_rows(monthly) == spark_rows(want)
    assert_same(
        jobs.daily_orders(t.purchase_orders),
        duck(sf01),
        "SELECT CAST(order_purchase_ts AS DATE) AS purchase_date, order_sts, count(*) AS orders "
        "FROM purchase_orders GROUP BY 1, 2",
    )


def test_alerts_are_late_deliveries_only(spark, sf01):
    t = Tables.read(spark, sf01)
    alerts = jobs.late_delivery_alerts(t.purchase_orders)
    assert alerts.where(F.col("order_dlvrd_cust_ts") <= F.col("order_estmt_dlvry_ts")).count() == 0
    assert alerts.where(F.col("days_late") < 0).count() == 0


def test_changelog_replay_is_exactly_once(spark):
    out = tempfile.mkdtemp(prefix="changelog-", dir="/tmp")
    write = changelog_writer(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("a", 5)], "k string, n long")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # a replayed batch overwrites its own folder
    assert sorted(tuple(r) for r in latest_rows(spark, out, ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_orders_paid_before_delivery_count_once_delivered(spark):
    t = fixture.tables(spark)
    run = tempfile.mkdtemp(prefix="revenue-", dir="/tmp")
    feed, out, checkpoint = f"{run}/feed", f"{run}/out", f"{run}/checkpoint"
    on_the_way = t.purchase_orders.withColumn("order_sts", F.lit("shipped"))
    t.order_payment.write.parquet(feed)
    jobs.start_monthly_revenue(spark, feed, out, checkpoint).awaitTermination()
    assert jobs.read_monthly_revenue(spark, out, on_the_way).count() == 0
    t.order_payment.write.mode("append").parquet(feed)  # every row is sent again
    jobs.start_monthly_revenue(spark, feed, out, checkpoint).awaitTermination()
    want = revenue.monthly_metrics(t).select("order_year", "order_month", "total_revenue", "total_orders")
    assert spark_rows(jobs.read_monthly_revenue(spark, out, t.purchase_orders)) == spark_rows(want)
