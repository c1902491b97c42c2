"""Writing jobs: typed load with quarantine, facts, audit report, report publishing, upserts."""

from __future__ import annotations

import re
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import fixture
from compare import assert_same, duck
from mercato.operators.quality import AUDITS, QUARANTINE_INVALID_ROWS_SQL
from mercato.plans import jobs, revenue
from mercato.sources.merge import read_merged, upsert
from mercato.sources.tables import Tables


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="mercato-job-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_marketplace_tables_summary_matches_reference(spark, data_dir, folder, out):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.load_marketplace_tables(spark, root, out=out), duck(root), jobs.LOAD_MARKETPLACE_TABLES_SQL)


def test_load_writes_orders_by_status_and_collapses_copies(spark, data_dir, out):
    root = f"{data_dir}/odd"
    jobs.load_marketplace_tables(spark, root, out=out)
    orders = spark.read.parquet(f"{out}/tables/purchase_orders.parquet")
    assert "order_sts" in orders.columns
    payments = spark.read.parquet(f"{out}/tables/order_payment.parquet")
    loaded = payments.count()
    assert loaded == payments.distinct().count()
    again = jobs.load_marketplace_tables(spark, root, out=out).collect()
    assert spark.read.parquet(f"{out}/tables/order_payment.parquet").count() == loaded
    assert len(again) == 9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_item_fact_matches_reference(spark, data_dir, folder, out):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.order_item_fact(spark, root, out=out), duck(root), jobs.ORDER_ITEM_FACT_SQL)


def test_order_revenue_fact_is_written(spark, sf01, out):
    assert_same(jobs.write_order_revenue(spark, sf01, out=out), duck(sf01), revenue.ORDER_REVENUE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_status_summary(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(revenue.order_status_summary(spark, root), duck(root), revenue.ORDER_STATUS_SUMMARY_SQL)


def test_quality_audit_report_counts_every_audit(spark, sf01, out):
    assert_same(jobs.quality_audit_report(spark, sf01, out=out), duck(sf01), jobs.QUALITY_AUDIT_REPORT_SQL)
    summary = {r.audit: r.result_rows for r in jobs.quality_audit_report(spark, sf01, out=out).collect()}
    t = Tables.read(spark, sf01)
    assert summary == {name: audit(t).count() for name, audit in AUDITS.items()}
    assert summary["audit_not_null"] == 14 and summary["audit_column_types"] == 29


def test_publish_business_reports_replaces_on_rerun(spark, sf01, out):
    assert_same(jobs.publish_business_reports(spark, sf01, out=out), duck(sf01), jobs.PUBLISH_BUSINESS_REPORTS_SQL)
    first = {r.report: r.rows for r in jobs.publish_business_reports(spark, sf01, out=out).collect()}
    second = {r.report: r.rows for r in jobs.publish_business_reports(spark, sf01, out=out).collect()}
    assert len(first) == 13 and first == second
    t = Tables.read(spark, sf01)
    assert first == {name: report(t).count() for name, report in jobs.BUSINESS_REPORTS.items()}


def test_upsert_replaces_inserts_and_replays_cleanly(spark, out):
    t = fixture.tables(spark)
    orders = t.purchase_orders
    early = orders.where(F.col("order_id").isin("o1", "o2", "o3")).withColumn("order_sts", F.lit("shipped"))
    path = f"{out}/orders"
    upsert(early, path, "order_id")
    assert read_merged(spark, path).where(F.col("order_sts") == "shipped").count() == 3
    upsert(orders, path, "order_id")
    upsert(orders, path, "order_id")
    got = sorted(tuple(r) for r in read_merged(spark, path).select(*orders.columns).collect())
    assert got == sorted(tuple(r) for r in orders.collect())


def test_an_interrupted_merge_leaves_the_table_as_it_was(spark, out):
    orders = fixture.tables(spark).purchase_orders
    path = f"{out}/orders"
    upsert(orders.withColumn("order_sts", F.lit("old")), path, "order_id")
    stopping = F.when(F.col("order_id") == "o5", F.raise_error(F.lit("stopped"))).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="stopped"):
        upsert(orders.repartition(4).withColumn("order_sts", stopping), path, "order_id")
    # A merge killed before its end leaves files without the mark of a complete version.
    orders.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/version-0000000009-killed"
    )
    stored = read_merged(spark, path)
    assert stored.count() == orders.count() and stored.where("order_sts = 'old'").count() == orders.count()
    upsert(orders, path, "order_id")
    got = sorted(tuple(r) for r in read_merged(spark, path).select(*orders.columns).collect())
    assert got == sorted(tuple(r) for r in orders.collect())


def test_quarantine_is_written(spark, sf01, out):
    written = jobs.write_quarantine(spark, sf01, out=out)
    assert_same(written, duck(sf01), QUARANTINE_INVALID_ROWS_SQL)
    assert spark.read.parquet(out).count() == written.count() > 0


def test_load_survives_an_empty_orders_table(spark, out):
    header = fixture.CSV["purchase_orders"].strip().split("\n")[0]
    summary = jobs.load_marketplace_tables(fixture.tables(spark, purchase_orders=header), out=out).collect()
    assert {r.table_name: r.rows_loaded for r in summary}["purchase_orders"] == 0


def test_load_quarantines_conflicts_and_nulls_and_keeps_copies_once(spark, out):
    # Made-up faults: o2's payment repeated exactly (loaded once), o3's payment key reused by a
    # different row (both quarantined), a payment with no sequence number, and a repeated zip sample.
    payments = (
        fixture.CSV["order_payment"]
        + "\no2,1,debit_card,1,50.00"
        + "\no3,1,credit_card,1,99.99"
        + "\no4,,voucher,1,5.00"
    )
    geo = "zip_cd,latitude,longitude\n01001,-23.5,-46.6\n01001,-23.5,-46.6\n,-1,-1"
    t = fixture.tables(spark, order_payment=payments, geolocation=geo)
    summary = {r.table_name: r for r in jobs.load_marketplace_tables(t, out=out).collect()}
    pay = summary["order_payment"]
    assert (pay.rows_read, pay.rows_loaded, pay.rows_quarantined) == (12, 8, 3)
    geo_row = summary["geolocation"]
    assert (geo_row.rows_read, geo_row.rows_loaded, geo_row.rows_quarantined) == (3, 2, 1)
    bad = spark.read.parquet(f"{out}/quarantine").where("table_name = 'order_payment'")
    reasons = sorted((r.reason, r.copies) for r in bad.collect())
    assert reasons == [("key_conflict", 1), ("key_conflict", 1), ("null_in_not_null_column", 1)]
    loaded = spark.read.parquet(f"{out}/tables/order_payment.parquet")
    assert loaded.where("order_id = 'o2'").count() == 1


def test_load_leaves_rows_with_a_key_of_their_own_in_place(spark, out):
    orders = fixture.tables(spark).purchase_orders
    # Made-up repeats: one order twice as it is, another again with a different status, one without id twice.
    altered = orders.where("order_id = 'o2'").withColumn("order_sts", F.lit("lost"))
    unnamed = orders.where("order_id = 'o3'").withColumn("order_id", F.lit(None).cast("string"))
    rows = reduce(DataFrame.union, [orders, orders.where("order_id = 'o1'"), altered, unnamed, unnamed])
    checked = jobs._checked_rows(rows, orders.columns, ("order_id",), f"{out}/repeated")
    found = {(r.order_id, r.order_sts): (r._copies, r._variants) for r in checked.collect()}
    assert found.pop(("o1", "delivered")) == (2, 1) and found.pop((None, "delivered")) == (2, 1)
    assert found.pop(("o2", "delivered")) == found.pop(("o2", "lost")) == (1, 2)
    assert len(found) == orders.count() - 2 and set(found.values()) == {(1, 1)}
    assert spark.read.parquet(f"{out}/repeated").count() == 3


def test_reports_run_on_the_loaded_tables(spark, sf01, out):
    jobs.load_marketplace_tables(spark, sf01, out=out)
    loaded = Tables.read(spark, f"{out}/tables")
    text = revenue.monthly_revenue_growth(loaded)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.split("\n") if "purchase_orders.parquet" in line]
    assert scans and all(re.search(r"PartitionFilters: \[[^\]]*order_sts#\d+ = delivered", line) for line in scans)
    assert_same(revenue.monthly_revenue_growth(loaded), duck(sf01), revenue.MONTHLY_REVENUE_GROWTH_SQL)


def test_business_reports_agree_on_raw_and_loaded_tables(spark, sf01, out):
    from compare import assert_frames_close

    summary = jobs.load_marketplace_tables(spark, sf01, out=out).collect()
    assert all(r.rows_quarantined == 0 for r in summary if r.table_name != "geolocation")
    raw, loaded = Tables.read(spark, sf01), Tables.read(spark, f"{out}/tables")
    for name, report in jobs.BUSINESS_REPORTS.items():
        assert_frames_close(report(raw), report(loaded))
