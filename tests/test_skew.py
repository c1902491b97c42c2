"""Hot keys change nothing: a buyer, a seller and a group of copies holding a third of the rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from mercato.plans import customers, delivery, payments, products, revenue, sellers
from mercato.schema import TABLE_NAMES
from mercato.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed(spark, sf01):
    """sf0.01 with made-up skew: half the customers rows point to one person, a third of the items
    to one seller, and one payment row is repeated as many times as the table has rows."""
    out = tempfile.mkdtemp(prefix="skewed-", dir="/tmp")
    for name in TABLE_NAMES:
        df = read_table(spark, sf01, name)
        if name == "customers":
            df = df.withColumn(
                "cust_unique_id",
                F.when(F.xxhash64("cust_id") % 2 == 0, F.lit("f" * 32)).otherwise(F.col("cust_unique_id")),
            )
        elif name == "order_item":
            df = df.withColumn(
                "seller_id", F.when(F.xxhash64("order_id") % 3 == 0, F.lit("e" * 32)).otherwise(F.col("seller_id"))
            )
        elif name == "order_payment":
            n = df.count()
            copies = df.limit(1).select(*df.columns, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy"))
            copies = copies.drop("_copy")
            df = df.unionByName(copies)
        df.write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [
    (revenue.monthly_revenue_growth, revenue.MONTHLY_REVENUE_GROWTH_SQL),
    (customers.new_vs_repeat_customers, customers.NEW_VS_REPEAT_CUSTOMERS_SQL),
    (customers.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.customer_order_gaps, customers.CUSTOMER_ORDER_GAPS_SQL),
    (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (payments.payment_method_breakdown, payments.PAYMENT_METHOD_BREAKDOWN_SQL),
    (products.rank_products, products.RANK_PRODUCTS_SQL),
    (sellers.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
    (sellers.seller_monthly_revenue, sellers.SELLER_MONTHLY_REVENUE_SQL),
    (delivery.delivery_lanes, delivery.DELIVERY_LANES_SQL),
    (payments.payment_mismatch_by_month, payments.PAYMENT_MISMATCH_BY_MONTH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_hot_keys_give_the_reference_result(spark, skewed, fn, sql):
    assert_same(fn(spark, skewed), duck(skewed), sql)
