"""Approximate dashboards: distinct counts, quantiles and heavy hitters at scale.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which aggregate partially on
every task and merge small summaries in the shuffle, so no group is ever
collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days
from mercato.operators import transforms as tf
from mercato.sources.tables import Tables, on_tables

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


@on_tables
def approx_monthly_distinct_customers(t: Tables) -> DataFrame:
    """Orders and an estimate of distinct people per purchase month."""
    orders = tf.delivered_orders(t).where(F.col("order_purchase_ts").isNotNull()).select("cust_id", "order_purchase_ts")
    people = tf.with_order_month(tf.orders_with_customer(orders, t.customers))
    return (
        people.groupBy("order_month")
        .agg(
            F.count("*").alias("orders"),
            F.approx_count_distinct("cust_unique_id", DISTINCT_RSD).alias("_approx"),
        )
        .select("order_month", "orders", F.least("_approx", "orders").alias("approx_customers"))
    )


@on_tables
def approx_delivery_time_quantiles(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month."""
    orders = tf.delivered_orders(t).where(
        F.col("order_purchase_ts").isNotNull() & F.col("order_dlvrd_cust_ts").isNotNull()
    )
    days = calendar_days("order_purchase_ts", "order_dlvrd_cust_ts")
    q = F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        tf.with_order_month(orders)
        .groupBy("order_month")
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "order_month",
            "orders",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


@on_tables
def approx_category_price_quantiles(t: Tables) -> DataFrame:
    """Approximate price quartiles per category of delivered items."""
    items = tf.categorized_items(t).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        items.groupBy("prod_catg_nm")
        .agg(F.count("*").alias("items"), q.alias("_q"))
        .select(
            "prod_catg_nm",
            "items",
            F.col("_q")[0].cast("decimal(6,2)").alias("p25_price"),
            F.col("_q")[1].cast("decimal(6,2)").alias("p50_price"),
            F.col("_q")[2].cast("decimal(6,2)").alias("p75_price"),
        )
    )


@on_tables
def approx_top_sellers(t: Tables, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, with their item counts.

    Per-seller counts come from a partial aggregate (one row per seller per
    task), which is cheaper than any sketch and exact, so the reported
    counts carry no error; the total is a plain count run as a scalar
    subquery.
    """
    items = t.order_item.where(F.col("seller_id").isNotNull())
    counts = items.groupBy("seller_id").agg(F.count("*").alias("approx_items"))
    total = items.agg(F.count("*")).scalar()
    return counts.where(F.col("approx_items") >= total * F.lit(share))
