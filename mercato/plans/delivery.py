"""Delivery speed and punctuality of delivered orders.

Delivery time counts calendar days (times of day ignored); punctuality
compares full timestamps with the estimate, so a parcel delivered at 09:00
on the estimated day is late against a midnight estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days, elapsed_hours, ratio
from mercato.functions.sql import sql_month_start, sql_ratio
from mercato.operators import transforms as tf
from mercato.schema import DELIVERED
from mercato.sources.tables import Tables, on_tables


def _days():
    return calendar_days("order_purchase_ts", "order_dlvrd_cust_ts")


def _tagged():
    return F.col("order_dlvrd_cust_ts").isNotNull() & F.col("order_estmt_dlvry_ts").isNotNull()


def _late():
    return F.col("order_dlvrd_cust_ts") > F.col("order_estmt_dlvry_ts")


@on_tables
def avg_delivery_time(t: Tables) -> DataFrame:
    """Average calendar days from purchase to customer delivery, rounded to 2 places."""
    return tf.delivered_orders(t).agg(
        ratio(F.sum(_days()), F.count(_days())).alias("avg_delivery_time_days")
    )


AVG_DELIVERY_TIME_SQL = f"""
WITH d AS (
  SELECT CAST(order_dlvrd_cust_ts AS DATE) - CAST(order_purchase_ts AS DATE) AS days
  FROM purchase_orders
  WHERE order_sts = 'delivered' AND order_dlvrd_cust_ts IS NOT NULL AND order_purchase_ts IS NOT NULL
),
a AS (SELECT sum(days) AS s, count(*) AS n FROM d)
SELECT {sql_ratio("s", "n")} AS avg_delivery_time_days FROM a
"""


@on_tables
def delivery_rates(t: Tables) -> DataFrame:
    """Percent of delivered orders on or before the estimate, and after it."""
    tagged = tf.tag_delivery(tf.delivered_orders(t))
    return tagged.agg(
        F.count_if(F.col("delivery_tag") == "ontime").alias("_on"),
        F.count_if(F.col("delivery_tag") == "late").alias("_late"),
        F.count("*").alias("_n"),
    ).select(
        ratio("_on", "_n", factor=100).alias("on_time_dlvry_pct"),
        ratio("_late", "_n", factor=100).alias("late_dlvry_pct"),
    )


DELIVERY_RATES_SQL = f"""
WITH a AS (
  SELECT count(*) FILTER (WHERE order_dlvrd_cust_ts <= order_estmt_dlvry_ts) AS o,
         count(*) FILTER (WHERE order_dlvrd_cust_ts > order_estmt_dlvry_ts) AS l, count(*) AS n
  FROM purchase_orders
  WHERE order_sts = 'delivered' AND order_dlvrd_cust_ts IS NOT NULL AND order_estmt_dlvry_ts IS NOT NULL
)
SELECT {sql_ratio("o", "n", 100)} AS on_time_dlvry_pct, {sql_ratio("l", "n", 100)} AS late_dlvry_pct FROM a
"""


@on_tables
def delivery_time_by_state(t: Tables) -> DataFrame:
    """Average delivery days and late share of delivered orders per customer state."""
    orders = tf.customer_orders(t).where(F.col("order_sts") == DELIVERED)
    return orders.groupBy("cust_state").agg(
        F.count("*").alias("orders"),
        ratio(F.sum(_days()), F.count(_days())).alias("avg_delivery_days"),
        ratio(F.count_if(_tagged() & _late()), F.count_if(_tagged()), factor=100).alias("late_pct"),
    )


DELIVERY_TIME_BY_STATE_SQL = f"""
WITH j AS (
  SELECT c.cust_state, CAST(o.order_dlvrd_cust_ts AS DATE) - CAST(o.order_purchase_ts AS DATE) AS days,
         o.order_dlvrd_cust_ts IS NOT NULL AND o.order_estmt_dlvry_ts IS NOT NULL AS tagged,
         o.order_dlvrd_cust_ts > o.order_estmt_dlvry_ts AS late
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered'
),
g AS (
  SELECT cust_state, count(*) AS orders, sum(days) AS s, count(days) AS k,
         count(*) FILTER (WHERE tagged AND late) AS l, count(*) FILTER (WHERE tagged) AS n
  FROM j GROUP BY 1
)
SELECT cust_state, orders, {sql_ratio("s", "k")} AS avg_delivery_days, {sql_ratio("l", "n", 100)} AS late_pct
FROM g
"""


@on_tables
def late_rate_by_month(t: Tables) -> DataFrame:
    """Late delivery share per purchase month."""
    orders = tf.delivered_orders(t).where(F.col("order_purchase_ts").isNotNull() & _tagged())
    return (
        tf.with_order_month(orders)
        .groupBy("order_month")
        .agg(F.count("*").alias("tagged_orders"), F.count_if(_late()).alias("late_orders"))
        .withColumn("late_pct", ratio("late_orders", "tagged_orders", factor=100))
    )


LATE_RATE_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT {sql_month_start("order_purchase_ts")} AS order_month, count(*) AS tagged_orders,
         count(*) FILTER (WHERE order_dlvrd_cust_ts > order_estmt_dlvry_ts) AS late_orders
  FROM purchase_orders
  WHERE order_sts = 'delivered' AND order_purchase_ts IS NOT NULL
    AND order_dlvrd_cust_ts IS NOT NULL AND order_estmt_dlvry_ts IS NOT NULL
  GROUP BY 1
)
SELECT order_month, tagged_orders, late_orders, {sql_ratio("late_orders", "tagged_orders", 100)} AS late_pct FROM g
"""


@on_tables
def fulfillment_stage_times(t: Tables) -> DataFrame:
    """Average hours in approval, seller handover and carrier transit, per purchase month."""
    orders = tf.delivered_orders(t).where(F.col("order_purchase_ts").isNotNull())
    return (
        tf.with_order_month(orders)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("orders"),
            F.avg(elapsed_hours("order_purchase_ts", "order_approved_ts")).alias("avg_approval_hours"),
            F.avg(elapsed_hours("order_approved_ts", "order_dlvrd_carrier_ts")).alias("avg_handover_hours"),
            F.avg(elapsed_hours("order_dlvrd_carrier_ts", "order_dlvrd_cust_ts")).alias("avg_transit_hours"),
        )
    )


FULFILLMENT_STAGE_TIMES_SQL = f"""
SELECT {sql_month_start("order_purchase_ts")} AS order_month, count(*) AS orders,
       avg((epoch_us(order_approved_ts) - epoch_us(order_purchase_ts)) / 3600000000.0) AS avg_approval_hours,
       avg((epoch_us(order_dlvrd_carrier_ts) - epoch_us(order_approved_ts)) / 3600000000.0) AS avg_handover_hours,
       avg((epoch_us(order_dlvrd_cust_ts) - epoch_us(order_dlvrd_carrier_ts)) / 3600000000.0) AS avg_transit_hours
FROM purchase_orders
WHERE order_sts = 'delivered' AND order_purchase_ts IS NOT NULL
GROUP BY 1
"""


@on_tables
def shipping_limit_breaches(t: Tables) -> DataFrame:
    """Per seller, items handed to the carrier after their shipping deadline (any status)."""
    handed = t.purchase_orders.where(F.col("order_dlvrd_carrier_ts").isNotNull()).select(
        "order_id", "order_dlvrd_carrier_ts"
    )
    items = t.order_item.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_ts").isNotNull())
    return (
        items.join(handed, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("order_dlvrd_carrier_ts") > F.col("shipping_limit_ts")).alias("breaches"),
        )
        .withColumn("breach_pct", ratio("breaches", "items", factor=100))
    )


SHIPPING_LIMIT_BREACHES_SQL = f"""
WITH g AS (
  SELECT i.seller_id, count(*) AS items,
         count(*) FILTER (WHERE o.order_dlvrd_carrier_ts > i.shipping_limit_ts) AS breaches
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_ts IS NOT NULL AND o.order_dlvrd_carrier_ts IS NOT NULL
  GROUP BY 1
)
SELECT seller_id, items, breaches, {sql_ratio("breaches", "items", 100)} AS breach_pct FROM g
"""


@on_tables
def delivery_lanes(t: Tables) -> DataFrame:
    """Per lane (seller state to customer state): items, orders, average delivery days and late share.

    An order counts once per lane it uses: one with items from sellers in
    two states belongs to two lanes.  Delivery days and lateness are the
    order's, as in :func:`avg_delivery_time` and :func:`delivery_rates`.
    Orders are resolved to their customer's state at order grain first,
    so the item table is shuffled once for the order join.
    """
    orders = (
        tf.delivered_orders(t)
        .join(t.customers.select("cust_id", "cust_state"), "cust_id", "inner")
        .select(
            "order_id",
            "cust_state",
            _days().alias("_days"),
            F.when(_tagged(), _late().cast("int")).alias("_late"),
        )
    )
    lanes = (
        t.order_item.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(orders, "order_id", "inner")
        .join(t.seller.select("seller_id", "seller_state"), "seller_id", "inner")
        .groupBy("seller_state", "cust_state", "order_id", "_days", "_late")
        .agg(F.count("*").alias("_items"))
    )
    return lanes.groupBy("seller_state", "cust_state").agg(
        F.sum("_items").alias("items"),
        F.count("*").alias("orders"),
        ratio(F.sum("_days"), F.count("_days")).alias("avg_delivery_days"),
        ratio(F.sum("_late"), F.count("_late"), factor=100).alias("late_pct"),
    )


DELIVERY_LANES_SQL = f"""
WITH o AS (
  SELECT o.order_id, c.cust_state,
         CAST(o.order_dlvrd_cust_ts AS DATE) - CAST(o.order_purchase_ts AS DATE) AS days,
         CASE WHEN o.order_dlvrd_cust_ts IS NOT NULL AND o.order_estmt_dlvry_ts IS NOT NULL
              THEN CAST(o.order_dlvrd_cust_ts > o.order_estmt_dlvry_ts AS INTEGER) END AS late
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered'
),
l AS (
  SELECT s.seller_state, o.cust_state, o.order_id, o.days, o.late, count(*) AS items
  FROM order_item i JOIN o ON o.order_id = i.order_id JOIN seller s ON s.seller_id = i.seller_id
  WHERE i.seller_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
g AS (
  SELECT seller_state, cust_state, sum(items) AS items, count(*) AS orders, sum(days) AS s, count(days) AS k,
         sum(late) AS lt, count(late) AS n
  FROM l GROUP BY 1, 2
)
SELECT seller_state, cust_state, items, orders, {sql_ratio("s", "k")} AS avg_delivery_days,
       {sql_ratio("lt", "n", 100)} AS late_pct
FROM g
"""
