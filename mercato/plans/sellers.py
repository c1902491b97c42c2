"""Seller performance.

One seller holds about a tenth of all items, so per-seller figures are
built from partial aggregates (Spark combines a seller's rows on the map
side) and joins are made on ``order_id``, which is not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import item_value, ratio
from mercato.functions.sql import sql_month_start, sql_ratio, sql_valid_score
from mercato.operators import transforms as tf
from mercato.operators.calendar import fill_gaps
from mercato.plans.reviews import valid_reviews
from mercato.session import checkpointed
from mercato.sources.tables import Tables, on_tables


@on_tables
def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller: delivered orders, items, item revenue, on-time rate and average review score.

    Items of delivered orders (with the order's delivery and estimate
    times) are reduced to one row per (seller, order, delivery tag);
    per-order review sums are attached on ``order_id``; a final aggregate
    per seller adds them up.  An order shared by two sellers
    counts for both.
    """
    items = tf.delivered_items(t, "order_dlvrd_cust_ts", "order_estmt_dlvry_ts").where(
        F.col("seller_id").isNotNull()
    )
    tagged = F.when(
        F.col("order_dlvrd_cust_ts").isNotNull() & F.col("order_estmt_dlvry_ts").isNotNull(),
        F.when(F.col("order_dlvrd_cust_ts") <= F.col("order_estmt_dlvry_ts"), "ontime").otherwise("late"),
    )
    seller_orders = items.groupBy("seller_id", "order_id", tagged.alias("delivery_tag")).agg(
        F.count("*").alias("_items"), F.sum(item_value()).alias("_value")
    )
    scores = valid_reviews(t).groupBy("order_id").agg(
        F.sum("score").alias("_score_sum"), F.count("*").alias("_score_rows")
    )
    facts = seller_orders.join(scores, "order_id", "left")
    return facts.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.sum("_items").alias("items"),
        F.sum("_value").cast("decimal(38,2)").alias("item_revenue"),
        ratio(F.count_if(F.col("delivery_tag") == "ontime"), F.count("delivery_tag"), factor=100).alias(
            "on_time_pct"
        ),
        ratio(F.sum("_score_sum"), F.sum("_score_rows")).alias("avg_review_score"),
    )


SELLER_SCORECARD_SQL = f"""
WITH di AS (
  SELECT i.* FROM order_item i
  JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  WHERE i.seller_id IS NOT NULL
),
so AS (SELECT DISTINCT seller_id, order_id FROM di),
a AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
         CAST(sum(price + freight_val) AS DECIMAL(38,2)) AS item_revenue
  FROM di GROUP BY 1
),
b AS (
  SELECT so.seller_id,
         count(*) FILTER (WHERE o.order_dlvrd_cust_ts IS NOT NULL AND o.order_estmt_dlvry_ts IS NOT NULL
                            AND o.order_dlvrd_cust_ts <= o.order_estmt_dlvry_ts) AS ontime,
         count(*) FILTER (WHERE o.order_dlvrd_cust_ts IS NOT NULL AND o.order_estmt_dlvry_ts IS NOT NULL) AS tagged
  FROM so JOIN purchase_orders o ON o.order_id = so.order_id GROUP BY 1
),
c AS (
  SELECT so.seller_id, sum(TRY_CAST(r.review_score AS INTEGER)) AS s, count(*) AS k
  FROM so JOIN order_review r ON r.order_id = so.order_id
  WHERE {sql_valid_score("r.review_score")} GROUP BY 1
)
SELECT a.seller_id, a.orders, a.items, a.item_revenue,
       {sql_ratio("b.ontime", "b.tagged", 100)} AS on_time_pct,
       {sql_ratio("c.s", "c.k")} AS avg_review_score
FROM a JOIN b USING (seller_id) LEFT JOIN c USING (seller_id)
"""


@on_tables
def multi_seller_orders(t: Tables) -> DataFrame:
    """Delivered orders whose items come from two or more sellers."""
    return (
        tf.delivered_items(t)
        .groupBy("order_id")
        .agg(F.count_distinct("seller_id").alias("sellers"), F.count("*").alias("items"))
        .where(F.col("sellers") >= 2)
    )


MULTI_SELLER_ORDERS_SQL = """
SELECT i.order_id, count(DISTINCT i.seller_id) AS sellers, count(*) AS items
FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
GROUP BY 1 HAVING count(DISTINCT i.seller_id) >= 2
"""


@on_tables
def seller_monthly_revenue(t: Tables) -> DataFrame:
    """Per seller and purchase month: delivered orders, items, item revenue and share of the month.

    Follows how much of each month's item revenue a seller takes (one large
    seller holds about a tenth of all items).  The month's total is a window
    over the month's per-seller rows (one row per active seller), so the
    items are read once.
    """
    items = tf.delivered_items(t, "order_purchase_ts").where(
        F.col("seller_id").isNotNull() & F.col("order_purchase_ts").isNotNull()
    )
    per_seller = checkpointed(
        tf.with_order_month(items)
        .groupBy("seller_id", "order_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("*").alias("items"),
            F.sum(item_value()).cast("decimal(38,2)").alias("item_revenue"),
        )
    )
    months = per_seller.groupBy("order_month").agg(F.sum("item_revenue").alias("_month_revenue"))
    return per_seller.join(F.broadcast(months), "order_month").select(
        "seller_id",
        "order_month",
        "orders",
        "items",
        "item_revenue",
        ratio("item_revenue", "_month_revenue", factor=100).alias("revenue_share_pct"),
    )


SELLER_MONTHLY_REVENUE_SQL = f"""
WITH di AS (
  SELECT i.*, {sql_month_start("o.order_purchase_ts")} AS order_month
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  WHERE i.seller_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
),
s AS (
  SELECT seller_id, order_month, count(DISTINCT order_id) AS orders, count(*) AS items,
         CAST(sum(price + freight_val) AS DECIMAL(38,2)) AS item_revenue
  FROM di GROUP BY 1, 2
),
m AS (SELECT order_month, sum(item_revenue) AS month_revenue FROM s GROUP BY 1)
SELECT s.seller_id, s.order_month, s.orders, s.items, s.item_revenue,
       {sql_ratio("s.item_revenue", "m.month_revenue", 100)} AS revenue_share_pct
FROM s JOIN m USING (order_month)
"""


@on_tables
def seller_activity_by_month(t: Tables) -> DataFrame:
    """Sellers active, new, retained, returning and lost per purchase month of delivered orders.

    Retained sellers also sold in the month just before, returning ones only
    earlier; lost ones sold in the month just before but not in this one.  A
    seller has one row a month before anything is keyed by seller.
    """
    sold = tf.delivered_items(t, "order_purchase_ts").where(
        F.col("seller_id").isNotNull() & F.col("order_purchase_ts").isNotNull()
    )
    month = F.trunc(F.col("order_purchase_ts").cast("date"), "month").alias("sales_month")
    last = F.lag("sales_month").over(Window.partitionBy("seller_id").orderBy("sales_month"))
    active = sold.select("seller_id", month).distinct().withColumn("_last", last)
    just_before = F.col("_last") == F.add_months("sales_month", -1)
    monthly = active.groupBy("sales_month").agg(
        F.count("*").alias("active_sellers"),
        F.count_if(F.col("_last").isNull()).alias("new_sellers"),
        F.count_if(just_before).alias("retained_sellers"),
        F.count_if(~just_before).alias("returning_sellers"),
    )
    before = F.lag("active_sellers", 1, 0).over(Window.orderBy("sales_month"))
    filled = fill_gaps(monthly, "sales_month", "1 month")
    return filled.withColumn("lost_sellers", before - F.col("retained_sellers"))


SELLER_ACTIVITY_BY_MONTH_SQL = """
WITH a AS (
  SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS m
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id
  WHERE o.order_sts = 'delivered' AND o.order_purchase_ts IS NOT NULL AND i.seller_id IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a),
k AS (
  SELECT m, seller_id, EXISTS (SELECT 1 FROM a x WHERE x.seller_id = a.seller_id AND x.m < a.m) AS before,
         EXISTS (SELECT 1 FROM a x WHERE x.seller_id = a.seller_id AND x.m = a.m - INTERVAL 1 MONTH) AS just_before
  FROM a
)
SELECT months.m AS sales_month, count(k.m) AS active_sellers, count(*) FILTER (WHERE NOT before) AS new_sellers,
       count(*) FILTER (WHERE just_before) AS retained_sellers,
       count(*) FILTER (WHERE before AND NOT just_before) AS returning_sellers,
       (SELECT count(*) FROM a x WHERE x.m = months.m - INTERVAL 1 MONTH AND NOT EXISTS
         (SELECT 1 FROM a y WHERE y.seller_id = x.seller_id AND y.m = months.m)) AS lost_sellers
FROM months LEFT JOIN k ON k.m = months.m GROUP BY 1
"""
