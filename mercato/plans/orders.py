"""Orders as a whole: the central order table, orders that contradict themselves, and what reviews say of products.

Items, payments and reviews are reduced to one row per order before they meet
the orders, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days, item_value, ratio, score_value
from mercato.functions.sql import sql_ratio, sql_valid_score
from mercato.operators import transforms as tf
from mercato.plans.reviews import valid_reviews
from mercato.schema import DELIVERED
from mercato.session import new_run_dir
from mercato.sources.tables import Tables, on_tables, store_table


def item_totals(t: Tables) -> DataFrame:
    """Per order: item rows, distinct sellers and item revenue, from one row per order and seller."""
    by_seller = t.order_item.groupBy("order_id", "seller_id").agg(F.count("*").alias("n"), F.sum(item_value()).alias("v"))
    return by_seller.groupBy("order_id").agg(
        F.sum("n").alias("items"), F.count("seller_id").alias("sellers"), F.sum("v").alias("item_revenue")
    )


@on_tables
def order_fact(t: Tables, out: str | None = None) -> DataFrame:
    """Write every order of any status with its person, items, payments, reviews and delivery outcome."""
    path = out or new_run_dir(t.spark, "order_fact")
    people = t.customers.select("cust_id", "cust_unique_id", "cust_state")
    reviews = t.order_review.groupBy("order_id").agg(
        F.count("*").alias("reviews"), F.avg(score_value("review_score")).alias("avg_review_score")
    )
    delivered = F.col("order_sts") == DELIVERED
    money = {"item_revenue": "item_revenue", "paid": "order_revenue"}
    fact = (
        t.purchase_orders.join(people, "cust_id", "left")
        .join(item_totals(t), "order_id", "left")
        .join(tf.payment_totals(t), "order_id", "left")
        .join(reviews, "order_id", "left")
        .withColumns({n: F.coalesce(n, F.lit(0)).cast("long") for n in ("items", "sellers", "payments", "reviews")})
        .withColumns({n: F.col(c).cast("decimal(38,2)") for n, c in money.items()})
        .withColumn("delivery_days", F.when(delivered, calendar_days("order_purchase_ts", "order_dlvrd_cust_ts")))
        .withColumn("late", F.when(delivered, F.col("order_dlvrd_cust_ts") > F.col("order_estmt_dlvry_ts")))
    )
    columns = ("order_id", "order_sts", "order_purchase_ts", "cust_unique_id", "cust_state", "items", "sellers",
               "item_revenue", "payments", "paid", "reviews", "avg_review_score", "delivery_days", "late")
    store_table(fact.select(*columns), path)
    return t.spark.read.parquet(path)


ORDER_FACT_SQL = f"""
WITH i AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price + freight_val) AS v
           FROM order_item GROUP BY 1),
p AS (SELECT order_id, count(*) AS payments, sum(payment_val) AS paid FROM (SELECT DISTINCT * FROM order_payment) d GROUP BY 1),
r AS (SELECT order_id, count(*) AS reviews,
             avg(CASE WHEN {sql_valid_score("review_score")} THEN TRY_CAST(review_score AS INTEGER) END) AS s
      FROM order_review GROUP BY 1)
SELECT o.order_id, o.order_sts, o.order_purchase_ts, c.cust_unique_id, c.cust_state, coalesce(i.items, 0) AS items,
       coalesce(i.sellers, 0) AS sellers, i.v AS item_revenue, coalesce(p.payments, 0) AS payments, p.paid,
       coalesce(r.reviews, 0) AS reviews, r.s AS avg_review_score,
       CASE WHEN o.order_sts = 'delivered'
            THEN CAST(o.order_dlvrd_cust_ts AS DATE) - CAST(o.order_purchase_ts AS DATE) END AS delivery_days,
       CASE WHEN o.order_sts = 'delivered' THEN o.order_dlvrd_cust_ts > o.order_estmt_dlvry_ts END AS late
FROM purchase_orders o LEFT JOIN customers c ON c.cust_id = o.cust_id LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
"""


@on_tables
def audit_order_lifecycle(t: Tables) -> DataFrame:
    """Orders whose times run backwards or whose status contradicts times, items or payments: a row per problem."""
    delivered = F.coalesce(F.col("order_sts") == DELIVERED, F.lit(False))
    arrived = F.col("order_dlvrd_cust_ts")
    problems = {
        "approved_before_purchase": F.col("order_approved_ts") < F.col("order_purchase_ts"),
        "carrier_before_approval": F.col("order_dlvrd_carrier_ts") < F.col("order_approved_ts"),
        "delivered_before_carrier": arrived < F.col("order_dlvrd_carrier_ts"),
        "delivered_before_purchase": arrived < F.col("order_purchase_ts"),
        "delivered_without_time": delivered & arrived.isNull(),
        "time_without_delivered": ~delivered & arrived.isNotNull(),
        "delivered_without_items": delivered & F.col("_items").isNull(),
        "delivered_without_payment": delivered & F.col("_payments").isNull(),
    }
    having = [
        rows.groupBy("order_id").agg(F.count("*").alias(name))
        for rows, name in ((t.order_item, "_items"), (t.order_payment, "_payments"))
    ]
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()]))
    orders = t.purchase_orders.join(having[0], "order_id", "left").join(having[1], "order_id", "left")
    return orders.select("order_id", "order_sts", F.explode(found).alias("problem"))


AUDIT_ORDER_LIFECYCLE_SQL = "\nUNION ALL\n".join(
    f"SELECT order_id, order_sts, '{name}' AS problem FROM purchase_orders o WHERE {wrong}"
    for name, wrong in {
        "approved_before_purchase": "order_approved_ts < order_purchase_ts",
        "carrier_before_approval": "order_dlvrd_carrier_ts < order_approved_ts",
        "delivered_before_carrier": "order_dlvrd_cust_ts < order_dlvrd_carrier_ts",
        "delivered_before_purchase": "order_dlvrd_cust_ts < order_purchase_ts",
        "delivered_without_time": "order_sts = 'delivered' AND order_dlvrd_cust_ts IS NULL",
        "time_without_delivered": "order_sts IS DISTINCT FROM 'delivered' AND order_dlvrd_cust_ts IS NOT NULL",
        "delivered_without_items": "order_sts = 'delivered' AND NOT EXISTS "
        "(SELECT 1 FROM order_item i WHERE i.order_id = o.order_id)",
        "delivered_without_payment": "order_sts = 'delivered' AND NOT EXISTS "
        "(SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id)",
    }.items()
)


@on_tables
def product_review_scores(t: Tables) -> DataFrame:
    """Review scores per product, from delivered orders that hold this product alone.

    A review belongs to an order, so only there can it mean the product.
    """
    products = tf.delivered_items(t).select("order_id", "prod_id").distinct()
    alone = products.groupBy("order_id").agg(F.count("*").alias("_n"), F.min("prod_id").alias("prod_id"))
    alone = alone.where((F.col("_n") == 1) & F.col("prod_id").isNotNull()).select("order_id", "prod_id")
    scores = valid_reviews(t).groupBy("order_id").agg(
        F.count("*").alias("reviews"), F.sum("score").alias("_sum"), F.count_if(F.col("score") <= 2).alias("_low")
    )
    judged = alone.join(scores, "order_id").groupBy("prod_id").agg(
        F.count("*").alias("orders"), *[F.sum(n).alias(n) for n in ("reviews", "_sum", "_low")]
    )
    return judged.join(t.products.select("prod_id", "prod_catg_nm"), "prod_id", "left").select(
        "prod_id", "prod_catg_nm", "orders", "reviews",
        ratio("_sum", "reviews").alias("avg_score"), ratio("_low", "reviews", factor=100).alias("low_pct"),
    )


PRODUCT_REVIEW_SCORES_SQL = f"""
WITH a AS (
  SELECT i.order_id, min(i.prod_id) AS prod_id
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id WHERE o.order_sts = 'delivered'
  GROUP BY 1 HAVING count(DISTINCT i.prod_id) = 1 AND count(i.prod_id) = count(*)
),
r AS (
  SELECT a.prod_id, r.order_id, CAST(r.review_score AS INTEGER) AS s FROM a JOIN order_review r ON r.order_id = a.order_id
  WHERE {sql_valid_score("r.review_score")}
),
g AS (SELECT prod_id, count(DISTINCT order_id) AS orders, count(*) AS reviews, sum(s) AS s,
             count(*) FILTER (WHERE s <= 2) AS low FROM r GROUP BY 1)
SELECT g.prod_id, p.prod_catg_nm, orders, reviews, {sql_ratio("s", "reviews")} AS avg_score,
       {sql_ratio("low", "reviews", 100)} AS low_pct
FROM g LEFT JOIN products p ON p.prod_id = g.prod_id
"""
