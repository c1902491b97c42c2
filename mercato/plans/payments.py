"""Payment methods and installments of delivered orders.

Per-method reports work on payment rows (an order paid by card and
voucher counts under both methods); installment reports work on orders.
Exact re-sent payment rows count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import item_value, ratio
from mercato.functions.sql import ORDER_REVENUE_CTE, sql_month_start, sql_ratio
from mercato.operators import transforms as tf
from mercato.operators.ranking import sort_small_result
from mercato.sources.tables import Tables, on_tables


def delivered_payments(t: Tables, *order_cols: str) -> DataFrame:
    """Distinct payment rows of delivered orders, with chosen order columns attached."""
    orders = tf.delivered_orders(t).select("order_id", *order_cols)
    return tf.distinct_payments(t).join(orders, "order_id", "inner")


_DELIVERED_PAYMENTS_CTE = """
dp AS (
  SELECT p.*, o.order_purchase_ts
  FROM (SELECT DISTINCT * FROM order_payment) p
  JOIN purchase_orders o ON o.order_id = p.order_id AND o.order_sts = 'delivered'
)"""


def _by_method(t: Tables) -> DataFrame:
    return delivered_payments(t).groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_payments"),
        F.sum("payment_val").cast("decimal(30,2)").alias("total_revenue"),
    )


@on_tables
def payment_method_breakdown(t: Tables) -> DataFrame:
    """Orders, payments, revenue, average order value and revenue share per payment method."""
    total = F.sum("total_revenue").over(Window.partitionBy())
    shares = _by_method(t).select(
        "payment_type",
        "total_orders",
        "total_payments",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("avg_order_val"),
        ratio("total_revenue", total, factor=100).alias("pct_of_total_revenue"),
    )
    return sort_small_result(shares, F.col("total_revenue").asc_nulls_last(), "payment_type")


PAYMENT_METHOD_BREAKDOWN_SQL = f"""
WITH {_DELIVERED_PAYMENTS_CTE},
g AS (
  SELECT payment_type, count(DISTINCT order_id) AS total_orders, count(*) AS total_payments,
         CAST(sum(payment_val) AS DECIMAL(30,2)) AS total_revenue
  FROM dp GROUP BY 1
),
a AS (SELECT *, sum(total_revenue) OVER () AS total FROM g)
SELECT payment_type, total_orders, total_payments, total_revenue,
       {sql_ratio("total_revenue", "total_orders")} AS avg_order_val,
       {sql_ratio("total_revenue", "total", 100)} AS pct_of_total_revenue
FROM a
ORDER BY total_revenue NULLS LAST, payment_type
"""


@on_tables
def split_payments(t: Tables) -> DataFrame:
    """Per method, payments beyond one per order: repeated use of one method within an order."""
    return _by_method(t).select(
        "payment_type",
        "total_orders",
        "total_payments",
        (F.col("total_payments") - F.col("total_orders")).alias("extra_payments"),
    )


SPLIT_PAYMENTS_SQL = f"""
WITH {_DELIVERED_PAYMENTS_CTE}
SELECT payment_type, count(DISTINCT order_id) AS total_orders, count(*) AS total_payments,
       count(*) - count(DISTINCT order_id) AS extra_payments
FROM dp GROUP BY 1
"""


@on_tables
def installment_analysis(t: Tables) -> DataFrame:
    """Orders, revenue, share and average order value: paid in installments versus at once."""
    labelled = tf.tag_installments(tf.order_revenue(t))
    total = F.sum("total_revenue").over(Window.partitionBy())
    return (
        labelled.groupBy("payment_type")
        .agg(
            F.count("*").alias("no_of_orders"),
            F.sum("order_revenue").cast("decimal(38,2)").alias("total_revenue"),
        )
        .select(
            "payment_type",
            "no_of_orders",
            "total_revenue",
            ratio("total_revenue", total, factor=100).alias("pct_of_total_revenue"),
            ratio("total_revenue", "no_of_orders").alias("avg_order_value"),
        )
    )


INSTALLMENT_ANALYSIS_SQL = f"""
WITH {ORDER_REVENUE_CTE},
g AS (
  SELECT CASE WHEN max_installments > 1 THEN 'installment' ELSE 'single-payment' END AS payment_type,
         count(*) AS no_of_orders, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS total_revenue
  FROM orev GROUP BY 1
),
a AS (SELECT *, sum(total_revenue) OVER () AS total FROM g)
SELECT payment_type, no_of_orders, total_revenue,
       {sql_ratio("total_revenue", "total", 100)} AS pct_of_total_revenue,
       {sql_ratio("total_revenue", "no_of_orders")} AS avg_order_value
FROM a
"""


@on_tables
def payment_type_by_month(t: Tables) -> DataFrame:
    """Delivered payment revenue and orders per payment method and purchase month."""
    rows = delivered_payments(t, "order_purchase_ts").where(F.col("order_purchase_ts").isNotNull())
    return (
        tf.with_order_month(rows)
        .groupBy("order_month", "payment_type")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("*").alias("payments"),
            F.sum("payment_val").cast("decimal(30,2)").alias("revenue"),
        )
    )


PAYMENT_TYPE_BY_MONTH_SQL = f"""
WITH {_DELIVERED_PAYMENTS_CTE}
SELECT {sql_month_start("order_purchase_ts")} AS order_month, payment_type,
       count(DISTINCT order_id) AS orders, count(*) AS payments,
       CAST(sum(payment_val) AS DECIMAL(30,2)) AS revenue
FROM dp WHERE order_purchase_ts IS NOT NULL GROUP BY 1, 2
"""


@on_tables
def installment_count_distribution(t: Tables) -> DataFrame:
    """How delivered card payments spread over installment counts."""
    rows = delivered_payments(t).where(F.col("payment_type") == "credit_card")
    return (
        rows.groupBy("payment_installmnt_no")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_val").cast("decimal(30,2)").alias("revenue"),
            F.count("payment_val").alias("_valued"),
        )
        .select(
            "payment_installmnt_no",
            "payments",
            "orders",
            "revenue",
            ratio("revenue", "_valued").alias("avg_payment"),
        )
    )


INSTALLMENT_COUNT_DISTRIBUTION_SQL = f"""
WITH {_DELIVERED_PAYMENTS_CTE},
g AS (
  SELECT payment_installmnt_no, count(*) AS payments, count(DISTINCT order_id) AS orders,
         CAST(sum(payment_val) AS DECIMAL(30,2)) AS revenue, count(payment_val) AS k
  FROM dp WHERE payment_type = 'credit_card' GROUP BY 1
)
SELECT payment_installmnt_no, payments, orders, revenue, {sql_ratio("revenue", "k")} AS avg_payment FROM g
"""


@on_tables
def payment_mismatch_by_month(t: Tables) -> DataFrame:
    """Per purchase month: delivered orders whose payments differ from their items' price plus freight.

    Payments count once per distinct row; an order is checked when it has
    items or payments.  ``overpaid`` and ``underpaid`` need both totals;
    ``unpaid`` orders have items but no paid value; ``net_difference`` sums
    paid minus billed over orders with both totals.  Orders without a
    purchase time form one month with a null ``order_month``.
    """
    paid = tf.distinct_payments(t).groupBy("order_id").agg(F.sum("payment_val").alias("paid"))
    billed = t.order_item.groupBy("order_id").agg(F.sum(item_value()).alias("billed"))
    orders = tf.with_order_month(tf.delivered_orders(t).select("order_id", "order_purchase_ts"))
    checked = (
        paid.join(billed, "order_id", "full")
        .join(orders.select("order_id", "order_month"), "order_id", "inner")
        .withColumn("_both", F.col("paid").isNotNull() & F.col("billed").isNotNull())
    )
    return checked.groupBy("order_month").agg(
        F.count("*").alias("orders_checked"),
        F.count_if(~F.col("paid").eqNullSafe(F.col("billed"))).alias("mismatched_orders"),
        F.count_if(F.col("_both") & (F.col("paid") > F.col("billed"))).alias("overpaid_orders"),
        F.count_if(F.col("_both") & (F.col("paid") < F.col("billed"))).alias("underpaid_orders"),
        F.count_if(F.col("paid").isNull() & F.col("billed").isNotNull()).alias("unpaid_orders"),
        F.sum(F.when(F.col("_both"), F.col("paid") - F.col("billed"))).cast("decimal(38,2)").alias("net_difference"),
    )


PAYMENT_MISMATCH_BY_MONTH_SQL = f"""
WITH p AS (SELECT order_id, sum(payment_val) AS paid FROM (SELECT DISTINCT * FROM order_payment) d GROUP BY 1),
b AS (SELECT order_id, sum(price + freight_val) AS billed FROM order_item GROUP BY 1),
c AS (
  SELECT o.order_id, {sql_month_start("o.order_purchase_ts")} AS order_month, p.paid, b.billed,
         p.paid IS NOT NULL AND b.billed IS NOT NULL AS both_known
  FROM purchase_orders o
  LEFT JOIN p ON p.order_id = o.order_id
  LEFT JOIN b ON b.order_id = o.order_id
  WHERE o.order_sts = 'delivered' AND (p.order_id IS NOT NULL OR b.order_id IS NOT NULL)
)
SELECT order_month, count(*) AS orders_checked,
       count(*) FILTER (WHERE paid IS DISTINCT FROM billed) AS mismatched_orders,
       count(*) FILTER (WHERE both_known AND paid > billed) AS overpaid_orders,
       count(*) FILTER (WHERE both_known AND paid < billed) AS underpaid_orders,
       count(*) FILTER (WHERE paid IS NULL AND billed IS NOT NULL) AS unpaid_orders,
       CAST(sum(CASE WHEN both_known THEN paid - billed END) AS DECIMAL(38,2)) AS net_difference
FROM c GROUP BY 1
"""
