"""Revenue and growth reports over paid, delivered orders.

Revenue here is payment revenue: the sum of an order's payments, with
exact re-sent payment rows counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import mean_double, ratio
from mercato.functions.sql import ORDER_REVENUE_CTE, sql_ratio
from mercato.operators import transforms as tf
from mercato.sources.tables import Tables, on_tables


@on_tables
def order_revenue(t: Tables) -> DataFrame:
    """Order-level revenue fact: one row per paid delivered order."""
    return tf.order_revenue(t).select(
        "order_id", "cust_id", "order_purchase_ts", "payments", "order_revenue", "max_installments"
    )


ORDER_REVENUE_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT order_id, cust_id, order_purchase_ts, payments, order_revenue, max_installments FROM orev
"""


def monthly_metrics(t: Tables) -> DataFrame:
    """Revenue and paid order count per purchase (year, month); null times form one month."""
    ts = F.col("order_purchase_ts")
    return (
        tf.order_revenue(t)
        .groupBy(F.year(ts).alias("order_year"), F.month(ts).alias("order_month"))
        .agg(F.sum("order_revenue").alias("total_revenue"), F.count("*").alias("total_orders"))
    )


@on_tables
def monthly_revenue_growth(t: Tables) -> DataFrame:
    """Monthly revenue, paid orders, average order value and month-over-month growth.

    Growth compares each month with the previous month that has paid
    orders (gaps are skipped, not filled); the month of orders without a
    purchase time sorts last.  The window runs over one row per month.
    """
    by_month = Window.orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last())
    prev = F.lag("total_revenue").over(by_month)
    return monthly_metrics(t).select(
        "order_year",
        "order_month",
        "total_revenue",
        "total_orders",
        mean_double("total_revenue", "total_orders").alias("avg_order_value"),
        ratio(F.col("total_revenue") - prev, prev, factor=100).alias("mom_revenue_growth_pct"),
    )


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH {ORDER_REVENUE_CTE},
m AS (
  SELECT CAST(year(order_purchase_ts) AS INTEGER) AS order_year,
         CAST(month(order_purchase_ts) AS INTEGER) AS order_month,
         sum(order_revenue) AS total_revenue, count(*) AS total_orders
  FROM orev GROUP BY 1, 2
),
g AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY order_year NULLS LAST, order_month NULLS LAST) AS prev
  FROM m
)
SELECT order_year, order_month, total_revenue, total_orders,
       CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value,
       {sql_ratio("total_revenue - prev", "prev", 100)} AS mom_revenue_growth_pct
FROM g
"""


@on_tables
def cumulative_monthly_revenue(t: Tables) -> DataFrame:
    """Running total of delivered payment revenue by purchase month (null month left out)."""
    upto = Window.orderBy("order_year", "order_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly_metrics(t)
        .where(F.col("order_year").isNotNull())
        .select(
            "order_year",
            "order_month",
            "total_revenue",
            F.sum("total_revenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue"),
        )
    )


CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
WITH {ORDER_REVENUE_CTE},
m AS (
  SELECT CAST(year(order_purchase_ts) AS INTEGER) AS order_year,
         CAST(month(order_purchase_ts) AS INTEGER) AS order_month,
         sum(order_revenue) AS total_revenue
  FROM orev WHERE order_purchase_ts IS NOT NULL GROUP BY 1, 2
)
SELECT order_year, order_month, total_revenue,
       sum(total_revenue) OVER (ORDER BY order_year, order_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m
"""


@on_tables
def revenue_by_customer_state(t: Tables) -> DataFrame:
    """Paid delivered orders, people, revenue and average order value per customer state."""
    return (
        tf.paid_customer_orders(t).groupBy("cust_state")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("cust_unique_id").alias("customers"),
            F.sum("order_revenue").cast("decimal(38,2)").alias("revenue"),
        )
        .withColumn("avg_order_value", ratio("revenue", "orders"))
    )


REVENUE_BY_CUSTOMER_STATE_SQL = f"""
WITH {ORDER_REVENUE_CTE},
j AS (SELECT o.*, c.cust_unique_id, c.cust_state FROM orev o JOIN customers c ON c.cust_id = o.cust_id),
s AS (
  SELECT cust_state, count(*) AS orders, count(DISTINCT cust_unique_id) AS customers,
         sum(order_revenue) AS revenue
  FROM j GROUP BY cust_state
)
SELECT cust_state, orders, customers, revenue, {sql_ratio("revenue", "orders")} AS avg_order_value FROM s
"""


@on_tables
def order_status_summary(t: Tables) -> DataFrame:
    """Orders per stored status, with how many have items, payments and reviews."""

    def having(df: DataFrame, flag: str) -> DataFrame:
        return df.select("order_id").distinct().withColumn(flag, F.lit(True))

    orders = (
        t.purchase_orders.select("order_id", "order_sts")
        .join(having(t.order_item, "_i"), "order_id", "left")
        .join(having(t.order_payment, "_p"), "order_id", "left")
        .join(having(t.order_review, "_r"), "order_id", "left")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return orders.groupBy("order_sts").agg(
        F.count("*").alias("orders"),
        F.count("_i").alias("with_items"),
        F.count("_p").alias("with_payments"),
        F.count("_r").alias("with_reviews"),
    ).select(
        "order_sts",
        "orders",
        ratio("orders", total, factor=100).alias("pct_of_orders"),
        "with_items",
        "with_payments",
        "with_reviews",
    )


ORDER_STATUS_SUMMARY_SQL = f"""
WITH g AS (
  SELECT o.order_sts, count(*) AS orders,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_item i WHERE i.order_id = o.order_id)) AS with_items,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id)) AS with_payments,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_review r WHERE r.order_id = o.order_id)) AS with_reviews
  FROM purchase_orders o GROUP BY 1
),
a AS (SELECT *, sum(orders) OVER () AS total FROM g)
SELECT order_sts, orders, {sql_ratio("orders", "total", 100)} AS pct_of_orders, with_items, with_payments,
       with_reviews
FROM a
"""
