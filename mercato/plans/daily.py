"""The marketplace day by day: the delivery backlog, and days that stand out.

Orders are reduced to one row per calendar date first, so the running sums and
trailing windows see no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import transforms as tf
from mercato.operators.calendar import fill_gaps, so_far
from mercato.sources.tables import Tables, on_tables

TRAILING_DAYS = 28


@on_tables
def open_orders_by_day(t: Tables) -> DataFrame:
    """Orders under way at the end of each day, and those of them that are overdue.

    Every order is an event on the day it was bought, one on the day its
    estimate passes while it is still open, and one on the day it arrives; the
    backlog is their running sum.  Orders delivered before they were bought
    (clock errors) are left out.
    """
    bought, arrived, due = (
        F.col(c).cast("date") for c in ("order_purchase_ts", "order_dlvrd_cust_ts", "order_estmt_dlvry_ts")
    )
    late_from = F.when(due.isNotNull() & (F.greatest(bought, due) < arrived), F.greatest(bought, due))
    late = F.when(late_from.isNotNull(), 1).otherwise(0)

    def event(day, purchased, delivered, overdue):
        counts = {"purchased": F.lit(purchased), "delivered": F.lit(delivered), "overdue": overdue}
        return F.struct(day.alias("day"), *[n.cast("long").alias(name) for name, n in counts.items()])

    events = F.array(event(bought, 1, 0, F.lit(0)), event(late_from, 0, 0, late), event(arrived, 0, 1, -late))
    daily = (
        tf.delivered_orders(t)
        .where(arrived >= bought)
        .select(F.explode(events).alias("e"))
        .where(F.col("e.day").isNotNull())
        .groupBy("e.day")
        .agg(*[F.sum(f"e.{n}").alias(n) for n in ("purchased", "delivered", "overdue")])
    )
    running = so_far("day")
    return fill_gaps(daily, "day").select(
        "day",
        "purchased",
        "delivered",
        F.sum(F.col("purchased") - F.col("delivered")).over(running).alias("open_orders"),
        F.sum("overdue").over(running).alias("overdue_orders"),
    )


OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (
  SELECT CAST(order_purchase_ts AS DATE) AS p, CAST(order_dlvrd_cust_ts AS DATE) AS d,
         CAST(order_estmt_dlvry_ts AS DATE) AS e
  FROM purchase_orders
  WHERE order_sts = 'delivered' AND CAST(order_dlvrd_cust_ts AS DATE) >= CAST(order_purchase_ts AS DATE)
),
days AS (SELECT CAST(unnest(generate_series(min(p), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE p = day) AS purchased, count(*) FILTER (WHERE d = day) AS delivered,
       count(*) FILTER (WHERE p <= day AND d > day) AS open_orders,
       count(*) FILTER (WHERE p <= day AND d > day AND e <= day) AS overdue_orders
FROM days JOIN o ON day BETWEEN p AND d OR p = day GROUP BY 1
UNION ALL
SELECT day, 0, 0, 0, 0 FROM days WHERE NOT EXISTS (SELECT 1 FROM o WHERE day BETWEEN p AND d)
"""


@on_tables
def unusual_sales_days(t: Tables) -> DataFrame:
    """Delivered orders per purchase date beside what the 28 days before let expect.

    ``deviation`` counts standard deviations of those days: far above 0 on
    promotions, far below on outages.
    """
    daily = (
        tf.delivered_orders(t)
        .where(F.col("order_purchase_ts").isNotNull())
        .groupBy(F.col("order_purchase_ts").cast("date").alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    before = Window.orderBy("day").rowsBetween(-TRAILING_DAYS, -1)
    full = F.count("*").over(before) == TRAILING_DAYS
    expected = F.when(full, F.avg("orders").over(before))
    spread = F.when(full, F.stddev_samp("orders").over(before))
    return fill_gaps(daily, "day").select(
        "day",
        "orders",
        expected.alias("expected_orders"),
        F.try_divide(F.col("orders") - expected, spread).alias("deviation"),
    )


UNUSUAL_SALES_DAYS_SQL = """
WITH o AS (
  SELECT CAST(order_purchase_ts AS DATE) AS day FROM purchase_orders
  WHERE order_sts = 'delivered' AND order_purchase_ts IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
n AS (SELECT days.day, count(o.day) AS orders FROM days LEFT JOIN o ON o.day = days.day GROUP BY 1),
b AS (
  SELECT a.day, a.orders, count(*) AS k, avg(x.orders) AS m, stddev_samp(x.orders) AS s
  FROM n a LEFT JOIN n x ON x.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2
)
SELECT day, orders, CASE WHEN day >= (SELECT min(day) FROM n) + 28 THEN m END AS expected_orders,
       CASE WHEN day >= (SELECT min(day) FROM n) + 28 AND s > 0 THEN (orders - m) / s END AS deviation
FROM b
"""
