"""Customer behaviour: new and repeat buyers, lifetime value, cohorts and gaps.

A customer is a person (``cust_unique_id``); each order carries its own
order-level ``cust_id``, resolved through the customers table.  Orders
whose ``cust_id`` has no customers row drop out of every report here.

Per-person work is done with aggregates (partial aggregation absorbs a
heavy buyer), with windows over one row per (person, month) (at most one
row per month for any person), or with the range-partitioned global row
number; never with a window over a person's raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import elapsed_days, ratio
from mercato.functions.sql import ORDER_REVENUE_CTE, sql_month_start, sql_ratio
from mercato.operators import transforms as tf
from mercato.operators.ranking import global_row_number, sort_small_result
from mercato.schema import DELIVERED
from mercato.session import checkpointed
from mercato.sources.tables import Tables, on_tables

PERSON = "cust_unique_id"


def _paid_orders_of_people(t: Tables) -> DataFrame:
    return tf.paid_customer_orders(t)


def _delivered_orders_of_people(t: Tables) -> DataFrame:
    orders = tf.customer_orders(t).where(F.col("order_sts") == DELIVERED)
    return orders.select("order_id", "order_purchase_ts", PERSON)


def _by_type(months: DataFrame, *keys: str) -> DataFrame:
    """New and Repeat people and revenue per ``keys``, one row per type present."""
    sums = months.groupBy(*keys).agg(
        F.count_if(F.col("new_orders") == 1).alias("_new_people"),
        F.sum("new_revenue").alias("_new_revenue"),
        F.count_if(F.col("repeat_orders") > 0).alias("_repeat_people"),
        F.sum("repeat_revenue").alias("_repeat_revenue"),
    )
    types = F.array(
        F.struct(
            F.lit("New").alias("cust_type"),
            F.col("_new_people").alias("no_of_cust"),
            F.col("_new_revenue").cast("decimal(38,2)").alias("revenue"),
        ),
        F.struct(
            F.lit("Repeat").alias("cust_type"),
            F.col("_repeat_people").alias("no_of_cust"),
            F.col("_repeat_revenue").cast("decimal(38,2)").alias("revenue"),
        ),
    )
    return sums.select(*keys, F.explode(types).alias("_t")).select(*keys, "_t.*").where(F.col("no_of_cust") > 0)


def paid_person_months(t: Tables) -> DataFrame:
    """New/Repeat figures per (purchase month, person) over paid delivered orders."""
    return tf.person_months(_paid_orders_of_people(t), "order_revenue")


@on_tables
def new_vs_repeat_customers(t: Tables) -> DataFrame:
    """Per purchase month: distinct people on first versus later paid orders, and their revenue.

    A person's first paid order is New, later ones Repeat; one person can
    be counted under both in the same month.
    """
    return sort_small_result(
        _by_type(paid_person_months(t), "order_month"), F.col("order_month").asc_nulls_last(), "cust_type"
    )


_TAGGED_CTE = f"""
{ORDER_REVENUE_CTE},
j AS (SELECT o.*, c.cust_unique_id FROM orev o JOIN customers c ON c.cust_id = o.cust_id),
n AS (
  SELECT *, {sql_month_start("order_purchase_ts")} AS order_month,
         CASE WHEN row_number() OVER (PARTITION BY cust_unique_id
                ORDER BY order_purchase_ts NULLS LAST, order_id) = 1 THEN 'New' ELSE 'Repeat' END AS cust_type
  FROM j
)"""

NEW_VS_REPEAT_CUSTOMERS_SQL = f"""
WITH {_TAGGED_CTE}
SELECT order_month, cust_type, count(DISTINCT cust_unique_id) AS no_of_cust, sum(order_revenue) AS revenue
FROM n GROUP BY 1, 2
ORDER BY order_month NULLS LAST, cust_type
"""


@on_tables
def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Per purchase month: distinct repeat and new people among all delivered orders, and the
    repeat rate truncated to a whole percent.

    The months of every person are known from one (month, person) table,
    so the three distinct counts are plain counts over it; a person with
    both tags in a month counts once in the denominator.
    """
    months = tf.person_month_counts(_delivered_orders_of_people(t))
    return (
        months.groupBy("order_month")
        .agg(
            F.count_if(F.col("repeat_orders") > 0).alias("no_of_repeat_cust"),
            F.count_if(F.col("new_orders") == 1).alias("no_of_new_cust"),
            F.count("*").alias("_people"),
        )
        .select(
            "order_month",
            "no_of_repeat_cust",
            "no_of_new_cust",
            F.call_function("div", F.col("no_of_repeat_cust") * 100, F.col("_people")).alias(
                "monthly_repeat_purchase_rate"
            ),
        )
    )


_DELIVERED_TAGGED_CTE = f"""
j AS (
  SELECT o.order_id, o.order_purchase_ts, c.cust_unique_id
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered'
),
n AS (
  SELECT *, {sql_month_start("order_purchase_ts")} AS order_month,
         CASE WHEN row_number() OVER (PARTITION BY cust_unique_id
                ORDER BY order_purchase_ts NULLS LAST, order_id) = 1 THEN 'New' ELSE 'Repeat' END AS cust_type
  FROM j
)"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_DELIVERED_TAGGED_CTE}
SELECT order_month,
       count(DISTINCT CASE WHEN cust_type = 'Repeat' THEN cust_unique_id END) AS no_of_repeat_cust,
       count(DISTINCT CASE WHEN cust_type = 'New' THEN cust_unique_id END) AS no_of_new_cust,
       count(DISTINCT CASE WHEN cust_type = 'Repeat' THEN cust_unique_id END) * 100
         // count(DISTINCT cust_unique_id) AS monthly_repeat_purchase_rate
FROM n GROUP BY 1
"""


@on_tables
def customer_lifetime_value(t: Tables) -> DataFrame:
    """Historical revenue, first and last purchase of every person with a paid delivered order."""
    return _paid_orders_of_people(t).groupBy(PERSON).agg(
        F.sum("order_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.min("order_purchase_ts").alias("first_ord_ts"),
        F.max("order_purchase_ts").alias("last_ord_ts"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT c.cust_unique_id, sum(o.order_revenue) AS total_revenue,
       min(o.order_purchase_ts) AS first_ord_ts, max(o.order_purchase_ts) AS last_ord_ts
FROM orev o JOIN customers c ON c.cust_id = o.cust_id
GROUP BY 1
"""


@on_tables
def revenue_share_by_customer_type(t: Tables) -> DataFrame:
    """Whole-period revenue and share of first orders versus later orders."""
    by_type = _by_type(tf.person_months(_paid_orders_of_people(t), "order_revenue", whole_period=True))
    total = F.sum("revenue").over(Window.partitionBy())
    return by_type.select("cust_type", "revenue", ratio("revenue", total, factor=100).alias("revenue_share_pct"))


REVENUE_SHARE_BY_CUSTOMER_TYPE_SQL = f"""
WITH {_TAGGED_CTE},
s AS (SELECT cust_type, sum(order_revenue) AS revenue FROM n GROUP BY 1),
a AS (SELECT *, sum(revenue) OVER () AS total FROM s)
SELECT cust_type, revenue, {sql_ratio("revenue", "total", 100)} AS revenue_share_pct FROM a
"""


@on_tables
def overall_repeat_rate(t: Tables) -> DataFrame:
    """Share of people with two or more delivered orders over the whole period."""
    per_person = _delivered_orders_of_people(t).groupBy(PERSON).agg(F.count("*").alias("n"))
    return per_person.agg(
        F.count("*").alias("all_customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers")
    ).withColumn("repeat_rate_pct", ratio("repeat_customers", "all_customers", factor=100))


OVERALL_REPEAT_RATE_SQL = f"""
WITH p AS (
  SELECT c.cust_unique_id, count(*) AS n
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered' GROUP BY 1
),
a AS (SELECT count(*) AS all_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers FROM p)
SELECT all_customers, repeat_customers,
       {sql_ratio("repeat_customers", "all_customers", 100)} AS repeat_rate_pct
FROM a
"""


@on_tables
def customer_profile(t: Tables) -> DataFrame:
    """One row per person: orders of any status, delivered orders, first and last purchase,
    delivered revenue and the number of states they ordered from."""
    people = tf.customer_orders(t).select("order_id", "order_sts", "order_purchase_ts", PERSON, "cust_state")
    revenue = tf.payment_totals(t).select("order_id", "order_revenue")
    delivered = F.col("order_sts") == "delivered"
    return (
        people.join(revenue, "order_id", "left")
        .groupBy(PERSON)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(delivered).alias("delivered_orders"),
            F.min("order_purchase_ts").alias("first_purchase_ts"),
            F.max("order_purchase_ts").alias("last_purchase_ts"),
            F.sum(F.when(delivered, F.col("order_revenue"))).cast("decimal(38,2)").alias("delivered_revenue"),
            F.count_distinct("cust_state").alias("states"),
        )
    )


CUSTOMER_PROFILE_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT c.cust_unique_id, count(*) AS orders,
       count(*) FILTER (WHERE o.order_sts = 'delivered') AS delivered_orders,
       min(o.order_purchase_ts) AS first_purchase_ts, max(o.order_purchase_ts) AS last_purchase_ts,
       sum(r.order_revenue) AS delivered_revenue, count(DISTINCT c.cust_state) AS states
FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
LEFT JOIN orev r ON r.order_id = o.order_id
GROUP BY 1
"""


def _score(position: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (position - 1) / n)).cast("int")


@on_tables
def rfm_segments(t: Tables) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) of every person with paid delivered orders.

    Each score is the person's quintile by exact position in a total order,
    so all three positions come from the distributed global row number;
    the huge tie of one-order people is split across tasks.
    """
    orders = _paid_orders_of_people(t)
    people = (
        orders.groupBy(PERSON)
        .agg(
            F.count("*").alias("frequency"),
            F.sum("order_revenue").cast("decimal(38,2)").alias("monetary"),
            F.max("order_purchase_ts").alias("last_ord_ts"),
        )
        .where(F.col("last_ord_ts").isNotNull())
    )
    people = checkpointed(people)
    reference = people.agg(F.max(F.col("last_ord_ts").cast("date"))).scalar()
    n = people.agg(F.count("*")).scalar()
    people = people.select(
        PERSON,
        F.datediff(reference, F.col("last_ord_ts").cast("date")).alias("recency_days"),
        "frequency",
        "monetary",
        n.alias("_n"),
    )
    rankings = [
        ("_r", [F.col("recency_days").desc(), F.col(PERSON)]),
        ("_f", [F.col("frequency").asc(), F.col(PERSON)]),
        ("_m", [F.col("monetary").asc_nulls_first(), F.col(PERSON)]),
    ]
    for name, order in rankings:
        people = global_row_number(people, order, name, materialize_input=False)
    return people.select(
        PERSON,
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("_r"), F.col("_n")).alias("r_score"),
        _score(F.col("_f"), F.col("_n")).alias("f_score"),
        _score(F.col("_m"), F.col("_n")).alias("m_score"),
    )


RFM_SEGMENTS_SQL = f"""
WITH {ORDER_REVENUE_CTE},
p AS (
  SELECT c.cust_unique_id, count(*) AS frequency, sum(o.order_revenue) AS monetary,
         max(o.order_purchase_ts) AS last_ord_ts
  FROM orev o JOIN customers c ON c.cust_id = o.cust_id GROUP BY 1
),
q AS (SELECT * FROM p WHERE last_ord_ts IS NOT NULL),
r AS (
  SELECT cust_unique_id, frequency, monetary,
         CAST((SELECT max(CAST(last_ord_ts AS DATE)) FROM q) - CAST(last_ord_ts AS DATE) AS INTEGER) AS recency_days
  FROM q
),
s AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days DESC, cust_unique_id) AS pr,
    row_number() OVER (ORDER BY frequency, cust_unique_id) AS pf,
    row_number() OVER (ORDER BY monetary NULLS FIRST, cust_unique_id) AS pm
  FROM r
)
SELECT cust_unique_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (pr - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (pf - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (pm - 1)) // n AS INTEGER) AS m_score
FROM s
"""


@on_tables
def cohort_retention(t: Tables) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort ordering in each later month.

    Orders are first reduced to one row per (person, month), so a person's
    cohort month is a window minimum over at most one row per month.  Every
    person is active in their cohort month, so a cohort's size is its count
    at offset 0, read with a window over the cohort's (bounded) offsets.
    """
    orders = _delivered_orders_of_people(t).where(F.col("order_purchase_ts").isNotNull())
    active = tf.with_order_month(orders).select(PERSON, "order_month").distinct()
    active = active.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy(PERSON)))
    offset = (F.year("order_month") - F.year("cohort_month")) * 12 + (
        F.month("order_month") - F.month("cohort_month")
    )
    counts = active.groupBy("cohort_month", offset.cast("int").alias("month_offset")).agg(
        F.count("*").alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        size.alias("cohort_size"),
    ).withColumn("retention_pct", ratio("active_customers", "cohort_size", factor=100))


COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.cust_unique_id, {sql_month_start("o.order_purchase_ts")} AS order_month
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered' AND o.order_purchase_ts IS NOT NULL
),
k AS (SELECT cust_unique_id, min(order_month) AS cohort_month FROM a GROUP BY 1),
j AS (
  SELECT k.cohort_month,
         CAST(12 * (year(a.order_month) - year(k.cohort_month))
              + (month(a.order_month) - month(k.cohort_month)) AS INTEGER) AS month_offset,
         a.cust_unique_id
  FROM a JOIN k USING (cust_unique_id)
),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM k GROUP BY 1),
g AS (SELECT cohort_month, month_offset, count(*) AS active_customers FROM j GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, g.active_customers, s.cohort_size,
       {sql_ratio("g.active_customers", "s.cohort_size", 100)} AS retention_pct
FROM g JOIN s USING (cohort_month)
"""


@on_tables
def customer_order_gaps(t: Tables) -> DataFrame:
    """Per returning person, days between consecutive delivered orders (mean, min, max).

    Gaps are taken within each day of a person first, then between a
    person's days, so the orders of a heavy buyer are spread over tasks and
    no task sees more than one row per day of them at once.  The gaps of a
    person add up to the time from their first order to their last.
    """
    orders = _delivered_orders_of_people(t).where(F.col("order_purchase_ts").isNotNull())
    orders = orders.select(PERSON, "order_purchase_ts", F.to_date("order_purchase_ts").alias("_day"))
    same_day = Window.partitionBy(PERSON, "_day").orderBy("order_purchase_ts")
    days = (
        orders.withColumn("_prev_ts", F.lag("order_purchase_ts").over(same_day))
        .withColumn("_gap", elapsed_days("_prev_ts", "order_purchase_ts"))
        .groupBy(PERSON, "_day")
        .agg(
            F.count("*").alias("_orders"),
            F.min("_gap").alias("_shortest"),
            F.max("_gap").alias("_longest"),
            F.min("order_purchase_ts").alias("_first"),
            F.max("order_purchase_ts").alias("_last"),
        )
    )
    people = (
        days.withColumn("_prev_ts", F.lag("_last").over(Window.partitionBy(PERSON).orderBy("_day")))
        .withColumn("_gap", elapsed_days("_prev_ts", "_first"))
        .groupBy(PERSON)
        .agg(
            F.sum("_orders").alias("orders"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.min(F.least("_shortest", "_gap")).alias("min_gap_days"),
            F.max(F.greatest("_longest", "_gap")).alias("max_gap_days"),
        )
        .where(F.col("orders") >= 2)
    )
    return people.select(
        PERSON,
        "orders",
        (elapsed_days("_first", "_last") / (F.col("orders") - 1)).alias("avg_gap_days"),
        "min_gap_days",
        "max_gap_days",
    )


CUSTOMER_ORDER_GAPS_SQL = """
WITH j AS (
  SELECT c.cust_unique_id, o.order_id, o.order_purchase_ts
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id
  WHERE o.order_sts = 'delivered' AND o.order_purchase_ts IS NOT NULL
),
g AS (
  SELECT cust_unique_id,
         epoch_us(order_purchase_ts) - lag(epoch_us(order_purchase_ts))
           OVER (PARTITION BY cust_unique_id ORDER BY order_purchase_ts, order_id) AS gap_us
  FROM j
)
SELECT cust_unique_id, count(*) AS orders, avg(gap_us / 86400000000.0) AS avg_gap_days,
       min(gap_us / 86400000000.0) AS min_gap_days, max(gap_us / 86400000000.0) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""
