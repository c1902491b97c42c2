"""Shared transforms: the building blocks every report starts from.

Each function takes the :class:`~mercato.sources.tables.Tables` (or the
DataFrames it names) and returns a lazy DataFrame at a stated grain.
Nothing here collects, caches or changes session settings.

Scale notes
-----------
* Payments are deduplicated with an aggregate, so Spark combines exact
  re-sent copies on the map side before any shuffle; a row repeated a
  billion times costs one row of shuffle per task.
* A person's first order is found with a ``min`` aggregate (partial
  aggregation again), never with a window partitioned by person, so one
  heavy buyer cannot pin a task.  :func:`person_months` reduces orders to
  one row per (month, person) first, so reports that need New/Repeat
  figures read the orders once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import item_value, month_start
from mercato.schema import DELIVERED
from mercato.sources.tables import Tables


def delivered_orders(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status`` (the analysed population)."""
    return t.purchase_orders.where(F.col("order_sts") == status)


def distinct_payments(t: Tables) -> DataFrame:
    """Payment rows with exact re-sent copies counted once."""
    written = t.fact("distinct_payments")
    return t.order_payment.dropDuplicates() if written is None else written


def payment_totals(t: Tables) -> DataFrame:
    """One row per order with payments: row count, total paid, largest installment count."""
    return distinct_payments(t).groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum("payment_val").alias("order_revenue"),
        F.max("payment_installmnt_no").alias("max_installments"),
    )


def order_revenue(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Paid delivered orders with their total paid and largest installment count.

    Grain: one row per delivered order having at least one payment row.
    Columns: order_id, cust_id, order_purchase_ts, payments, order_revenue,
    max_installments.  Payments are summed before the join, which is only
    right because ``order_id`` is the orders table's key.
    """
    if status == DELIVERED and t.fact("order_revenue") is not None:
        return t.fact("order_revenue")
    orders = delivered_orders(t, status).select("order_id", "cust_id", "order_purchase_ts")
    return orders.join(payment_totals(t), "order_id", "inner")


def orders_with_customer(orders: DataFrame, customers: DataFrame, *extra: str) -> DataFrame:
    """Resolve the order-level ``cust_id`` to the person; orders without a customer row drop."""
    people = customers.select("cust_id", "cust_unique_id", *extra)
    return orders.join(people, "cust_id", "inner")


def customer_orders(t: Tables) -> DataFrame:
    """Orders of any status whose customer is known, with the person, zip code and state of that customer.

    The order-level ``cust_id`` has done its work in the join and is left out.
    """
    written = t.fact("customer_orders")
    if written is not None:
        return written
    return orders_with_customer(t.purchase_orders, t.customers, "cust_zip_cd", "cust_state").drop("cust_id")


def paid_customer_orders(t: Tables) -> DataFrame:
    """Paid delivered orders as in :func:`order_revenue`, with the person and state of their customer."""
    if t.fact("customer_orders") is None:
        return orders_with_customer(order_revenue(t), t.customers, "cust_state")
    orders = customer_orders(t).where(F.col("order_sts") == DELIVERED)
    return orders.select("order_id", "order_purchase_ts", "cust_unique_id", "cust_state").join(
        payment_totals(t), "order_id", "inner"
    )


def person_month_counts(orders: DataFrame, person: str = "cust_unique_id") -> DataFrame:
    """One row per (order_month, person) with ``new_orders`` (0 or 1) and ``repeat_orders``.

    Like :func:`person_months`, for reports that need no revenue.  Which of two
    orders in the same second came first doesn't matter to counts, so the
    earliest time is enough, and Spark finds it without sorting the orders.
    """
    months = with_order_month(orders).groupBy("order_month", person).agg(
        F.count("*").alias("_n"), F.min("order_purchase_ts").alias("_first")
    )
    # A missing purchase time is the latest of all: it comes first only where a person has no other.
    first = F.min("_first").over(Window.partitionBy(person))
    is_first = F.col("_first").eqNullSafe(first).cast("int")
    return months.withColumn("new_orders", is_first).select(
        "order_month", person, "new_orders", (F.col("_n") - F.col("new_orders")).alias("repeat_orders")
    )


def person_months(
    orders: DataFrame, revenue: str, person: str = "cust_unique_id", whole_period: bool = False
) -> DataFrame:
    """One row per (order_month, person) saying how many of the person's orders are New and Repeat.

    A person's first order (earliest purchase time, nulls last, ties by
    order_id) is New; every other order is Repeat.  The orders are read
    once and reduced to (month, person) rows carrying the month's earliest
    order; the person's first order is then the minimum over their rows,
    taken with a window partitioned by person.  That window sees at most one
    row per month for any person, however many orders they place, so a
    heavy buyer cannot skew it.  With ``whole_period`` all orders count as one
    month (null), so each person has a single row and is shuffled once.

    Columns: order_month, person, new_orders (0 or 1), repeat_orders,
    new_revenue and repeat_revenue (sums over the column ``revenue``; null when
    there is none).
    """
    key = F.struct(
        F.col("order_purchase_ts").isNull().alias("ts_missing"),
        F.col("order_purchase_ts").alias("ts"),
        F.col("order_id").alias("order_id"),
    )
    value = F.col(revenue)
    dated = orders.withColumn("order_month", F.lit(None).cast("date")) if whole_period else with_order_month(orders)
    months = dated.groupBy("order_month", person).agg(
        F.count("*").alias("_n"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_valued"),
        F.min(F.struct(key.alias("k"), value.alias("v"))).alias("_first"),
    )
    joined = months.withColumn("_person_first", F.min("_first.k").over(Window.partitionBy(person)))
    is_first = F.col("_first.k") == F.col("_person_first")
    first_value = F.when(is_first, F.col("_first.v"))
    repeat_valued = F.col("_valued") - F.when(first_value.isNotNull(), 1).otherwise(0)
    return joined.select(
        "order_month",
        person,
        is_first.cast("int").alias("new_orders"),
        (F.col("_n") - is_first.cast("int")).alias("repeat_orders"),
        first_value.alias("new_revenue"),
        F.when(repeat_valued > 0, F.col("_sum") - F.coalesce(first_value, F.lit(0))).alias("repeat_revenue"),
    )


def with_order_month(df: DataFrame, ts: str = "order_purchase_ts") -> DataFrame:
    return df.withColumn("order_month", month_start(ts))


def delivered_items(t: Tables, *order_cols: str, status: str = DELIVERED) -> DataFrame:
    """Item rows of delivered orders, with chosen order columns attached."""
    orders = delivered_orders(t, status).select("order_id", *order_cols)
    return t.order_item.join(orders, "order_id", "inner")


def categorized_items(t: Tables, *order_cols: str) -> DataFrame:
    """Delivered items whose product exists and has a category; adds ``prod_catg_nm``."""
    written = t.fact("categorized_items")
    if written is not None and set(order_cols) <= set(written.columns):
        return written
    products = t.products.where(F.col("prod_catg_nm").isNotNull()).select("prod_id", "prod_catg_nm")
    return delivered_items(t, *order_cols).join(products, "prod_id", "inner")


def translate_categories(df: DataFrame, t: Tables) -> DataFrame:
    """Add the English category name; codes without a translation keep a null name.

    The translation list is a small lookup, but no broadcast is forced:
    Spark broadcasts it after checking its size (and AQE checks again at run
    time), and falls back to a shuffled join should it ever grow.
    """
    names = t.prod_catg_nm_eng.select("prod_catg_nm", "prod_catg_nm_eng")
    return df.join(names, "prod_catg_nm", "left")


def product_revenue(t: Tables) -> DataFrame:
    """Item revenue per prod_id over delivered items; null prod_id is one group."""
    return (
        delivered_items(t)
        .groupBy("prod_id")
        .agg(F.sum(item_value()).alias("revenue"))
    )


def tag_delivery(orders: DataFrame) -> DataFrame:
    """Add ``delivery_tag``: 'ontime' when delivered at or before the estimate, else 'late'.

    Orders missing either timestamp are dropped.  Full timestamps are
    compared, so 09:00 on the estimate's day is late against a midnight
    estimate.
    """
    return orders.where(
        F.col("order_dlvrd_cust_ts").isNotNull() & F.col("order_estmt_dlvry_ts").isNotNull()
    ).withColumn(
        "delivery_tag",
        F.when(F.col("order_dlvrd_cust_ts") <= F.col("order_estmt_dlvry_ts"), "ontime").otherwise(
            "late"
        ),
    )


def tag_installments(order_rev: DataFrame) -> DataFrame:
    """Label paid orders 'installment' (largest count above 1) or 'single-payment'."""
    return order_rev.withColumn(
        "payment_type",
        F.when(F.col("max_installments") > 1, "installment").otherwise("single-payment"),
    )
