"""Structured Streaming jobs over the order, payment, review and item feeds.

Each job has three parts: a transformation of the input stream (usable with
any source), ``start_*`` which runs it against Parquet files arriving in a
folder with a checkpoint, and ``read_*`` which returns the current result.

No job uses a watermark: rows can arrive weeks late and every one must
count, so aggregation state is kept for every key.  The keys are dates or
(seller, date) pairs, which grow slowly; deduplication keeps one entry per
payment key, for which the RocksDB state store provider (set in
:mod:`mercato.session`) keeps state on disk rather than in memory.  A
restart resumes from the checkpoint, so nothing is counted twice.

Orders are usually paid before they are delivered, so monthly revenue keeps
the payments that the stream brings and joins them to the orders only when
the figures are read: an order counts as soon as its status is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days, is_valid_score, item_value, score_value
from mercato.schema import DELIVERED, SCHEMAS
from mercato.streaming.sinks import latest_rows, read_feed, start_append_stream, start_update_stream


def daily_orders(orders: DataFrame) -> DataFrame:
    """Order counts per purchase date and stored status."""
    return orders.groupBy(
        F.to_date("order_purchase_ts").alias("purchase_date"), F.col("order_sts")
    ).agg(F.count("*").alias("orders"))


def start_daily_orders(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    stream = daily_orders(read_feed(spark, feed, "purchase_orders"))
    return start_update_stream(stream, out, checkpoint, "daily_orders", available_now)


def read_daily_orders(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["purchase_date", "order_sts"]).select("purchase_date", "order_sts", "orders")


def daily_review_scores(reviews: DataFrame) -> DataFrame:
    """Review counts, valid scores and mean valid score per creation date."""
    return reviews.groupBy(F.to_date("review_creation_ts").alias("review_date")).agg(
        F.count("*").alias("reviews"),
        F.count_if(is_valid_score("review_score")).alias("valid_reviews"),
        F.avg(score_value("review_score")).alias("avg_score"),
    )


def start_daily_review_scores(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    stream = daily_review_scores(read_feed(spark, feed, "order_review"))
    return start_update_stream(stream, out, checkpoint, "daily_review_scores", available_now)


def read_daily_review_scores(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["review_date"]).select("review_date", "reviews", "valid_reviews", "avg_score")


def seller_daily_items(items: DataFrame) -> DataFrame:
    """Item rows and value per seller and shipping-deadline date."""
    return items.groupBy(
        F.col("seller_id"), F.to_date("shipping_limit_ts").alias("limit_date")
    ).agg(F.count("*").alias("items"), F.sum(item_value()).cast("decimal(38,2)").alias("item_value"))


def start_seller_daily_items(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    stream = seller_daily_items(read_feed(spark, feed, "order_item"))
    return start_update_stream(stream, out, checkpoint, "seller_daily_items", available_now)


def read_seller_daily_items(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["seller_id", "limit_date"]).select("seller_id", "limit_date", "items", "item_value")


def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """One alert per delivered order that arrived after its estimated time (stateless)."""
    late = (
        (F.col("order_sts") == DELIVERED)
        & F.col("order_dlvrd_cust_ts").isNotNull()
        & F.col("order_estmt_dlvry_ts").isNotNull()
        & (F.col("order_dlvrd_cust_ts") > F.col("order_estmt_dlvry_ts"))
    )
    return orders.where(late).select(
        "order_id",
        "cust_id",
        "order_dlvrd_cust_ts",
        "order_estmt_dlvry_ts",
        calendar_days("order_estmt_dlvry_ts", "order_dlvrd_cust_ts").alias("days_late"),
    )


def start_late_delivery_alerts(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    stream = late_delivery_alerts(read_feed(spark, feed, "purchase_orders"))
    return start_append_stream(stream, out, checkpoint, "late_delivery_alerts", available_now)


def read_late_delivery_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def payment_dedup(payments: DataFrame) -> DataFrame:
    """Payment rows with re-sent rows dropped: the first row of each (order_id, payment_seq_no)."""
    return payments.dropDuplicates(["order_id", "payment_seq_no"])


def start_payment_dedup(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    stream = payment_dedup(read_feed(spark, feed, "order_payment"))
    return start_append_stream(stream, out, checkpoint, "payment_dedup", available_now)


def read_payment_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*[f.name for f in SCHEMAS["order_payment"]])


def monthly_revenue(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue and paid-order counts of delivered orders; exact repeated payment rows count once."""
    paid = payments.dropDuplicates().groupBy("order_id").agg(F.sum("payment_val").alias("_paid"))
    delivered = orders.where(F.col("order_sts") == DELIVERED).select(
        "order_id",
        F.year("order_purchase_ts").alias("order_year"),
        F.month("order_purchase_ts").alias("order_month"),
    )
    return (
        delivered.join(paid, "order_id")
        .groupBy("order_year", "order_month")
        .agg(F.sum("_paid").cast("decimal(30,2)").alias("total_revenue"), F.count("*").alias("total_orders"))
    )


def start_monthly_revenue(spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True):
    """Stream payment rows, each distinct one once, into the table that :func:`read_monthly_revenue` sums."""
    stream = read_feed(spark, feed, "order_payment").dropDuplicates()
    return start_append_stream(stream, out, checkpoint, "monthly_revenue", available_now)


def read_monthly_revenue(spark: SparkSession, out: str, orders: DataFrame) -> DataFrame:
    """Monthly figures of the payments so far, by the orders as they stand now."""
    return monthly_revenue(spark.read.schema(SCHEMAS["order_payment"]).parquet(out), orders)
