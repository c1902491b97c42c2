"""Writing any reports by name, each in full to its own folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mercato.operators import quality
from mercato.operators import transforms as tf
from mercato.plans import (
    addresses,
    approximate,
    baskets,
    customers,
    daily,
    delivery,
    forecast,
    geo,
    orders,
    payments,
    products,
    revenue,
    reviews,
    sellers,
)
from mercato.plans.jobs import summarise_outputs
from mercato.session import new_run_dir
from mercato.sources.tables import Tables, on_tables, store_table

REPORT_MODULES = (
    revenue, customers, orders, products, baskets, forecast, delivery, daily, payments, reviews, sellers, geo, addresses,
    approximate,
)
#: What analysts take home besides the thirteen business reports.
STANDARD_EXPORT = (
    "top_categories", "split_payments", "revenue_share_by_customer_type", "overall_repeat_rate", "rank_products",
    "order_status_summary", "customer_profile", "revenue_pareto_curve", "rfm_segments", "top_products_per_category",
    "review_comment_rate_by_score", "cohort_retention", "seller_scorecard", "revenue_by_customer_state", "zip_centroids",
    "seller_customer_distance", "fulfillment_stage_times", "shipping_limit_breaches", "review_response_time",
    "basket_size_distribution", "cumulative_monthly_revenue", "category_monthly_revenue", "freight_share_by_category",
    "multi_seller_orders", "customer_order_gaps", "delivery_time_by_state", "late_rate_by_month", "review_score_by_month",
    "payment_type_by_month", "installment_count_distribution",
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Every report function that takes the tables and returns a DataFrame, by name."""
    found = {**quality.AUDITS, "quarantine_invalid_rows": quality.quarantine_invalid_rows}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and hasattr(fn, "__wrapped__") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


class SharedTables:
    """Copies of the tables that most reports join by order, dealt into buckets by ``order_id``.

    Spark joins and groups such copies by order without moving a row, so many
    reports share one shuffle.  Orders with their customer, distinct payments
    and items with their category are kept likewise.  Each copy is written
    when the first report reads it.  :meth:`forget` takes their names out of the
    session's catalog; the files stay in the shared folder, like a checkpoint.
    """

    def __init__(self, t: Tables):
        self._raw = t
        self._root = new_run_dir(t.spark, "shared_tables")
        self._names: list[str] = []
        by_order = Tables(self._load, t.spark)
        self.tables = by_order.with_facts(
            distinct_payments=lambda: self._in_buckets("distinct_payments", tf.distinct_payments(t)),
            customer_orders=lambda: self._in_buckets("customer_orders", tf.customer_orders(t)),
            categorized_items=lambda: self._categorized_items(by_order),
        )

    def _load(self, name: str) -> DataFrame:
        df = self._raw[name]
        return self._in_buckets(name, df) if name in ("purchase_orders", "order_item") else df

    def _in_buckets(self, name: str, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{self._root.rsplit('-', 1)[1]}"
        writer = df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id")
        self._names.append(table)
        writer.option("path", f"{self._root}/{name}").saveAsTable(table, format="parquet")
        return spark.table(table)

    def _categorized_items(self, t: Tables) -> DataFrame:
        path = f"{self._root}/categorized_items"
        items = tf.categorized_items(t, "order_purchase_ts")
        store_table(items.select("order_id", "prod_id", "price", "freight_val", "order_purchase_ts", "prod_catg_nm"), path)
        return t.spark.read.parquet(path)

    def forget(self) -> None:
        for table in self._names:
            self._raw.spark.sql(f"DROP TABLE IF EXISTS {table}")


@on_tables
def export_reports(t: Tables, names: Sequence[str] = STANDARD_EXPORT, out: str | None = None) -> DataFrame:
    """Write each named report to ``<out>/<name>``, replacing an earlier one, and count the rows written.

    An unknown name fails before anything is written.
    """
    known = reports()
    if unknown := sorted(set(names) - set(known)):
        raise KeyError(f"unknown reports: {', '.join(unknown)}")
    root = out.rstrip("/") if out else new_run_dir(t.spark, "exported_reports")
    shared = SharedTables(t)
    try:
        for name in names:
            store_table(known[name](shared.tables), f"{root}/{name}")
    finally:
        shared.forget()
    return summarise_outputs(t, [(name, f"{root}/{name}") for name in names], "report", "rows", f"{root}/summary")
