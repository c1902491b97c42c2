"""Jobs that write tables: facts for reuse, audit and report outputs, the typed load.

Every job takes an output folder; when none is given it makes a fresh one
under the session's shared checkpoint folder.  Each output is written with
``overwrite``, so rerunning a job (or running it again after a failure)
replaces its earlier output instead of adding to it.  A job returns its
summary read back from what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators import transforms as tf
from mercato.operators import quality
from mercato.operators.quality import AUDITS
from mercato.plans import customers, delivery, payments, products, revenue, reviews
from mercato.schema import NOT_NULL, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from mercato.session import checkpointed, new_run_dir
from mercato.sources.tables import Tables, on_tables, read_table, store_table, table_path

BUSINESS_REPORTS = {
    "monthly_revenue_growth": revenue.monthly_revenue_growth,
    "new_vs_repeat_customers": customers.new_vs_repeat_customers,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "category_revenue": products.category_revenue,
    "revenue_concentration": products.revenue_concentration,
    "avg_delivery_time": delivery.avg_delivery_time,
    "delivery_rates": delivery.delivery_rates,
    "payment_method_breakdown": payments.payment_method_breakdown,
    "installment_analysis": payments.installment_analysis,
    "review_revenue_correlation": reviews.review_revenue_correlation,
    "revenue_by_review_score": reviews.revenue_by_review_score,
    "late_delivery_review_impact": reviews.late_delivery_review_impact,
}


# Reference SQL of each business report and audit, by name.
BUSINESS_REPORT_SQL = {
    "monthly_revenue_growth": revenue.MONTHLY_REVENUE_GROWTH_SQL,
    "new_vs_repeat_customers": customers.NEW_VS_REPEAT_CUSTOMERS_SQL,
    "repeat_purchase_rate": customers.REPEAT_PURCHASE_RATE_SQL,
    "customer_lifetime_value": customers.CUSTOMER_LIFETIME_VALUE_SQL,
    "category_revenue": products.CATEGORY_REVENUE_SQL,
    "revenue_concentration": products.REVENUE_CONCENTRATION_SQL,
    "avg_delivery_time": delivery.AVG_DELIVERY_TIME_SQL,
    "delivery_rates": delivery.DELIVERY_RATES_SQL,
    "payment_method_breakdown": payments.PAYMENT_METHOD_BREAKDOWN_SQL,
    "installment_analysis": payments.INSTALLMENT_ANALYSIS_SQL,
    "review_revenue_correlation": reviews.REVIEW_REVENUE_CORRELATION_SQL,
    "revenue_by_review_score": reviews.REVENUE_BY_REVIEW_SCORE_SQL,
    "late_delivery_review_impact": reviews.LATE_DELIVERY_REVIEW_IMPACT_SQL,
}
AUDIT_SQL = {
    "audit_not_null": quality.AUDIT_NOT_NULL_SQL,
    "audit_primary_keys": quality.AUDIT_PRIMARY_KEYS_SQL,
    "audit_foreign_keys": quality.AUDIT_FOREIGN_KEYS_SQL,
    "audit_column_types": quality.AUDIT_COLUMN_TYPES_SQL,
    "audit_soft_references": quality.AUDIT_SOFT_REFERENCES_SQL,
    "audit_zip_duplicates": quality.AUDIT_ZIP_DUPLICATES_SQL,
    "audit_payment_totals": quality.AUDIT_PAYMENT_TOTALS_SQL,
    "audit_review_scores": quality.AUDIT_REVIEW_SCORES_SQL,
}


def _count_sql(queries: dict[str, str], label: str, count: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, count(*) AS {count} FROM ({sql}) q" for name, sql in queries.items()
    )


QUALITY_AUDIT_REPORT_SQL = _count_sql(AUDIT_SQL, "audit", "result_rows")
PUBLISH_BUSINESS_REPORTS_SQL = _count_sql(BUSINESS_REPORT_SQL, "report", "rows")


def _out(t: Tables, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_run_dir(t.spark, name)


def _write_counted(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def summarise_outputs(t: Tables, rows: list[tuple[str, str]], label: str, count: str, path: str) -> DataFrame:
    """Row counts of written outputs, as one small table, itself written to ``path``."""
    spark = t.spark
    counts = [spark.read.parquet(p).agg(F.count("*").alias(count)).select(F.lit(name).alias(label), count) for name, p in rows]
    return _write_counted(reduce(DataFrame.unionByName, counts).coalesce(1), path)


@on_tables
def write_order_revenue(t: Tables, out: str | None = None) -> DataFrame:
    """Write the order-level revenue fact (one row per paid delivered order) and return it."""
    path = _out(t, out, "order_revenue")
    return _write_counted(revenue.order_revenue(t), path)


@on_tables
def write_quarantine(t: Tables, out: str | None = None) -> DataFrame:
    """Write the item, payment and review rows that break a rule, one row per reason, and return them."""
    return _write_counted(quality.quarantine_invalid_rows(t), _out(t, out, "invalid_rows"))


@on_tables
def order_item_fact(t: Tables, out: str | None = None) -> DataFrame:
    """Write the wide item fact: each item with its order, person, category and seller state.

    Every item row is kept; a lookup that finds no match leaves nulls.  The
    person is resolved at order grain first (orders to customers), so the
    item table is shuffled once for the order lookup and once for products;
    Spark broadcasts the small lookups after checking their size.
    """
    orders = t.purchase_orders.select("order_id", "order_sts", "order_purchase_ts", "cust_id").join(
        t.customers.select("cust_id", "cust_unique_id", "cust_state"), "cust_id", "left"
    )
    goods = tf.translate_categories(t.products.select("prod_id", "prod_catg_nm"), t)
    sellers = t.seller.select("seller_id", "seller_state")
    fact = (
        t.order_item.select("order_id", "order_item_id", "prod_id", "seller_id", "price", "freight_val")
        .join(orders, "order_id", "left")
        .join(goods, "prod_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "prod_id",
            "seller_id",
            "price",
            "freight_val",
            "order_sts",
            "order_purchase_ts",
            "cust_unique_id",
            "cust_state",
            "prod_catg_nm",
            "prod_catg_nm_eng",
            "seller_state",
        )
    )
    return _write_counted(fact, _out(t, out, "order_item_fact"))


ORDER_ITEM_FACT_SQL = """
SELECT i.order_id, i.order_item_id, i.prod_id, i.seller_id, i.price, i.freight_val,
       o.order_sts, o.order_purchase_ts, c.cust_unique_id, c.cust_state, p.prod_catg_nm, e.prod_catg_nm_eng,
       s.seller_state
FROM order_item i
LEFT JOIN purchase_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.cust_id = o.cust_id
LEFT JOIN products p ON p.prod_id = i.prod_id
LEFT JOIN prod_catg_nm_eng e ON e.prod_catg_nm = p.prod_catg_nm
LEFT JOIN seller s ON s.seller_id = i.seller_id
"""


@on_tables
def quality_audit_report(t: Tables, out: str | None = None) -> DataFrame:
    """Run the eight audits, write each full result, and summarise their row counts."""
    root = _out(t, out, "quality_audit_report")
    written = []
    for name, audit in AUDITS.items():
        audit(t).write.mode("overwrite").parquet(f"{root}/{name}")
        written.append((name, f"{root}/{name}"))
    return summarise_outputs(t, written, "audit", "result_rows", f"{root}/summary")


@on_tables
def publish_business_reports(t: Tables, out: str | None = None) -> DataFrame:
    """Compute the thirteen business reports, write each to its own folder, summarise row counts.

    The order revenue fact that most reports start from is computed once
    and written first, then reused, instead of being rebuilt by each report.
    """
    root = _out(t, out, "business_reports")
    fact = _write_counted(revenue.order_revenue(t), f"{root}/_facts/order_revenue")
    t = t.with_facts(order_revenue=fact)
    written = []
    for name, report in BUSINESS_REPORTS.items():
        report(t).write.mode("overwrite").parquet(f"{root}/{name}")
        written.append((name, f"{root}/{name}"))
    return summarise_outputs(t, written, "report", "rows", f"{root}/summary")


def _null_violation(table: str):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[table]])


def _checked_rows(df: DataFrame, cols: list[str], key: tuple[str, ...], shared: str) -> DataFrame:
    """Distinct rows with their ``_copies``, and ``_variants``: how many different rows hold the row's key.

    A first pass shuffles only a hash of each key and writes the hashes that
    occur more than once to ``shared``.  Rows with any other hash are alone
    with their key and stay where they are.  Only the rest is compared in
    full, so two keys that merely share a hash are still told apart.
    """
    hashed = df.select(*cols, F.xxhash64(*key).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1).select("_hash")
    repeated = _write_counted(repeated, shared)
    alone = hashed.join(repeated, "_hash", "left_anti").select(
        *cols, F.lit(1).cast("long").alias("_copies"), F.lit(1).cast("long").alias("_variants")
    )
    several = hashed.join(repeated, "_hash", "left_semi")
    distinct = checkpointed(several.groupBy(*cols).agg(F.count("*").alias("_copies")))
    variants = distinct.groupBy(*key).agg(F.count("*").alias("_variants"))
    variants = variants.select(*[F.col(k).alias(f"_key_{k}") for k in key], "_variants")
    on = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]
    return alone.unionByName(distinct.join(variants, on, "left").select(*cols, "_copies", "_variants"))


def load_table(df: DataFrame, table: str, out: str) -> None:
    """Validate one raw table and write its clean rows and its quarantine.

    Exact copies in a keyed table are collapsed with an aggregate, so a huge
    group of copies costs one row per task.  A key held by two different rows
    is a conflict: all such rows are quarantined.  A row with a null in a
    not-null column is quarantined too.  Clean rows are written once each;
    geolocation has no key, so its clean rows are written as they come,
    copies included.
    """
    cols = [f.name for f in SCHEMAS[table]]
    key = PRIMARY_KEYS.get(table)
    if key:
        checked = _checked_rows(df, cols, key, f"{new_run_dir(df.sparkSession, 'repeated_keys')}/{table}")
        conflict = F.col("_variants") > 1
    else:
        checked = df.select(*cols, F.lit(1).cast("long").alias("_copies"))
        conflict = F.lit(False)
    reason = F.when(_null_violation(table), "null_in_not_null_column").when(conflict, "key_conflict")
    checked = checked.withColumn("reason", reason)
    clean = checked.where(F.col("reason").isNull())
    by_status = ("order_sts",) if table == "purchase_orders" else ()
    store_table(clean.select(*cols), table_path(f"{out}/tables", table), partition_by=by_status)
    bad = checked.where(F.col("reason").isNotNull()).groupBy(*cols, "reason").agg(F.sum("_copies").alias("_copies"))
    bad.select(
        F.lit(table).alias("table_name"),
        "reason",
        F.to_json(F.struct(*cols)).alias("row"),
        F.col("_copies").alias("copies"),
    ).write.mode("overwrite").parquet(f"{out}/quarantine/table_name={table}")


@on_tables
def load_marketplace_tables(t: Tables, out: str | None = None) -> DataFrame:
    """Load the nine raw tables into typed tables plus a quarantine, and summarise.

    Output per table: rows read, distinct rows written and input rows
    quarantined (copies included).  The clean tables go to
    ``<out>/tables/<table>.parquet``, so ``Tables.read(spark, out + "/tables")``
    runs every report on them; orders are partitioned by status, which
    lets the delivered-order filter skip the other statuses' files.  Each table folder is overwritten as a whole, so a rerun or a
    restart after a failure yields the same tables.
    """
    root = _out(t, out, "marketplace_tables")
    spark = t.spark
    for table in TABLE_NAMES:
        load_table(t[table], table, root)
    summaries = []
    for table in TABLE_NAMES:
        read = t[table].agg(F.count("*").alias("rows_read"))
        loaded = read_table(spark, f"{root}/tables", table).agg(F.count("*").alias("rows_loaded"))
        bad = spark.read.parquet(f"{root}/quarantine/table_name={table}").agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_quarantined")
        )
        summaries.append(
            spark.range(1).select(
                F.lit(table).alias("table_name"),
                read.scalar().alias("rows_read"),
                loaded.scalar().alias("rows_loaded"),
                bad.scalar().alias("rows_quarantined"),
            )
        )
    return _write_counted(reduce(DataFrame.unionByName, summaries).coalesce(1), f"{root}/summary")


def _load_sql(table: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in NOT_NULL[table])
    if table in PRIMARY_KEYS:
        return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM d_{table} WHERE NOT bad) AS rows_loaded,
       (SELECT coalesce(sum(copies), 0) FROM d_{table} WHERE bad) AS rows_quarantined
FROM (SELECT 1) one"""
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({nulls})) AS rows_loaded,
       count(*) FILTER (WHERE {nulls}) AS rows_quarantined
FROM {table}"""


def _load_cte(table: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[table])
    nulls = " OR ".join(f"{c} IS NULL" for c in NOT_NULL[table])
    keys = ", ".join(PRIMARY_KEYS[table])
    return f"""d_{table} AS (
  SELECT *, ({nulls}) OR count(*) OVER (PARTITION BY {keys}) > 1 AS bad
  FROM (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL) x
)"""


LOAD_MARKETPLACE_TABLES_SQL = (
    "WITH "
    + ",\n".join(_load_cte(t) for t in TABLE_NAMES if t in PRIMARY_KEYS)
    + "\n"
    + "\nUNION ALL\n".join(_load_sql(t) for t in TABLE_NAMES)
)
