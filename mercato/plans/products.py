"""Product and category performance over delivered item revenue.

Item revenue is price plus freight of each item row (there is no quantity
column: several units are several rows).  An item with a null price or
freight adds nothing to a sum or mean but still counts as an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import item_value, mean_double, ratio
from mercato.functions.sql import sql_month_start, sql_ratio
from mercato.operators import transforms as tf
from mercato.operators.ranking import global_row_number, sort_small_result, top_k_per_group
from mercato.sources.tables import Tables, on_tables


def revenue_order():
    """Revenue descending with null revenue first; ties by prod_id, null prod_id last."""
    return [F.col("revenue").desc_nulls_first(), F.col("prod_id").asc_nulls_last()]


@on_tables
def category_revenue(t: Tables) -> DataFrame:
    """Revenue, orders, items and average item value per category of delivered items."""
    items = tf.translate_categories(tf.categorized_items(t), t)
    value = item_value()
    ranked = (
        items.groupBy("prod_catg_nm", "prod_catg_nm_eng")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("*").alias("total_items_sold"),
            F.sum(value).alias("_sum"),
            F.count(value).alias("_valued"),
        )
        .select(
            "prod_catg_nm",
            "prod_catg_nm_eng",
            "total_orders",
            "total_items_sold",
            ratio("_sum", "_valued").alias("avg_item_value"),
            F.col("_sum").cast("decimal(38,2)").alias("revenue"),
        )
    )
    return sort_small_result(ranked, F.col("revenue").desc_nulls_first(), F.col("prod_catg_nm"))


_CATEGORY_ITEMS_CTE = """
ci AS (
  SELECT i.*, p.prod_catg_nm, o.order_purchase_ts
  FROM order_item i
  JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  JOIN products p ON p.prod_id = i.prod_id AND p.prod_catg_nm IS NOT NULL
)"""

_CATEGORY_REVENUE_BODY = f"""
WITH {_CATEGORY_ITEMS_CTE},
g AS (
  SELECT ci.prod_catg_nm, e.prod_catg_nm_eng, count(DISTINCT order_id) AS total_orders,
         count(*) AS total_items_sold, sum(price + freight_val) AS s, count(price + freight_val) AS k
  FROM ci LEFT JOIN prod_catg_nm_eng e ON e.prod_catg_nm = ci.prod_catg_nm
  GROUP BY 1, 2
)
SELECT prod_catg_nm, prod_catg_nm_eng, total_orders, total_items_sold,
       {sql_ratio("s", "k")} AS avg_item_value, CAST(s AS DECIMAL(38,2)) AS revenue
FROM g"""

CATEGORY_REVENUE_SQL = _CATEGORY_REVENUE_BODY + "\nORDER BY revenue DESC NULLS FIRST, prod_catg_nm"


@on_tables
def top_categories(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest delivered item revenue (a top-k report)."""
    return category_revenue(t).orderBy(F.col("revenue").desc_nulls_first(), F.col("prod_catg_nm")).limit(n)


TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({_CATEGORY_REVENUE_BODY}) x
ORDER BY revenue DESC NULLS FIRST, prod_catg_nm LIMIT 10
"""


def ranked_products(t: Tables) -> DataFrame:
    """Product revenue with its exact global rank, total product count and total revenue."""
    ranked = global_row_number(tf.product_revenue(t), revenue_order(), "revenue_rank")
    total_products = ranked.agg(F.count("prod_id")).scalar()
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "prod_id",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        "revenue_rank",
        total_products.alias("total_products"),
        total_revenue.cast("decimal(38,2)").alias("total_revenue"),
    )


@on_tables
def rank_products(t: Tables) -> DataFrame:
    """Every product sold on delivered orders with revenue, global rank and totals."""
    return ranked_products(t)


_PRODUCT_RANK_CTE = """
pr AS (
  SELECT i.prod_id, sum(i.price + i.freight_val) AS revenue
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  GROUP BY 1
),
rk AS (
  SELECT prod_id, revenue,
         row_number() OVER (ORDER BY revenue DESC NULLS FIRST, prod_id ASC NULLS LAST) AS revenue_rank,
         count(prod_id) OVER () AS total_products, sum(revenue) OVER () AS total_revenue
  FROM pr
)"""

RANK_PRODUCTS_SQL = f"""
WITH {_PRODUCT_RANK_CTE}
SELECT prod_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, revenue_rank, total_products,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue
FROM rk
"""


def _top_cut(total_products, percent: int):
    """ceil(total_products * percent / 100), exactly, in whole numbers."""
    return F.call_function("div", total_products * percent + 99, F.lit(100))


def top_percent_products(t: Tables, percent: int = 10) -> DataFrame:
    """Ranked products within the top ``percent``: rank <= ceil(total_products * percent / 100)."""
    ranked = ranked_products(t)
    return ranked.where(F.col("revenue_rank") <= _top_cut(F.col("total_products"), percent))


@on_tables
def revenue_concentration(t: Tables, percent: int = 10) -> DataFrame:
    """Share of delivered item revenue earned by the top ``percent`` of products by revenue."""
    ranked = ranked_products(t)
    top = F.col("revenue_rank") <= _top_cut(F.col("total_products"), percent)
    return ranked.agg(
        F.coalesce(F.sum(F.when(top, F.col("revenue"))), F.lit(0)).alias("_top"), F.sum("revenue").alias("_all")
    ).select(mean_double(F.col("_top") * 100, F.col("_all")).alias("top_revenue_pct"))


REVENUE_CONCENTRATION_SQL = f"""
WITH {_PRODUCT_RANK_CTE}
SELECT coalesce(CAST(sum(revenue) FILTER (WHERE revenue_rank <= (total_products * 10 + 99) // 100) AS DOUBLE), 0) * 100
       / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS top_revenue_pct
FROM rk
"""


@on_tables
def revenue_pareto_curve(t: Tables) -> DataFrame:
    """Revenue share of the top 1..10 tenths of products.

    Each ranked product is assigned the first tenth that includes it,
    ``(10 * (rank - 1)) div total + 1``, so one pass sums every tenth and a
    running sum over ten rows gives the curve.
    """
    ranked = ranked_products(t)
    first_decile = F.call_function("div", (F.col("revenue_rank") - 1) * 10, F.col("total_products")) + 1
    per_decile = (
        ranked.where(F.col("total_products") > 0)
        .groupBy(first_decile.cast("int").alias("decile"))
        .agg(F.sum("revenue").alias("_rev"))
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    total_products = ranked.agg(F.max("total_products")).scalar()
    deciles = ranked.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    curve = deciles.join(per_decile, "decile", "left").withColumn("_cum", F.sum("_rev").over(upto))
    return curve.select(
        "decile",
        F.call_function("div", F.coalesce(total_products, F.lit(0)) * F.col("decile") + 9, F.lit(10))
        .cast("long")
        .alias("top_products"),
        mean_double(F.coalesce(F.col("_cum"), F.lit(0)) * 100, total_revenue).alias("revenue_pct"),
    )


REVENUE_PARETO_CURVE_SQL = f"""
WITH {_PRODUCT_RANK_CTE},
d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(1, 11)),
n AS (SELECT max(total_products) AS total_products, sum(revenue) AS total FROM rk)
SELECT d.decile, CAST((coalesce(n.total_products, 0) * d.decile + 9) // 10 AS BIGINT) AS top_products,
       CAST(coalesce((SELECT sum(revenue) FROM rk
                      WHERE revenue_rank <= (coalesce(n.total_products, 0) * d.decile + 9) // 10), 0) AS DOUBLE)
         * 100 / nullif(CAST(n.total AS DOUBLE), 0) AS revenue_pct
FROM d, n
"""


@on_tables
def top_products_per_category(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products within each category of delivered items."""
    per_product = (
        tf.categorized_items(t)
        .groupBy("prod_catg_nm", "prod_id")
        .agg(F.sum(item_value()).cast("decimal(38,2)").alias("revenue"), F.count("*").alias("items"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("prod_id")]
    return top_k_per_group(per_product, ["prod_catg_nm"], order, k, "rank").select(
        "prod_catg_nm", F.col("rank").cast("int"), "prod_id", "revenue", "items"
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_CATEGORY_ITEMS_CTE},
p AS (
  SELECT prod_catg_nm, prod_id, CAST(sum(price + freight_val) AS DECIMAL(38,2)) AS revenue, count(*) AS items
  FROM ci GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY prod_catg_nm ORDER BY revenue DESC NULLS LAST, prod_id) AS rank
  FROM p
)
SELECT prod_catg_nm, CAST(rank AS INTEGER) AS rank, prod_id, revenue, items FROM r WHERE rank <= 3
"""


@on_tables
def category_monthly_revenue(t: Tables) -> DataFrame:
    """Delivered item revenue and item count per category and purchase month."""
    items = tf.categorized_items(t, "order_purchase_ts").where(F.col("order_purchase_ts").isNotNull())
    return (
        tf.with_order_month(items)
        .groupBy("prod_catg_nm", "order_month")
        .agg(F.count("*").alias("items"), F.sum(item_value()).cast("decimal(38,2)").alias("revenue"))
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_CATEGORY_ITEMS_CTE}
SELECT prod_catg_nm, {sql_month_start("order_purchase_ts")} AS order_month, count(*) AS items,
       CAST(sum(price + freight_val) AS DECIMAL(38,2)) AS revenue
FROM ci WHERE order_purchase_ts IS NOT NULL GROUP BY 1, 2
"""


@on_tables
def freight_share_by_category(t: Tables) -> DataFrame:
    """Share of freight in item revenue per category, and how many items shipped free."""
    items = tf.categorized_items(t).where(F.col("price").isNotNull() & F.col("freight_val").isNotNull())
    return (
        items.groupBy("prod_catg_nm")
        .agg(
            F.count("*").alias("items"),
            F.sum("freight_val").cast("decimal(38,2)").alias("freight"),
            F.sum(item_value()).cast("decimal(38,2)").alias("revenue"),
            F.count_if(F.col("freight_val") == 0).alias("free_shipping_items"),
        )
        .select(
            "prod_catg_nm",
            "items",
            "freight",
            "revenue",
            ratio("freight", "revenue", factor=100).alias("freight_share_pct"),
            "free_shipping_items",
        )
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH {_CATEGORY_ITEMS_CTE},
g AS (
  SELECT prod_catg_nm, count(*) AS items, CAST(sum(freight_val) AS DECIMAL(38,2)) AS freight,
         CAST(sum(price + freight_val) AS DECIMAL(38,2)) AS revenue,
         count(*) FILTER (WHERE freight_val = 0) AS free_shipping_items
  FROM ci WHERE price IS NOT NULL AND freight_val IS NOT NULL GROUP BY 1
)
SELECT prod_catg_nm, items, freight, revenue, {sql_ratio("freight", "revenue", 100)} AS freight_share_pct,
       free_shipping_items
FROM g
"""


@on_tables
def basket_size_distribution(t: Tables) -> DataFrame:
    """How many delivered orders have one, two or more item rows."""
    per_order = tf.delivered_items(t).groupBy("order_id").agg(
        F.count("*").alias("items_in_order"), F.count_distinct("prod_id").alias("_products")
    )
    by_size = per_order.groupBy("items_in_order").agg(
        F.count("*").alias("orders"), F.avg("_products").alias("distinct_products_avg")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return by_size.select(
        "items_in_order",
        "orders",
        "distinct_products_avg",
        ratio("orders", total, factor=100).alias("pct_of_orders"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH po AS (
  SELECT i.order_id, count(*) AS items_in_order, count(DISTINCT i.prod_id) AS products
  FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  GROUP BY 1
),
g AS (SELECT items_in_order, count(*) AS orders, avg(products) AS distinct_products_avg FROM po GROUP BY 1),
a AS (SELECT *, sum(orders) OVER () AS total FROM g)
SELECT items_in_order, orders, distinct_products_avg, {sql_ratio("orders", "total", 100)} AS pct_of_orders FROM a
"""
