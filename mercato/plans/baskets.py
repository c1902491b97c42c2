"""Products bought together in delivered orders.

The pairs of a basket grow with the square of its size, and all of them are part
of the answer.  So products too rare to judge leave first, and what remains of a
large basket is cut into chunks: every two chunks meet under a key of their own,
which spreads the pairs of one basket over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import transforms as tf
from mercato.session import checkpointed
from mercato.sources.tables import Tables, on_tables

MIN_SUPPORT = 5
#: Products of one basket in a chunk; two chunks make at most the square of it in pairs.
CHUNK = 100


def basket_products(t: Tables) -> DataFrame:
    """Distinct (order_id, prod_id) of delivered orders; several units of a product count once."""
    return tf.delivered_items(t).where(F.col("prod_id").isNotNull()).select("order_id", "prod_id").distinct()


def pairs_in_baskets(baskets: DataFrame, item: str, *carried: str, chunk: int = CHUNK) -> DataFrame:
    """Every two items of each ``order_id`` as ``a`` < ``b``, structs of ``item`` and the ``carried`` columns."""
    order = Window.partitionBy("order_id")
    cut = baskets.select(
        "order_id",
        F.struct(item, *carried).alias("_item"),
        F.floor((F.row_number().over(order.orderBy(item)) - 1) / chunk).alias("_chunk"),
        F.count("*").over(order).alias("_size"),
    ).where("_size > 1")
    last = F.floor((F.col("_size") - 1) / chunk)
    # Items are in order across chunks, so the smaller of a pair never lies in the later chunk.
    smaller = cut.select("order_id", F.col("_item").alias("a"), F.col("_chunk").alias("_i"), F.explode(F.sequence("_chunk", last)).alias("_j"))
    greater = cut.select("order_id", F.col("_item").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "_chunk")).alias("_i"), F.col("_chunk").alias("_j"))
    return smaller.join(greater, ["order_id", "_i", "_j"]).where(F.col(f"a.{item}") < F.col(f"b.{item}")).select("order_id", "a", "b")


@on_tables
def product_pair_support(t: Tables, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Per pair of products bought together: orders with both, with each, and the lift over chance.

    Only products in at least ``min_support`` delivered orders take part.  Lift
    is how many times more often the two occur together than they would if
    buyers chose them independently.
    """
    baskets = checkpointed(basket_products(t))
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    # Written first, so that the join below has two plain sides and Spark can split a best seller's rows.
    support = checkpointed(
        baskets.groupBy("prod_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_support)
    )
    pairs = pairs_in_baskets(baskets.join(support, "prod_id"), "prod_id", "orders")
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("orders"))
    expected = F.col("a.orders").cast("double") * F.col("b.orders")
    return together.select(
        F.col("a.prod_id").alias("prod_a"),
        F.col("b.prod_id").alias("prod_b"),
        "orders",
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        (F.col("orders") * F.lit(float(orders)) / expected).alias("lift"),
    )


@on_tables
def product_pair_counts(t: Tables) -> DataFrame:
    """Every pair of products bought together, however rare, with the number of delivered orders."""
    pairs = pairs_in_baskets(checkpointed(basket_products(t)), "prod_id")
    return pairs.groupBy(F.col("a.prod_id").alias("prod_a"), F.col("b.prod_id").alias("prod_b")).agg(
        F.count("*").alias("orders")
    )


_BASKETS_CTE = """
bp AS (
  SELECT DISTINCT i.order_id, i.prod_id FROM order_item i JOIN purchase_orders o ON o.order_id = i.order_id
  WHERE o.order_sts = 'delivered' AND i.prod_id IS NOT NULL
)"""

PRODUCT_PAIR_COUNTS_SQL = f"""
WITH {_BASKETS_CTE}
SELECT a.prod_id AS prod_a, b.prod_id AS prod_b, count(*) AS orders
FROM bp a JOIN bp b ON b.order_id = a.order_id AND a.prod_id < b.prod_id GROUP BY 1, 2
"""

PRODUCT_PAIR_SUPPORT_SQL = f"""
WITH {_BASKETS_CTE},
s AS (SELECT prod_id, count(*) AS orders FROM bp GROUP BY 1 HAVING count(*) >= {MIN_SUPPORT}),
pairs AS (
  SELECT a.prod_id AS prod_a, b.prod_id AS prod_b, count(*) AS orders
  FROM bp a JOIN bp b ON b.order_id = a.order_id AND a.prod_id < b.prod_id GROUP BY 1, 2
)
SELECT prod_a, prod_b, pairs.orders, x.orders AS orders_a, y.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bp) / (x.orders * y.orders) AS lift
FROM pairs JOIN s x ON x.prod_id = prod_a JOIN s y ON y.prod_id = prod_b
"""
