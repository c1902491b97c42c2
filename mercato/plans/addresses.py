"""Addresses: where people lived over time, and one clean row per zip code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.text import plain_names
from mercato.operators import transforms as tf
from mercato.operators.medians import exact_medians
from mercato.session import checkpointed, new_run_dir
from mercato.sources.tables import Tables, on_tables, store_table

PERSON = "cust_unique_id"
#: Bins for the median search, in degrees: about a hundred metres.
BIN_DEGREES = 0.001


def address_stays(t: Tables) -> DataFrame:
    """Each person's runs of consecutive orders with the same zip code and state, with their validity.

    Orders are compared within a person's days, and the days joined up
    afterwards, so nothing sorts more of a heavy buyer's orders than one day's.
    """
    orders = t.purchase_orders.where(F.col("order_purchase_ts").isNotNull())
    orders = tf.orders_with_customer(orders, t.customers, "cust_zip_cd", "cust_state")
    in_day = Window.partitionBy(PERSON, "day").orderBy("ts", "order_id")
    orders = orders.select(
        PERSON,
        F.col("order_purchase_ts").cast("date").alias("day"),
        F.col("order_purchase_ts").alias("ts"),
        "order_id",
        F.struct("cust_zip_cd", "cust_state").alias("address"),
    )
    orders = orders.withColumns({"at": F.row_number().over(in_day), "_last": F.lag("address").over(in_day)})
    moved = (F.col("at") > 1) & ~F.col("address").eqNullSafe(F.col("_last"))
    orders = checkpointed(orders.withColumn("moved", moved).drop("_last"))

    place = F.struct("at", "ts", "address")
    days = orders.groupBy(PERSON, "day").agg(
        F.count("*").alias("n"),
        F.count_if("moved").alias("moves"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.min(F.when(F.col("moved"), F.struct("at", "ts"))).alias("first_move"),
    )
    by_day = Window.partitionBy(PERSON).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.lag("last").over(by_day))
    arrives = F.col("_before").isNull() | ~F.col("first.address").eqNullSafe(F.col("_before.address"))
    days = days.withColumn("arrives", arrives).withColumns(
        {
            "orders_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
            "stays_before": F.coalesce(F.sum(F.col("moves") + F.col("arrives").cast("long")).over(earlier), F.lit(0)),
            "all_orders": F.sum("n").over(Window.partitionBy(PERSON)),
        }
    )
    start = F.when(F.col("arrives"), F.struct("first.at", "first.ts")).otherwise(F.col("first_move"))
    opened = F.when(start.isNotNull(), F.struct((F.col("orders_before") + start["at"]).alias("at"), start["ts"].alias("ts")))
    later = Window.partitionBy(PERSON).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_opened", opened).withColumn("later", F.last("_opened", ignorenulls=True).over(later))

    starts = orders.where((F.col("at") == 1) | F.col("moved")).join(
        days.select(PERSON, "day", "arrives", "orders_before", "stays_before", "all_orders", "later"), [PERSON, "day"]
    )
    starts = starts.where(F.col("moved") | F.col("arrives")).withColumn("at", F.col("orders_before") + F.col("at"))
    own_day = Window.partitionBy(PERSON, "day").orderBy("at")
    following = F.coalesce(F.lead(F.struct("at", "ts")).over(own_day), F.col("later"))
    return starts.withColumns({"_next": following, "_stay": F.row_number().over(own_day)}).select(
        PERSON,
        (F.col("stays_before") + F.col("_stay")).alias("stay"),
        "address.cust_zip_cd",
        "address.cust_state",
        F.col("ts").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
        (F.coalesce("_next.at", F.col("all_orders") + 1) - F.col("at")).alias("orders"),
    )


@on_tables
def customer_address_history(t: Tables, out: str | None = None) -> DataFrame:
    """Write where each person lived and from when to when, by the addresses on their orders.

    A stay lasts until the person's next one begins; going back to an earlier
    address begins a new stay.  A missing zip code or state is a value of its own.
    """
    path = out or new_run_dir(t.spark, "customer_address_history")
    store_table(address_stays(t), path)
    return t.spark.read.parquet(path)


CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH o AS (
  SELECT c.cust_unique_id, c.cust_zip_cd, c.cust_state, o.order_purchase_ts AS ts, o.order_id,
         row_number() OVER w AS k, lag(c.cust_zip_cd) OVER w AS zip0, lag(c.cust_state) OVER w AS state0
  FROM purchase_orders o JOIN customers c ON c.cust_id = o.cust_id WHERE o.order_purchase_ts IS NOT NULL
  WINDOW w AS (PARTITION BY c.cust_unique_id ORDER BY o.order_purchase_ts, o.order_id)
),
s AS (
  SELECT *, sum(CASE WHEN k = 1 OR cust_zip_cd IS DISTINCT FROM zip0 OR cust_state IS DISTINCT FROM state0
                     THEN 1 ELSE 0 END) OVER (PARTITION BY cust_unique_id ORDER BY k) AS stay
  FROM o
),
g AS (
  SELECT cust_unique_id, CAST(stay AS BIGINT) AS stay, any_value(cust_zip_cd) AS cust_zip_cd,
         any_value(cust_state) AS cust_state, min(ts) AS valid_from, count(*) AS orders
  FROM s GROUP BY ALL
)
SELECT cust_unique_id, stay, cust_zip_cd, cust_state, valid_from,
       lead(valid_from) OVER (PARTITION BY cust_unique_id ORDER BY stay) AS valid_to, orders
FROM g
"""


def _most_frequent(kind: str) -> Column:
    """The value of a kind found on most rows; ties go to the smallest."""
    return F.min(F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))["value"]


def locations(t: Tables) -> DataFrame:
    """One row per zip code of samples, customers and sellers: its usual city and state, and its middle point."""
    named = (
        t.geolocation.select("zip_cd", "city", "state")
        .union(t.customers.select("cust_zip_cd", "cust_city", "cust_state"))
        .union(t.seller.select("seller_zip_cd", "seller_city", "seller_state"))
        .where(F.col("zip_cd").isNotNull())
    )
    spelled = named.groupBy("zip_cd", "city", "state").agg(F.count("*").alias("n"))
    names = F.array(
        F.struct(F.lit("city").alias("kind"), plain_names("city").alias("value")),
        F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")),
    )
    counted = spelled.select("zip_cd", "n", F.explode(names).alias("v")).groupBy("zip_cd", "v.kind", "v.value")
    counted = counted.agg(F.sum("n").alias("n"))
    usual = counted.groupBy("zip_cd").agg(
        _most_frequent("city").alias("city"), _most_frequent("state").alias("state")
    )
    points = checkpointed(t.geolocation.select("zip_cd", "latitude", "longitude").dropna().distinct())
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("degrees")) for a in ("latitude", "longitude")])
    values = points.select("zip_cd", F.explode(axes).alias("v")).select("zip_cd", "v.*")
    middle = exact_medians(values, ["zip_cd", "axis"], "degrees", BIN_DEGREES).groupBy("zip_cd").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("latitude", "longitude")]
    )
    return usual.join(middle, "zip_cd", "left")


@on_tables
def location_dimension(t: Tables, out: str | None = None) -> DataFrame:
    """Write the clean location table: joins on its zip code never multiply rows."""
    path = out or new_run_dir(t.spark, "location_dimension")
    store_table(locations(t), path)
    return t.spark.read.parquet(path)


LOCATION_DIMENSION_SQL = r"""
WITH r AS (
  SELECT zip_cd, city, state FROM geolocation
  UNION ALL SELECT cust_zip_cd, cust_city, cust_state FROM customers
  UNION ALL SELECT seller_zip_cd, seller_city, seller_state FROM seller
),
n AS (SELECT zip_cd, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS city, state FROM r WHERE zip_cd IS NOT NULL),
c AS (SELECT zip_cd, city, row_number() OVER (PARTITION BY zip_cd ORDER BY count(*) DESC, city) AS k
      FROM n WHERE city <> '' GROUP BY 1, 2),
s AS (SELECT zip_cd, state, row_number() OVER (PARTITION BY zip_cd ORDER BY count(*) DESC, state) AS k
      FROM n WHERE state IS NOT NULL GROUP BY 1, 2),
p AS (SELECT zip_cd, median(CAST(latitude AS DOUBLE)) AS latitude, median(CAST(longitude AS DOUBLE)) AS longitude
      FROM (SELECT DISTINCT zip_cd, latitude, longitude FROM geolocation
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL) d GROUP BY 1)
SELECT z.zip_cd, c.city, s.state, p.latitude, p.longitude
FROM (SELECT DISTINCT zip_cd FROM n) z
LEFT JOIN c ON c.zip_cd = z.zip_cd AND c.k = 1
LEFT JOIN s ON s.zip_cd = z.zip_cd AND s.k = 1
LEFT JOIN p ON p.zip_cd = z.zip_cd
"""
