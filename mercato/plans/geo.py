"""Locations: one point per zip code, and seller-to-customer distances.

Coordinate samples repeat and scatter within a zip, so a join on zip code
multiplies rows; :func:`zip_centroids` reduces them to one point per zip
first.  The centroid table is small (one row per zip code), so Spark's
size check broadcasts it at run time; no broadcast is forced, because
stored zip values are free text and their number has no hard bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import haversine_km
from mercato.operators import transforms as tf
from mercato.schema import DELIVERED
from mercato.session import checkpointed
from mercato.sources.tables import Tables, on_tables


@on_tables
def zip_centroids(t: Tables) -> DataFrame:
    """One point per zip: the mean of its distinct sampled points.

    Samples are first collapsed to distinct (zip, point) rows with their
    copy counts, so exact repeats are combined on the map side and the
    table is read once.
    """
    pairs = t.geolocation.groupBy("zip_cd", "latitude", "longitude").agg(F.count("*").alias("_copies"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return pairs.groupBy("zip_cd").agg(
        F.sum("_copies").alias("samples"),
        F.count_if(located).alias("points"),
        F.avg(F.when(located, F.col("latitude"))).cast("double").alias("latitude"),
        F.avg(F.when(located, F.col("longitude"))).cast("double").alias("longitude"),
    )


ZIP_CENTROIDS_SQL = """
WITH s AS (SELECT zip_cd, count(*) AS samples FROM geolocation GROUP BY 1),
p AS (
  SELECT zip_cd, count(*) AS points, CAST(avg(latitude) AS DOUBLE) AS latitude,
         CAST(avg(longitude) AS DOUBLE) AS longitude
  FROM (SELECT DISTINCT zip_cd, latitude, longitude FROM geolocation
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL) d
  GROUP BY 1
)
SELECT s.zip_cd, s.samples, coalesce(p.points, 0) AS points, p.latitude, p.longitude
FROM s LEFT JOIN p USING (zip_cd)
"""


@on_tables
def seller_customer_distance(t: Tables) -> DataFrame:
    """Average and largest seller-to-customer distance of delivered items, per customer state.

    Items are counted per seller and customer zip before anything is keyed by
    seller, so a seller with a large share of all items is joined as one row
    per zip, and each distance is computed once.  The centroid table (one row per zip) feeds both lookups, so it
    is written to the checkpoint folder once instead of being computed twice.
    """
    points = checkpointed(zip_centroids(t).where(F.col("points") > 0))
    seller_pt = points.select(
        F.col("zip_cd").alias("seller_zip_cd"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")
    )
    cust_pt = points.select(
        F.col("zip_cd").alias("cust_zip_cd"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    orders = (
        tf.customer_orders(t)
        .where(F.col("order_sts") == DELIVERED)
        .select("order_id", "cust_zip_cd", "cust_state")
    )
    sellers = t.seller.select("seller_id", "seller_zip_cd").join(seller_pt, "seller_zip_cd", "inner")
    lanes = (
        t.order_item.select("order_id", "seller_id")
        .join(orders, "order_id", "inner")
        .groupBy("seller_id", "cust_zip_cd", "cust_state")
        .agg(F.count("*").alias("_items"))
        .join(cust_pt, "cust_zip_cd", "inner")
        .join(sellers, "seller_id", "inner")
        .withColumn("km", haversine_km("s_lat", "s_lon", "c_lat", "c_lon"))
    )
    return lanes.groupBy("cust_state").agg(
        F.sum("_items").alias("items"),
        (F.sum(F.col("km") * F.col("_items")) / F.sum("_items")).alias("avg_distance_km"),
        F.max("km").alias("max_distance_km"),
    )


SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH z AS ({ZIP_CENTROIDS_SQL}),
p AS (SELECT zip_cd, latitude, longitude FROM z WHERE points > 0),
j AS (
  SELECT c.cust_state, sp.latitude AS a1, sp.longitude AS o1, cp.latitude AS a2, cp.longitude AS o2
  FROM order_item i
  JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  JOIN seller s ON s.seller_id = i.seller_id
  JOIN customers c ON c.cust_id = o.cust_id
  JOIN p sp ON sp.zip_cd = s.seller_zip_cd
  JOIN p cp ON cp.zip_cd = c.cust_zip_cd
),
d AS (
  SELECT cust_state, 2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(a2 - a1) / 2), 2)
      + cos(radians(a1)) * cos(radians(a2)) * pow(sin(radians(o2 - o1) / 2), 2)))) AS km
  FROM j
)
SELECT cust_state, count(*) AS items, avg(km) AS avg_distance_km, max(km) AS max_distance_km FROM d GROUP BY 1
"""
