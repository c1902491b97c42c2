"""Customer satisfaction: review scores against spending and delivery.

A review row belongs to one order; one review can cover several orders and
an order can have two reviews.  Scores are text: only the one-character
values '1' to '5' are scores, everything else (null, blanks, other
characters) is left out of numeric work instead of failing a cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import (
    calendar_days,
    elapsed_hours,
    is_valid_score,
    mean_double,
    month_start,
    pearson,
    ratio,
    score_value,
)
from mercato.functions.sql import ORDER_REVENUE_CTE, sql_month_start, sql_ratio, sql_valid_score
from mercato.operators import transforms as tf
from mercato.sources.tables import Tables, on_tables


def valid_reviews(t: Tables) -> DataFrame:
    """Review rows with a score of '1' to '5' and its numeric value as ``score``."""
    return t.order_review.where(is_valid_score("review_score")).withColumn("score", score_value("review_score"))


def reviews_with_revenue(t: Tables) -> DataFrame:
    """Every review row of a paid delivered order, with that order's revenue."""
    revenue = tf.order_revenue(t).select("order_id", "order_revenue")
    return t.order_review.join(revenue, "order_id", "inner")


def reviews_with_delivery(t: Tables) -> DataFrame:
    """Valid review rows of delivered orders with both delivery times, with the delivery tag."""
    tagged = tf.tag_delivery(tf.delivered_orders(t)).select("order_id", "delivery_tag")
    return tagged.join(valid_reviews(t).select("order_id", "score"), "order_id", "inner")


@on_tables
def review_revenue_correlation(t: Tables) -> DataFrame:
    """Pearson correlation between review score and order revenue."""
    pairs = reviews_with_revenue(t).where(is_valid_score("review_score"))
    return pairs.agg(pearson(score_value("review_score"), F.col("order_revenue").cast("double")).alias("correlation"))


REVIEW_REVENUE_CORRELATION_SQL = f"""
WITH {ORDER_REVENUE_CTE},
p AS (
  SELECT TRY_CAST(r.review_score AS DOUBLE) AS s, CAST(o.order_revenue AS DOUBLE) AS v
  FROM order_review r JOIN orev o ON o.order_id = r.order_id
  WHERE {sql_valid_score("r.review_score")} AND o.order_revenue IS NOT NULL
)
SELECT CASE WHEN count(*) < 2 OR var_pop(s) = 0 OR var_pop(v) = 0 THEN NULL ELSE corr(s, v) END AS correlation
FROM p
"""


@on_tables
def revenue_by_review_score(t: Tables) -> DataFrame:
    """Review rows and average order revenue per stored review score value."""
    return (
        reviews_with_revenue(t)
        .groupBy("review_score")
        .agg(F.count("*").alias("no_of_orders"), F.sum("order_revenue").alias("_s"), F.count("order_revenue").alias("_k"))
        .select("review_score", "no_of_orders", mean_double("_s", "_k").alias("avg_revenue"))
    )


REVENUE_BY_REVIEW_SCORE_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT r.review_score, count(*) AS no_of_orders, CAST(avg(o.order_revenue) AS DOUBLE) AS avg_revenue
FROM order_review r JOIN orev o ON o.order_id = r.order_id
GROUP BY 1
"""


@on_tables
def late_delivery_review_impact(t: Tables) -> DataFrame:
    """Distinct reviewed orders and average score for on-time versus late deliveries."""
    return reviews_with_delivery(t).groupBy("delivery_tag").agg(
        F.count_distinct("order_id").alias("no_of_orders"),
        ratio(F.sum("score"), F.count("score")).alias("avg_review_score"),
    )


LATE_DELIVERY_REVIEW_IMPACT_SQL = f"""
WITH j AS (
  SELECT CASE WHEN o.order_dlvrd_cust_ts <= o.order_estmt_dlvry_ts THEN 'ontime' ELSE 'late' END AS delivery_tag,
         o.order_id, TRY_CAST(r.review_score AS INTEGER) AS score
  FROM purchase_orders o JOIN order_review r ON r.order_id = o.order_id
  WHERE o.order_sts = 'delivered' AND o.order_dlvrd_cust_ts IS NOT NULL AND o.order_estmt_dlvry_ts IS NOT NULL
    AND {sql_valid_score("r.review_score")}
),
g AS (SELECT delivery_tag, count(DISTINCT order_id) AS no_of_orders, sum(score) AS s, count(score) AS k FROM j GROUP BY 1)
SELECT delivery_tag, no_of_orders, {sql_ratio("s", "k")} AS avg_review_score FROM g
"""

_BLANKS = " \t\r\n"


@on_tables
def review_comment_rate_by_score(t: Tables) -> DataFrame:
    """How often reviewers write a comment, and how long it is, per score."""
    trimmed = F.btrim(F.col("review_cmt_msg"), F.lit(_BLANKS))
    comment = F.when(F.length(trimmed) > 0, F.length(trimmed))
    return (
        valid_reviews(t)
        .groupBy("review_score")
        .agg(F.count("*").alias("reviews"), F.count(comment).alias("with_comment"), F.avg(comment).alias("avg_comment_chars"))
        .select(
            "review_score",
            "reviews",
            "with_comment",
            ratio("with_comment", "reviews", factor=100).alias("comment_pct"),
            F.col("avg_comment_chars").cast("double"),
        )
    )


REVIEW_COMMENT_RATE_BY_SCORE_SQL = f"""
WITH r AS (
  SELECT review_score,
         CASE WHEN length(trim(review_cmt_msg, ' ' || chr(9) || chr(13) || chr(10))) > 0
              THEN length(trim(review_cmt_msg, ' ' || chr(9) || chr(13) || chr(10))) END AS chars
  FROM order_review WHERE {sql_valid_score("review_score")}
),
g AS (SELECT review_score, count(*) AS reviews, count(chars) AS with_comment, avg(chars) AS avg_comment_chars FROM r GROUP BY 1)
SELECT review_score, reviews, with_comment, {sql_ratio("with_comment", "reviews", 100)} AS comment_pct,
       CAST(avg_comment_chars AS DOUBLE) AS avg_comment_chars
FROM g
"""


@on_tables
def review_response_time(t: Tables) -> DataFrame:
    """How long answers to reviews take, per score (mean and longest, in hours)."""
    rows = valid_reviews(t).where(F.col("review_creation_ts").isNotNull() & F.col("review_answer_ts").isNotNull())
    hours = elapsed_hours("review_creation_ts", "review_answer_ts")
    return rows.groupBy("review_score").agg(
        F.count("*").alias("reviews"), F.avg(hours).alias("avg_response_hours"), F.max(hours).alias("max_response_hours")
    )


REVIEW_RESPONSE_TIME_SQL = f"""
SELECT review_score, count(*) AS reviews,
       avg((epoch_us(review_answer_ts) - epoch_us(review_creation_ts)) / 3600000000.0) AS avg_response_hours,
       max((epoch_us(review_answer_ts) - epoch_us(review_creation_ts)) / 3600000000.0) AS max_response_hours
FROM order_review
WHERE {sql_valid_score("review_score")} AND review_creation_ts IS NOT NULL AND review_answer_ts IS NOT NULL
GROUP BY 1
"""


@on_tables
def review_score_by_month(t: Tables) -> DataFrame:
    """Review volume, average score and low-score share per month of review creation."""
    rows = valid_reviews(t).where(F.col("review_creation_ts").isNotNull())
    return (
        rows.groupBy(month_start("review_creation_ts").alias("review_month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("review_id").alias("distinct_reviews"),
            F.sum("score").alias("_s"),
            F.count_if(F.col("score") <= 2).alias("_low"),
        )
        .select(
            "review_month",
            "reviews",
            "distinct_reviews",
            ratio("_s", "reviews").alias("avg_score"),
            ratio("_low", "reviews", factor=100).alias("low_score_pct"),
        )
    )


REVIEW_SCORE_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT {sql_month_start("review_creation_ts")} AS review_month, count(*) AS reviews,
         count(DISTINCT review_id) AS distinct_reviews, sum(TRY_CAST(review_score AS INTEGER)) AS s,
         count(*) FILTER (WHERE review_score IN ('1', '2')) AS low
  FROM order_review
  WHERE {sql_valid_score("review_score")} AND review_creation_ts IS NOT NULL
  GROUP BY 1
)
SELECT review_month, reviews, distinct_reviews, {sql_ratio("s", "reviews")} AS avg_score,
       {sql_ratio("low", "reviews", 100)} AS low_score_pct
FROM g
"""


@on_tables
def category_review_scores(t: Tables) -> DataFrame:
    """Valid review scores per product category of delivered orders.

    An order counts for every category among its items (once per category,
    however many items of it), and each of its valid review rows counts
    once for each such category.
    """
    order_categories = tf.categorized_items(t).select("order_id", "prod_catg_nm").distinct()
    scored = order_categories.join(valid_reviews(t).select("order_id", "score"), "order_id", "inner")
    return (
        scored.groupBy("prod_catg_nm")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("score").alias("_s"),
            F.count_if(F.col("score") <= 2).alias("_low"),
        )
        .select(
            "prod_catg_nm",
            "reviews",
            "orders",
            ratio("_s", "reviews").alias("avg_score"),
            ratio("_low", "reviews", factor=100).alias("low_score_pct"),
        )
    )


CATEGORY_REVIEW_SCORES_SQL = f"""
WITH oc AS (
  SELECT DISTINCT i.order_id, p.prod_catg_nm
  FROM order_item i
  JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_sts = 'delivered'
  JOIN products p ON p.prod_id = i.prod_id AND p.prod_catg_nm IS NOT NULL
),
j AS (
  SELECT oc.prod_catg_nm, oc.order_id, TRY_CAST(r.review_score AS INTEGER) AS score
  FROM oc JOIN order_review r ON r.order_id = oc.order_id
  WHERE {sql_valid_score("r.review_score")}
),
g AS (
  SELECT prod_catg_nm, count(*) AS reviews, count(DISTINCT order_id) AS orders, sum(score) AS s,
         count(*) FILTER (WHERE score <= 2) AS low
  FROM j GROUP BY 1
)
SELECT prod_catg_nm, reviews, orders, {sql_ratio("s", "reviews")} AS avg_score,
       {sql_ratio("low", "reviews", 100)} AS low_score_pct
FROM g
"""

# Delivery-time bands in calendar days: (label, lowest day, highest day); open-ended at both ends.
DELIVERY_BANDS = (
    ("before purchase", None, -1),  # clock errors
    ("0-3 days", 0, 3),
    ("4-7 days", 4, 7),
    ("8-14 days", 8, 14),
    ("15-21 days", 15, 21),
    ("22-30 days", 22, 30),
    ("31+ days", 31, None),
)


def _band(days):
    band = None
    for label, low, high in reversed(DELIVERY_BANDS):
        test = days <= high if high is not None else days >= low
        band = F.when(test, F.lit(label)) if band is None else F.when(test, F.lit(label)).otherwise(band)
    return band


@on_tables
def review_score_by_delivery_time(t: Tables) -> DataFrame:
    """Valid review scores of delivered orders by delivery-time band (calendar days to delivery).

    Shows how satisfaction falls as parcels take longer, beyond the
    on-time/late split.  Orders need both purchase and delivery times;
    each valid review row counts once.
    """
    orders = tf.delivered_orders(t).where(
        F.col("order_purchase_ts").isNotNull() & F.col("order_dlvrd_cust_ts").isNotNull()
    )
    banded = orders.select(
        "order_id", _band(calendar_days("order_purchase_ts", "order_dlvrd_cust_ts")).alias("delivery_band")
    )
    scored = banded.join(valid_reviews(t).select("order_id", "score"), "order_id", "inner")
    return (
        scored.groupBy("delivery_band")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("score").alias("_s"),
            F.count_if(F.col("score") <= 2).alias("_low"),
        )
        .select(
            "delivery_band",
            "reviews",
            "orders",
            ratio("_s", "reviews").alias("avg_score"),
            ratio("_low", "reviews", factor=100).alias("low_score_pct"),
        )
    )


def _sql_band(days: str) -> str:
    cases = " ".join(
        f"WHEN {days} <= {high} THEN '{label}'" if high is not None else f"ELSE '{label}'"
        for label, _, high in DELIVERY_BANDS
    )
    return f"CASE {cases} END"


REVIEW_SCORE_BY_DELIVERY_TIME_SQL = f"""
WITH o AS (
  SELECT order_id,
         {_sql_band("(CAST(order_dlvrd_cust_ts AS DATE) - CAST(order_purchase_ts AS DATE))")} AS delivery_band
  FROM purchase_orders
  WHERE order_sts = 'delivered' AND order_purchase_ts IS NOT NULL AND order_dlvrd_cust_ts IS NOT NULL
),
j AS (
  SELECT o.delivery_band, o.order_id, TRY_CAST(r.review_score AS INTEGER) AS score
  FROM o JOIN order_review r ON r.order_id = o.order_id
  WHERE {sql_valid_score("r.review_score")}
),
g AS (
  SELECT delivery_band, count(*) AS reviews, count(DISTINCT order_id) AS orders, sum(score) AS s,
         count(*) FILTER (WHERE score <= 2) AS low
  FROM j GROUP BY 1
)
SELECT delivery_band, reviews, orders, {sql_ratio("s", "reviews")} AS avg_score,
       {sql_ratio("low", "reviews", 100)} AS low_score_pct
FROM g
"""


def words_of(text: str) -> Column:
    """The words of a text column in lower case: runs of letters and their accents, in any script."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    return F.transform(words, F.lower)


@on_tables
def low_review_words(t: Tables) -> DataFrame:
    """Per word of titles and messages: reviews that use it, and how many of them have a score of 1 or 2.

    A review counts once for a word, however often it says it.
    """
    words = F.array_distinct(F.concat(words_of("review_cmt_title"), words_of("review_cmt_msg")))
    said = valid_reviews(t).select(F.explode(words).alias("word"), "score")
    counted = said.groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("score") <= 2).alias("low_reviews")
    )
    return counted.withColumn("low_pct", ratio("low_reviews", "reviews", factor=100))


LOW_REVIEW_WORDS_SQL = f"""
WITH w AS (
  SELECT review_score, unnest(list_distinct(list_transform(
    regexp_extract_all(coalesce(review_cmt_title, '') || ' ' || coalesce(review_cmt_msg, ''), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'),
    lambda x: lower(x)))) AS word
  FROM order_review WHERE {sql_valid_score("review_score")}
)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score IN ('1', '2')) AS low_reviews,
       {sql_ratio("count(*) FILTER (WHERE review_score IN ('1', '2'))", "count(*)", 100)} AS low_pct
FROM w GROUP BY 1
"""
