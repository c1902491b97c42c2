"""Learning jobs: late-delivery risk, unhappy-review risk and customer segments.

Features are built with DataFrame aggregates (one row per order or per
person) and the models are Spark ML estimators, so training is distributed
like any other job.  Both classifiers split by time, train on the earlier
part only, score the later part, and write the test ROC area next to their
predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days, elapsed_days, elapsed_hours, is_valid_score
from mercato.operators import transforms as tf
from mercato.session import checkpointed, new_run_dir
from mercato.sources.tables import Tables, on_tables

SPLIT = "2018-04-01 00:00:00"


@dataclass
class Classifier:
    """Predictions of a fitted classifier on its test set, with the test ROC area."""

    predictions: DataFrame
    test_auc: float | None
    test_rows: int


def _basket(t: Tables, seller_states: bool = False) -> DataFrame:
    """Per order: item rows, price, freight, distinct sellers and products, shipped weight.

    With ``seller_states`` it also collects the set of states the order's
    sellers ship from (bounded by the number of states), in the same pass.
    Sellers and products are counted as sets of one basket: two distinct
    counts would make Spark copy every item row for each of them.
    """
    items = t.order_item.join(t.products.select("prod_id", "prod_weight_gm"), "prod_id", "left")
    extra = []
    if seller_states:
        items = items.join(t.seller.select("seller_id", "seller_state"), "seller_id", "left")
        extra = [F.collect_set("seller_state").alias("_seller_states")]
    return items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_val").cast("double").alias("freight"),
        F.size(F.collect_set("seller_id")).alias("sellers"),
        F.size(F.collect_set("prod_id")).alias("products"),
        F.sum("prod_weight_gm").cast("double").alias("weight"),
        *extra,
    )


def _zero(*cols: str) -> dict[str, float]:
    return {c: 0.0 for c in cols}


def _fit_and_score(
    train: DataFrame, test: DataFrame, numeric: list[str], categorical: list[str], keys: list[str], out: str, name: str
) -> Classifier:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    scored = model.transform(test)
    probability = vector_to_array("probability")[1]
    scored.select(*keys, "label", probability.alias(name)).write.mode("overwrite").parquet(f"{out}/scored")
    kept = test.sparkSession.read.parquet(f"{out}/scored")
    labels = kept.agg(F.sum("label").alias("pos"), F.count("*").alias("n")).first()
    auc = None
    if labels.n and 0 < labels.pos < labels.n:
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=name, metricName="areaUnderROC")
        auc = evaluator.evaluate(kept)
    kept.sparkSession.createDataFrame(
        [(name, labels.n, int(labels.pos or 0), auc)], "score string, test_rows long, test_positives long, auc double"
    ).write.mode("overwrite").parquet(f"{out}/metrics")
    return Classifier(kept.select(*keys, name), auc, labels.n)


def late_delivery_features(t: Tables) -> DataFrame:
    """Delivered orders with all three times, purchase-time features and the late label.

    Only what is known when the order is placed is used: purchase and
    estimate times, the basket, the customer's state and whether every
    seller ships from that state (the set of seller states of one order is
    bounded by the number of states, however many items it has).
    Delivery, carrier and approval times never enter the features.
    """
    orders = tf.delivered_orders(t).where(
        F.col("order_purchase_ts").isNotNull()
        & F.col("order_dlvrd_cust_ts").isNotNull()
        & F.col("order_estmt_dlvry_ts").isNotNull()
    )
    people = t.customers.select("cust_id", "cust_state")
    return (
        orders.join(people, "cust_id", "left")
        .join(_basket(t, seller_states=True), "order_id", "left")
        .select(
            "order_id",
            "order_purchase_ts",
            (F.col("order_dlvrd_cust_ts") > F.col("order_estmt_dlvry_ts")).cast("double").alias("label"),
            elapsed_days("order_purchase_ts", "order_estmt_dlvry_ts").alias("estimate_days"),
            F.dayofweek("order_purchase_ts").cast("double").alias("weekday"),
            F.hour("order_purchase_ts").cast("double").alias("hour"),
            F.month("order_purchase_ts").cast("double").alias("month"),
            "items",
            "price",
            "freight",
            "sellers",
            "products",
            "weight",
            F.coalesce(F.col("cust_state"), F.lit("unknown")).alias("cust_state"),
            F.coalesce(
                F.forall("_seller_states", lambda s: s == F.col("cust_state")), F.lit(False)
            ).cast("double").alias("same_state"),
        )
        .fillna(_zero("items", "price", "freight", "sellers", "products", "weight"))
    )


def train_late_delivery_model(t: Tables, split: str = SPLIT, out: str | None = None) -> Classifier:
    """Train on orders bought before ``split``, score those bought on or after it."""
    root = out or new_run_dir(t.spark, "late_delivery_model")
    data = checkpointed(late_delivery_features(t))  # every fitting step reads them
    cut = F.lit(split).cast("timestamp_ntz")
    numeric = ["estimate_days", "weekday", "hour", "month", "items", "price", "freight", "sellers", "products",
               "weight", "same_state"]
    return _fit_and_score(
        data.where(F.col("order_purchase_ts") < cut),
        data.where(F.col("order_purchase_ts") >= cut),
        numeric,
        ["cust_state"],
        ["order_id"],
        root,
        "late_probability",
    )


@on_tables
def late_delivery_model(t: Tables, split: str = SPLIT, out: str | None = None) -> DataFrame:
    """Late-delivery probability of every test order (bought on or after ``split``)."""
    return train_late_delivery_model(t, split, out).predictions


def low_review_features(t: Tables) -> DataFrame:
    """Reviews with a 1-5 score of existing orders: order, delivery and payment features, low label.

    The score, review texts and answer time never enter the features.
    """
    payments = tf.distinct_payments(t).groupBy("order_id").agg(
        F.sum("payment_val").cast("double").alias("paid"),
        F.max("payment_installmnt_no").cast("double").alias("installments"),
        F.count("*").alias("payments"),
        F.count_distinct("payment_type").alias("methods"),
    )
    orders = t.purchase_orders.select(
        "order_id",
        F.coalesce(F.col("order_sts"), F.lit("unknown")).alias("order_sts"),
        (F.col("order_dlvrd_cust_ts") > F.col("order_estmt_dlvry_ts")).cast("double").alias("late"),
        calendar_days("order_estmt_dlvry_ts", "order_dlvrd_cust_ts").cast("double").alias("days_late"),
        calendar_days("order_purchase_ts", "order_dlvrd_cust_ts").cast("double").alias("delivery_days"),
        elapsed_hours("order_purchase_ts", "order_approved_ts").alias("approval_hours"),
        elapsed_days("order_purchase_ts", "order_estmt_dlvry_ts").alias("estimate_days"),
        F.col("order_dlvrd_cust_ts").isNull().cast("double").alias("undelivered"),
    )
    reviews = t.order_review.where(is_valid_score("review_score")).select(
        "review_id",
        "order_id",
        "review_creation_ts",
        F.col("review_score").isin("1", "2").cast("double").alias("label"),
    )
    return (
        reviews.join(orders, "order_id", "inner")
        .join(_basket(t), "order_id", "left")
        .join(payments, "order_id", "left")
        .fillna(
            _zero(
                "late", "days_late", "delivery_days", "approval_hours", "estimate_days", "items", "price",
                "freight", "sellers", "products", "weight", "paid", "installments", "payments", "methods",
            )
        )
        .withColumn("value", F.col("price") + F.col("freight"))
    )


def train_low_review_model(t: Tables, split: str = SPLIT, out: str | None = None) -> Classifier:
    """Train on reviews created before ``split``, score the later ones."""
    root = out or new_run_dir(t.spark, "low_review_model")
    data = checkpointed(low_review_features(t))  # every fitting step reads them
    cut = F.lit(split).cast("timestamp_ntz")
    numeric = ["late", "days_late", "delivery_days", "approval_hours", "estimate_days", "undelivered", "items",
               "price", "freight", "value", "sellers", "products", "weight", "paid", "installments", "payments",
               "methods"]
    test = data.where(F.col("review_creation_ts").isNotNull() & (F.col("review_creation_ts") >= cut))
    return _fit_and_score(
        data.where(F.col("review_creation_ts") < cut),
        test,
        numeric,
        ["order_sts"],
        ["review_id", "order_id"],
        root,
        "low_probability",
    )


@on_tables
def low_review_model(t: Tables, split: str = SPLIT, out: str | None = None) -> DataFrame:
    """Probability of a 1-2 score for every test review (created on or after ``split``)."""
    return train_low_review_model(t, split, out).predictions


def fit_customer_segments(t: Tables, k: int = 4, seed: int = 42):
    """Fit k-means on people's recency, frequency and spend; return (model, features, segments).

    Frequency and spend are log-scaled (both are long-tailed) and all three
    are standardised before clustering.  The per-person figures are written
    to the checkpoint folder once, since the reference date and the
    k-means passes all read them.  ``features`` holds the standardised
    vector of each person (``_features``); ``segments`` one row per person
    with the raw figures and a ``segment`` from 0 to k-1.
    """
    orders = tf.orders_with_customer(tf.order_revenue(t), t.customers)
    people = checkpointed(
        orders.groupBy("cust_unique_id")
        .agg(
            F.count("*").alias("frequency"),
            F.sum("order_revenue").cast("decimal(38,2)").alias("monetary"),
            F.max("order_purchase_ts").alias("last_ord_ts"),
        )
        .where(F.col("last_ord_ts").isNotNull())
    )
    reference = people.agg(F.max(F.col("last_ord_ts").cast("date"))).scalar()
    people = people.select(
        "cust_unique_id",
        F.datediff(reference, F.col("last_ord_ts").cast("date")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    shaped = people.select(
        "*",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(shaped)
    features = model.transform(shaped)
    segments = features.select(
        "cust_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )
    return model, features, segments


@on_tables
def customer_segments_kmeans(t: Tables, k: int = 4, seed: int = 42) -> DataFrame:
    """Segment people with paid delivered orders by recency, frequency and spend (k-means).

    Output: one row per person with recency_days, frequency, monetary and a
    ``segment`` from 0 to k-1.
    """
    return fit_customer_segments(t, k, seed)[2]
