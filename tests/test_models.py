"""Learning jobs: time split, held-out ROC area, one score per test row, stable segments."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from mercato.plans import models
from mercato.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables.read(spark, sf01)


def test_late_delivery_model_beats_the_bar_on_later_orders(spark, t):
    out = tempfile.mkdtemp(prefix="late-model-", dir="/tmp")
    fitted = models.train_late_delivery_model(t, out=out)
    features = models.late_delivery_features(t)
    test = features.where(F.col("order_purchase_ts") >= F.lit(models.SPLIT).cast("timestamp_ntz"))
    assert fitted.test_rows == test.count() == fitted.predictions.select("order_id").distinct().count()
    late = test.agg(F.sum("label")).first()[0]
    assert late >= 30 and fitted.test_rows - late >= 30
    assert fitted.test_auc >= 0.70
    bounds = fitted.predictions.agg(F.min("late_probability"), F.max("late_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert spark.read.parquet(f"{out}/metrics").first().auc == pytest.approx(fitted.test_auc)


def test_late_delivery_features_use_nothing_known_only_after_purchase(t):
    columns = set(models.late_delivery_features(t).columns)
    assert not {"order_dlvrd_cust_ts", "order_dlvrd_carrier_ts", "order_approved_ts", "review_score"} & columns


def test_low_review_model_beats_the_bar_on_later_reviews(t):
    fitted = models.train_low_review_model(t, out=tempfile.mkdtemp(prefix="low-model-", dir="/tmp"))
    assert fitted.test_auc >= 0.65
    keys = fitted.predictions.select("review_id", "order_id")
    assert keys.count() == keys.distinct().count() == fitted.test_rows
    assert "review_cmt_msg" not in models.low_review_features(t).columns


def test_customer_segments_cover_every_paying_person_once(t):
    segments = models.customer_segments_kmeans(t, k=4)
    rows = segments.count()
    assert rows == segments.select("cust_unique_id").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    again = models.customer_segments_kmeans(t, k=4)
    assert sorted(tuple(r) for r in segments.collect()) == sorted(tuple(r) for r in again.collect())


def test_every_person_sits_in_the_nearest_segment(t):
    import numpy as np

    model, features, _ = models.fit_customer_segments(t, k=4)
    centers = np.array(model.stages[-1].clusterCenters())
    rows = features.select("_features", "segment").collect()
    points = np.array([r._features.toArray() for r in rows])
    nearest = np.argmin(((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.array([r.segment for r in rows])).mean() > 0.999
