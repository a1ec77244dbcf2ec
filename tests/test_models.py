"""Models evaluated on held-out data, and clusters checked by brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from libretto.plans import models
from libretto.sources.tables import load_star


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pass_model_beats_each_of_its_inputs(spark, sf001, scale):
    folder = os.path.join(os.path.dirname(sf001), scale)
    scored = models.pass_probability_model(load_star(spark, folder)).cache()
    auc = models.pass_model_auc(scored)
    for name in models.PASS_INPUTS:
        assert auc > models.pass_model_auc(scored.withColumn("pass_probability", F.col(name))), name
    assert scored.where("passed is null").count() > 0
    low, high = scored.agg(F.min("pass_probability"), F.max("pass_probability")).first()
    assert 0.0 <= low < high <= 1.0


def test_clusters_assign_each_student_to_nearest_center(spark, sf001):
    clusters = models.student_grade_clusters(load_star(spark, sf001)).collect()
    points = np.array([r["scaled"] for r in clusters])
    labels = np.array([r["cluster"] for r in clusters])
    assert len(set(labels)) == 4
    centers = np.array([points[labels == c].mean(axis=0) for c in range(4)])
    nearest = np.argmin(((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.98


def test_dropout_risk_beats_chance_on_held_out_year(spark, sf001):
    both = models.dropout_risk_model(load_star(spark, sf001))
    scored = both.where("dropped_next_year is not null")
    assert both.agg(F.max("as_of")).first() > scored.agg(F.max("as_of")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="dropout_risk",
                                              labelCol="label", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored.withColumn("label",
                                               F.col("dropped_next_year").cast("double")))
    assert auc > 0.55, auc
