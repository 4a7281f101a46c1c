"""Tests for metrics and ROC curves, using inputs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from tillsight.operators import evaluation

PREDICTION_SCHEMA = "churned int, score double"
SAMPLE_PREDICTIONS = [
    (1, 0.9),
    (1, 0.8),
    (1, 0.7),
    (0, 0.6),
    (1, 0.5),
    (0, 0.5),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def test_auc_matches_mllib(spark):
    predictions = spark.range(20_000).selectExpr(
        "int(id % 3 = 0) AS churned",
        "double(pmod(hash(id), 900) + churned * 200) AS score",
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="churned", numBins=0
    )
    assert evaluation.roc_auc(predictions).first().roc_auc == round(
        evaluator.evaluate(predictions), 4
    )
