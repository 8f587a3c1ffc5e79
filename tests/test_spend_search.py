"""Tests that the boosted spend models for all offers are trained in shared passes over the data."""

from pyspark.ml.regression import GBTRegressor

from promolens.models.candidates import Candidate
from promolens.models.spend import SpendTrainer, label_offer_spend
from tests.test_boosting import count_jobs, make_synthetic_receipts


def test_offer_models_share_spark_jobs(spark):
    trainer = SpendTrainer(label_offer_spend(make_synthetic_receipts(spark, 900)))
    candidate = Candidate("trees", GBTRegressor(maxIter=4, maxDepth=3, seed=1))
    total_tree_levels = 4 * 3 * 3
    assert count_jobs(spark, lambda: trainer.fit(candidate)) < total_tree_levels
