"""Tests that batch-fitted gradient-boosted trees match those fitted individually by Spark ML."""

from collections import Counter
from uuid import uuid4

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from promolens.models.boosting import TrainingSet, fit_boosted, supports_batched_fit
from promolens.models.candidates import grid
from promolens.models.completion import CompletionTrainer
from promolens.models.design import CompletionDesign
from promolens.models.estimators import SparkPredictor
from promolens.operators.features import FEATURES


def make_synthetic_receipts(spark, num_rows):
    """Generate receipts with random signed features and feature- and offer-dependent outcomes."""
    return (
        spark.range(num_rows, numPartitions=3)
        .selectExpr(
            "string(id) AS person",
            "concat('offer-', id % 3) AS offer_id",
            "id AS time_rec",
            *[
                f"round(randn({100 * n}), {n % 3}) AS {name}"
                for n, name in enumerate(FEATURES, 1)
            ],
        )
        .selectExpr(
            "*", "9 + if(time_rec % 3 = 0, 2 * age, -income) + randn(7) AS amount"
        )
        .selectExpr("*", "int(amount > 9) AS success")
    )


def count_jobs(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _sum_gains_by_feature(predictor, training_set):
    """Sum the gains of each feature and its interactions, which split identically within an offer."""
    gains = Counter()
    for term, gain in zip(
        CompletionDesign(training_set.offers).terms, predictor.model.featureImportances
    ):
        gains[term.partition(":")[0]] += gain
    return dict(gains)


def _assert_matches_spark_ml(estimator, training_set, vectors):
    learners = [
        candidate.learner
        for candidate in grid("trees", estimator, subsamplingRate=[0.75, 1.0])
    ]
    for learner, batched in zip(
        learners, fit_boosted([(gbt, training_set) for gbt in learners], tasks=2)
    ):
        reference = SparkPredictor.fit(learner, vectors)
        predictions = batched.predict(reference.predict(vectors, "alone"), "shared")
        assert predictions.selectExpr("max(abs(shared - alone))").first()[0] < 1e-9
        assert _sum_gains_by_feature(batched, training_set) == pytest.approx(
            _sum_gains_by_feature(reference, training_set)
        )


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_batched_classifiers_match_spark_ml(spark, size):
    receipts = make_synthetic_receipts(spark, size).selectExpr("*", "success AS label")
    design = CompletionDesign.of(receipts)
    training_set = TrainingSet(
        design.number_offers(receipts), size, tuple(FEATURES), design.offers
    )
    gbt = GBTClassifier(
        maxIter=3, maxDepth=3, stepSize=0.3, minInstancesPerNode=20, seed=5
    )
    _assert_matches_spark_ml(gbt, training_set, design.vectorize(receipts))


def test_batched_regressors_match_spark_ml(spark):
    receipts = make_synthetic_receipts(spark, 12_000).selectExpr("*", "amount AS label")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        receipts
    )
    gbt = GBTRegressor(maxIter=3, maxDepth=2, maxBins=16, seed=5)
    _assert_matches_spark_ml(
        gbt, TrainingSet(receipts, 12_000, tuple(FEATURES)), vectors
    )


def test_batched_fit_excludes_unsupported_params(spark):
    assert supports_batched_fit(GBTRegressor(maxDepth=3))
    for params in (
        {"lossType": "absolute"},
        {"featureSubsetStrategy": "sqrt"},
        {"maxDepth": 9},
    ):
        assert not supports_batched_fit(GBTRegressor(**params))
