"""Tests that the completion model's grid search shares data scans across candidates and folds."""

from pyspark.ml.classification import GBTClassifier

from promolens.models.candidates import grid
from promolens.models.completion import CompletionTrainer
from tests.test_boosting import count_jobs, make_synthetic_receipts


def test_grid_search_shares_jobs_across_candidates_and_folds(spark):
    gbt = GBTClassifier(maxIter=2, maxDepth=2, seed=1)
    candidates = grid(
        "trees", gbt, stepSize=[0.1, 0.3, 0.5], subsamplingRate=[0.75, 1.0]
    )
    total_tree_levels = 2 * 2 * 3 * len(candidates)
    with CompletionTrainer(make_synthetic_receipts(spark, 900)) as trainer:
        assert count_jobs(spark, lambda: trainer.tune(candidates)) < total_tree_levels
