"""Tests that boosted models score from columns, with no feature vector per customer-offer pair."""

import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import GBTClassifier

from promolens.models.candidates import Candidate
from promolens.models.completion import CompletionTrainer, predict_completion
from promolens.models.scoring import score_completion
from promolens.models.store import ModelSet
from tests.test_boosting import make_synthetic_receipts


def test_scoring_skips_vector_assembly_and_rejects_unknown_offers(spark, capsys):
    receipts = make_synthetic_receipts(spark, 300)
    with CompletionTrainer(receipts) as trainer:
        model = trainer.fit(Candidate("stump", GBTClassifier(maxIter=1, maxDepth=1)))
    scores = score_completion(receipts.drop("offer_id"), ModelSet([model]))
    scores.explain()
    assert "UDF(" not in capsys.readouterr().out
    assert scores.filter("probability BETWEEN 0 AND 1").count() == 900
    with pytest.raises(PythonException, match="not trained"):
        predict_completion(
            model, receipts.replace("offer-0", "other"), "chance"
        ).collect()
