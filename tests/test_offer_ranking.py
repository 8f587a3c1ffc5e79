"""Test that customers are scored once for all offers and ranking adds no extra shuffle."""

import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import GBTClassifier

from promolens.models.candidates import Candidate
from promolens.models.completion import CompletionTrainer
from promolens.models.linear import LinearPredictor
from promolens.models.scoring import recommend, score_completion, score_offers
from promolens.models.store import OFFER_SPEND, Model, ModelSet
from promolens.operators.catalogue import Catalogue
from tests.comparisons import assert_same_rows
from tests.test_boosting import make_synthetic_receipts


def _make_spend_model(number):
    return Model(
        OFFER_SPEND, f"offer-{number}", (), "mean", LinearPredictor(10.0 + number)
    )


def test_ranks_offers_without_extra_shuffle(spark, capsys):
    receipts_df = make_synthetic_receipts(spark, 300)
    with CompletionTrainer(receipts_df) as trainer:
        completion_model = trainer.fit(
            Candidate("tree", GBTClassifier(maxIter=1, maxDepth=3))
        )
    models = ModelSet([completion_model, *map(_make_spend_model, (2, 0, 1))])
    offer_exprs = ["'bogo' AS offer_type", "1L AS difficulty", "24D AS duration_h"]
    catalogue = Catalogue(
        spark.range(4).selectExpr("concat('offer-', id) AS id", *offer_exprs)
    )
    customers_df = receipts_df.drop("offer_id")

    recommend(customers_df, "person", models, catalogue).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    columns = ["person", "offer_id", "probability"]
    assert_same_rows(
        score_offers(customers_df, "person", models, catalogue).select(*columns),
        score_completion(customers_df, models).select(*columns),
    )
    with pytest.raises(PythonException, match="not trained"):
        score_offers(
            customers_df, "person", ModelSet([*models, _make_spend_model(3)]), catalogue
        ).collect()
